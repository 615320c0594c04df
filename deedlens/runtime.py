"""Shared working storage, reliable checkpoints and concurrent job submission."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from deedlens.sources.filesystem import literal_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

T = TypeVar("T")

_shared_dir_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as set by ``spark.checkpoint.dir``.

    Only local mode falls back to a temporary directory, which is deleted on process exit.
    """
    sc = spark.sparkContext
    with _shared_dir_lock:
        shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
                )
            shared_dir = tempfile.mkdtemp(prefix="deedlens-")
            atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def generate_unique_name(prefix: str) -> str:
    """Generate a directory or schema name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex}"


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage for one run's files."""
    return f"{get_shared_dir(spark)}/{generate_unique_name(prefix)}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint(eager=True)


def store(frame: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``frame`` like :func:`checkpoint`, as Parquet for compression and column pruning."""
    spark = frame.sparkSession
    work_dir = new_work_dir(spark, prefix)
    frame.write.parquet(work_dir)
    return spark.read.schema(frame.schema).parquet(literal_path(work_dir))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    All actions run to completion before the first failure is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
