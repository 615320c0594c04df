"""Persist the results of long-running steps so that an interrupted job can resume."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from deedlens.operators.columns import union_by_name
from deedlens.sources import filesystem

log = logging.getLogger(__name__)

_FILE_METADATA_FIELDS = ("file_path", "file_size", "file_modification_time")


def fingerprint_inputs(dfs: Iterable[DataFrame]) -> str:
    """Return a fingerprint of the input files, based on their paths, sizes and modification times.

    No data columns are read, and files without rows are ignored.
    """

    def hash_file_metadata(df: DataFrame) -> DataFrame:
        metadata = df.metadataColumn("_metadata")
        return df.select(
            xxhash64(*(metadata[field] for field in _FILE_METADATA_FIELDS)).alias(
                "file"
            )
        )

    [(digest,)] = (
        union_by_name(map(hash_file_metadata, dfs))
        .distinct()
        .agg(F.hex(bit_xor("file")))
        .collect()
    )
    return f"input-{digest or 'empty'}"


def load_or_compute(
    spark: SparkSession, output_dir: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a completed Parquet result from ``output_dir``, or run ``compute`` and write one first.

    Each attempt writes to its own subdirectory and adds the ready marker last, so partial output
    is never read and nothing is ever overwritten or deleted.
    """
    if marker_paths := filesystem.glob_paths(
        spark, output_dir, f"*/{filesystem.READY_MARK}"
    ):
        path = min(marker_paths).removesuffix(f"/{filesystem.READY_MARK}")
        log.info("Reusing %s", path)
    else:
        staging_dir = filesystem.StagingDirectory(spark, output_dir)
        path = staging_dir.path
        compute().write.parquet(path)
        staging_dir.mark_ready()
        log.info("Wrote %s", path)
    return spark.read.parquet(filesystem.literal_path(path))
