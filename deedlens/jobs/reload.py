"""A sales table in which a redelivered source file overwrites its previously loaded rows."""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    count_if,
    lit,
    md5,
    spark_partition_id,
)
from pyspark.sql.types import BooleanType

from deedlens.operators.columns import union_by_name
from deedlens.operators.joins import Lookup
from deedlens.plans.cleaning.records import clean_sales
from deedlens.plans.cleaning.regions import RegionLookup
from deedlens.runtime import checkpoint
from deedlens.schemas import SALES, TEXT, build_schema
from deedlens.settings import session_settings
from deedlens.sources.parquet_table import ParquetTable

log = logging.getLogger(__name__)

# Limit open output files per task, since each one holds its own write buffers.
MAX_OPEN_FILES = 32
# Spark sorts a task's rows by partition unless the writer limit exceeds the files it needs.
_CONCURRENT_WRITERS_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES + 1)
}
# Avoiding a shuffle of this many rows justifies one extra output file.
_MIN_ROWS_PER_FILE = 50_000


@dataclass(frozen=True)
class ReloadReport:
    """The number of rows a delivery removed from and added to the table."""

    rows_removed: int
    rows_added: int


class SalesByFile:
    """A sales table partitioned by source file.

    A delivery overwrites only the partitions of its own files, so reloads are idempotent and their
    cost is independent of table size. Rows are written by the task that reads them, and are
    shuffled by source file only if the files are scattered across tasks.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = build_schema(SALES, is_sale=BooleanType(), file_key=TEXT)
        self.table = ParquetTable(spark, folder, schema, ["file_key"])

    def read(self, *extra_columns: str) -> DataFrame:
        """Return all stored sales, with any ``extra_columns`` after the sales columns."""
        return self.table.read().filter("is_sale").select(*SALES.names, *extra_columns)

    def load(self, sales: DataFrame) -> None:
        """Overwrite the whole table with already cleaned sales."""
        row_counts = _count_rows_by_task_and_file(sales, spark_partition_id())
        clustered = _is_clustered(sales, row_counts)
        with session_settings(
            self.table.spark, _CONCURRENT_WRITERS_CONF if clustered else {}
        ):
            self.table.overwrite(
                _to_storage_format(sales, _build_file_key_lookup(row_counts)), clustered
            )

    def reload(
        self,
        records: DataFrame,
        regions: RegionLookup,
        file_names: DataFrame | None = None,
    ) -> ReloadReport:
        """Clean a delivery and overwrite the partition of each of its source files.

        One marker row is also written per file, so its partition is overwritten even if all of
        its records are rejected. Pass ``file_names`` if a file may be empty.
        """
        if file_names is None:
            row_counts = _count_rows_by_task_and_file(records, spark_partition_id())
        else:
            # Using the names avoids a scan, but we must assume one task may read all the files.
            row_counts = _count_rows_by_task_and_file(file_names, lit(0))
        key_lookup = _build_file_key_lookup(row_counts)
        file_keys = key_lookup.table.select("file_key")
        existing = self.table.read_partitions(
            [row.asDict() for row in file_keys.collect()]
        )
        rows_removed = existing.filter("is_sale").count()

        markers = file_keys.withColumn("is_sale", lit(False))
        df = union_by_name(
            [_to_storage_format(clean_sales(records, regions), key_lookup), markers]
        )
        # If the alias table is too large to broadcast, the join shuffles the records by region.
        clustered = regions.is_small and _is_clustered(records, row_counts)
        if not clustered:
            df = self.table.cluster(df)
        write_metrics = Observation()
        with session_settings(
            self.table.spark, _CONCURRENT_WRITERS_CONF if clustered else {}
        ):
            self.table.overwrite_partitions(
                df.observe(write_metrics, count_if("is_sale").alias("sales")),
                clustered=True,
            )
        report = ReloadReport(rows_removed, write_metrics.get["sales"])
        log.info("Reloaded %s: %s", self.table.path, report)
        return report


def parse_file_key(path: str) -> str | None:
    """Return the file key in a data file's path, or ``None`` for sales with no source file name."""
    match = re.search("/file_key=([0-9a-f]+)/[^/]+$", path)
    return match[1] if match else None


def _count_rows_by_task_and_file(df: DataFrame, task_id: Column) -> DataFrame:
    """Count rows per source file and task. Without a shuffle, each pair becomes an output file."""
    return checkpoint(
        df.withColumn("task", task_id).groupBy("source_file", "task").count()
    )


def _is_clustered(df: DataFrame, row_counts: DataFrame) -> bool:
    """Return whether a write can skip the shuffle without too many open files or small files.

    DataFrames with no input files never qualify: Spark reports a single partition ID for local
    in-memory data, regardless of how many tasks later write it.
    """
    if not df.inputFiles():
        return False
    open_files = count("*").over(Window.partitionBy("task"))
    max_output_files = (
        count_distinct("source_file") + F.sum("count") / _MIN_ROWS_PER_FILE
    )
    within_limits = (F.max("open_files") <= MAX_OPEN_FILES) & (
        count("*") <= max_output_files
    )
    [(is_clustered,)] = (
        row_counts.withColumn("open_files", open_files).agg(within_limits).collect()
    )
    return bool(is_clustered)


def _file_key() -> Column:
    """Hash the file name into a path-safe partition key, for any length, case or characters."""
    return md5("source_file")


def _build_file_key_lookup(df: DataFrame) -> Lookup:
    source_files = df.select("source_file").distinct()
    return Lookup(source_files.withColumn("file_key", _file_key()), ["source_file"])


def _to_storage_format(sales: DataFrame, key_lookup: Lookup) -> DataFrame:
    """Add ``is_sale`` and ``file_key``. A small lookup is much cheaper than hashing every row."""
    df = sales.select(*SALES.names, lit(True).alias("is_sale"))
    if not key_lookup.is_small:
        return df.withColumn("file_key", _file_key())
    return key_lookup.join(df).withColumn("file_key", coalesce("file_key", _file_key()))
