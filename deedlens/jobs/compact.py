"""Compact the small files that file-by-file loads leave in a partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, pmod, xxhash64

from deedlens.operators.joins import Lookup, null_safe_join
from deedlens.runtime import checkpoint
from deedlens.settings import session_settings
from deedlens.sources.filesystem import StorageError
from deedlens.sources.parquet_table import ParquetTable

TARGET_FILE_BYTES = 128 << 20

# Make each task read exactly one whole file, so that copying compacted files cannot split them.
_ONE_FILE_PER_TASK_CONF = dict.fromkeys(
    ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"],
    str(1 << 40),
)


def compact(table: ParquetTable, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite only the partitions that have more files than their size requires.

    Returns each partition's ``row_count``, ``files_before``, ``bytes_before`` and ``files_after``.
    Compacted files are staged and their row counts validated before they replace the originals.
    An interrupted run is completed by the next one.
    """
    with session_settings(table.spark, _ONE_FILE_PER_TASK_CONF):
        table.recover()
    partition_cols = list(table.partition_by)
    before_df = _collect_file_stats(table).withColumn(
        "needed", ceil(col("bytes") / target_bytes)
    )
    fragmented = Lookup(before_df.filter(col("files") > col("needed")), partition_cols)
    if partitions := [
        row.asDict() for row in fragmented.table.select(partition_cols).collect()
    ]:
        df = table.read_partitions(partitions)
        hashed_df = df.withColumn(
            "place", xxhash64("_metadata.file_path", "_metadata.row_index")
        )
        compacted_df = fragmented.join(hashed_df).repartition(
            *partition_cols, pmod("place", "needed")
        )
        draft = table.draft(compacted_df, clustered=True)
        draft_counts_df = table.read_draft(draft).groupBy(partition_cols).count()
        if (
            not fragmented.table.select(*partition_cols, "row_count")
            .subtract(draft_counts_df)
            .isEmpty()
        ):
            draft.remove()
            raise StorageError(
                f"{table.path} changed during compaction; nothing was replaced."
            )
        with session_settings(table.spark, _ONE_FILE_PER_TASK_CONF):
            table.adopt(draft)

    after_df = _collect_file_stats(table).select(
        *partition_cols, col("files").alias("files_after")
    )
    renamed_df = before_df.withColumnsRenamed(
        {"files": "files_before", "bytes": "bytes_before"}
    )
    return null_safe_join(renamed_df.drop("needed"), after_df, partition_cols)


def _collect_file_stats(table: ParquetTable) -> DataFrame:
    files_by_partition = table.files().groupBy(*table.partition_by)
    sums = [F.sum(name).alias(name) for name in ("row_count", "bytes")]
    return checkpoint(files_by_partition.agg(count("*").alias("files"), *sums))
