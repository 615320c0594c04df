"""A partitioned Parquet table with an explicit schema and restartable write operations."""

from __future__ import annotations

import operator
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from deedlens.operators.columns import conform_to_schema
from deedlens.operators.joins import Lookup
from deedlens.sources import filesystem

_APPLIED_MARKER = "_APPLIED"
# The null placeholder in Hive-style partition paths, and the characters they percent-encode.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

Partitions = Sequence[Mapping[str, object]]


@dataclass(frozen=True)
class ParquetTable:
    """A plain Hive-style Parquet table that any engine can read. Assumes a single writer.

    Each file is sorted by ``sort_by``, so filters on those columns can skip most of its data.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Read all rows, with columns in schema order. A missing table reads as empty."""
        return (
            self._read(self.path)
            if filesystem.exists(self.spark, self.path)
            else self._empty()
        )

    def read_partitions(self, partitions: Partitions) -> DataFrame:
        """Read the rows matching full or partial partition specs, listing no other directories."""
        return self._read_folders(self._folders(partitions))

    def files(self) -> DataFrame:
        """Return the partition values, ``bytes`` and ``row_count`` of each non-empty data file."""
        reader = self.spark.read.schema(self.schema)
        file_columns = [
            "_metadata.file_path",
            col("_metadata.file_size").alias("bytes"),
        ]
        grouped_by_file = reader.parquet(self.path).groupBy(
            *self.partition_by, *file_columns
        )
        return grouped_by_file.agg(count("*").alias("row_count"))

    def require_own_layout(self) -> None:
        """Raise if the path contains unrelated files or a differently partitioned table."""
        filesystem.require_partition_layout(self.spark, self.path, self.partition_by)

    def cluster(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by partition columns into evenly sized tasks, splitting skewed ones."""
        return df.hint("rebalance", *self.partition_by)

    def overwrite(self, df: DataFrame, clustered: bool = False) -> None:
        """Overwrite the whole table. Rows that are already ``clustered`` are not shuffled again."""
        self.require_own_layout()
        writer = self._writer(df if clustered else self.cluster(df))
        writer.option("partitionOverwriteMode", "static").parquet(self.path)
        filesystem.write_success_marker(self.spark, self.path)

    def overwrite_partitions(self, df: DataFrame, clustered: bool = False) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        ``df`` must not be derived from this table, so that an interrupted write is safe to retry.
        """
        self.require_own_layout()
        writer = self._writer(df if clustered else self.cluster(df))
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)

    def rewrite_partitions(self, df: DataFrame) -> None:
        """Overwrite partitions with rows derived from those same partitions.

        A failure during the partition swap would destroy the input needed for a retry, so the
        new rows are fully staged first. Call :meth:`recover` before reading that input.
        """
        self.adopt(self.draft(df))

    def draft(
        self, df: DataFrame, clustered: bool = False
    ) -> filesystem.StagingDirectory:
        """Write new partitions to a staging directory without modifying the table."""
        staging_dir = filesystem.StagingDirectory(self.spark, self._changes)
        self._writer(df if clustered else self.cluster(df)).parquet(staging_dir.path)
        return staging_dir

    def read_draft(self, staging_dir: filesystem.StagingDirectory) -> DataFrame:
        """Read the rows staged by :meth:`draft`."""
        return self._read(staging_dir.path)

    def adopt(self, staging_dir: filesystem.StagingDirectory) -> None:
        """Commit staged partitions. If interrupted, :meth:`recover` completes the commit."""
        staging_dir.mark_ready()
        self.overwrite_partitions(self.read_draft(staging_dir), clustered=True)
        staging_dir.remove()

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` on ``keys``, which must determine the partition.

        Only the affected partitions are rewritten, and the operation is idempotent.
        """
        self.recover()
        updates = Lookup(df.select(self.schema.names), keys)
        affected_partitions = (
            updates.table.select(*self.partition_by).distinct().collect()
        )
        if partition_dirs := self._folders(
            [partition.asDict() for partition in affected_partitions]
        ):
            unchanged_df = updates.join(self._read_folders(partition_dirs), "left_anti")
            self.rewrite_partitions(unchanged_df.unionByName(updates.table))
        elif affected_partitions:
            self.overwrite_partitions(updates.table)

    def recover(self) -> None:
        """Complete any rewrite that was interrupted after its staged rows were marked ready."""
        self.require_own_layout()
        for name in filesystem.list_names(self.spark, self._changes):
            staging_path = f"{self._changes}/{name}"
            entries = filesystem.list_names(self.spark, staging_path)
            if filesystem.READY_MARK in entries and _APPLIED_MARKER not in entries:
                self.overwrite_partitions(self._read(staging_path), clustered=True)
                filesystem.touch(self.spark, f"{staging_path}/{_APPLIED_MARKER}")

    @property
    def _changes(self) -> str:
        """The staging root for rewrites. Readers skip directories with a leading underscore."""
        return f"{self.path}/_changes"

    def _read(self, path: str) -> DataFrame:
        return (
            self.spark.read.schema(self.schema).parquet(path).select(self.schema.names)
        )

    def _empty(self) -> DataFrame:
        return conform_to_schema(self.spark.range(0), self.schema)

    def _folders(self, partitions: Partitions) -> list[str]:
        def build_glob(spec: Mapping[str, object]) -> str:
            encoded_values = {
                column: _encode_partition_value(value) for column, value in spec.items()
            }
            return "/".join(
                f"{column}={encoded_values.get(column, '*')}"
                for column in self.partition_by
            )

        patterns = sorted(set(map(build_glob, partitions)))
        return [
            path
            for p in patterns
            for path in filesystem.glob_paths(self.spark, self.path, p)
        ]

    def _read_folders(self, partition_dirs: Sequence[str]) -> DataFrame:
        if not partition_dirs:
            return self._empty()
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(filesystem.literal_path, partition_dirs)).select(
            self.schema.names
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = df.select(self.schema.names)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        return df.write.mode("overwrite").partitionBy(*self.partition_by)


def _encode_partition_value(value: object) -> str:
    text = _NULL_PARTITION if value in (None, "") else str(value)
    encoded = _PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", text)
    return filesystem.literal_path(encoded)


def build_partition_filter(partitions: Partitions) -> Column:
    """Build a predicate for the given partitions that Spark can use for partition pruning."""
    predicates = [
        reduce(
            operator.and_, (col(name).eqNullSafe(value) for name, value in spec.items())
        )
        for spec in partitions
    ]
    return _balanced_or(predicates)


def _balanced_or(conditions: Sequence[Column]) -> Column:
    """Build a balanced OR tree; a chain of thousands would overflow the analyzer's stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return _balanced_or(conditions[:middle]) | _balanced_or(conditions[middle:])
