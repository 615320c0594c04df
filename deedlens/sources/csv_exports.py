"""Sorted CSV exports that preserve whitespace, quotes and line breaks on a round trip."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, struct
from pyspark.sql.types import StructType

from deedlens.operators.ranking import asc_nulls_last
from deedlens.sources import filesystem

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_export(df: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Write ``df`` as sorted CSV, overwriting the export directory at ``path``.

    A small table produces one part file. A large one produces several, each with a header, whose
    names sort in row order. Nulls and empty strings are both written as empty fields.
    """
    filesystem.require_partition_layout(df.sparkSession, path)
    df.orderBy(*asc_nulls_last(*order_by)).write.csv(
        path, mode="overwrite", emptyValue="", **_CSV_OPTIONS
    )
    filesystem.write_success_marker(df.sparkSession, path)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export with the given schema, failing if it is incomplete or malformed."""
    filesystem.require_success_marker(spark, path)
    return spark.read.csv(
        path,
        schema=schema,
        enforceSchema=False,
        multiLine=True,
        mode="FAILFAST",
        **_CSV_OPTIONS,
    )


def with_file_position(export: DataFrame) -> DataFrame:
    """Add ``file_position``, a sort key that puts the rows of :func:`read_export` in file order."""
    monotonic_id = monotonically_increasing_id().alias("serial")
    return export.withColumn(
        "file_position", struct("_metadata.file_name", monotonic_id)
    )
