"""Quarantine records rejected during cleaning so they can be inspected and sent back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from deedlens.plans.cleaning.records import (
    REJECTED_RECORDS_SCHEMA,
    get_rejected_records,
)
from deedlens.sources.parquet_table import ParquetTable


def write_quarantine(records: DataFrame, folder: str) -> DataFrame:
    """Overwrite the quarantine with the rejected records, partitioned by reason, and return it."""
    table = ParquetTable(
        records.sparkSession, folder, REJECTED_RECORDS_SCHEMA, ["reason"]
    )
    table.overwrite(get_rejected_records(records))
    return table.read()
