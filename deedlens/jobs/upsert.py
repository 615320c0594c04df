"""Maintain a table with the current version of every sale by upserting corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    pmod,
    regexp_replace,
    row_number,
    struct,
    xxhash64,
)

from deedlens.functions.text import strip_to_null
from deedlens.operators.joins import Lookup
from deedlens.plans.cleaning.records import clean_sales
from deedlens.plans.cleaning.regions import RegionLookup
from deedlens.runtime import run_concurrently
from deedlens.schemas import INT, LONG, SALES, TEXT, build_schema
from deedlens.sources.parquet_table import ParquetTable

# Changing either value reassigns references to other buckets, so existing tables must be rebuilt.
NUM_BUCKETS = 4096
SERIAL_DIGITS = 5

_PRECEDENCE_COLUMNS = ("source_file", "layout", "row_id", "delivery")


class CurrentSales:
    """Sales deduplicated by registry reference, with a side table for sales that have none.

    The current version is chosen by greatest file name, then standard over alternate layout, then
    greatest ``row_id``, then greatest delivery name. These columns are stored with each row, so
    deliveries can be replayed or applied out of order. Use delivery names that sort by time, so a
    record corrected in place supersedes its previous version and is not reverted by a replay.
    """

    def __init__(self, spark: SparkSession, folder: str):
        base_schema = build_schema(SALES, layout=TEXT, row_id=LONG, delivery=TEXT)
        current_schema = build_schema(base_schema, transaction_ref=TEXT, bucket=INT)
        self.table = ParquetTable(
            spark, f"{folder}/current", current_schema, ["bucket"]
        )
        self._unreferenced = ParquetTable(
            spark, f"{folder}/unreferenced", base_schema, ["delivery"]
        )

    def read(self) -> DataFrame:
        """Return the current version of the sale for each transaction reference."""
        return self.table.read().select("transaction_ref", *SALES.names)

    def read_unreferenced(self) -> DataFrame:
        """Return the sales that have no transaction reference, with their delivery name."""
        return self._unreferenced.read()

    def upsert(self, records: DataFrame, regions: RegionLookup, delivery: str) -> None:
        """Upsert a delivery of raw records. Rejected corrections leave existing rows unchanged."""
        reference = col("transaction_ref")
        records = records.withColumn("transaction_ref", strip_to_null(reference))
        run_concurrently(
            records.sparkSession,
            [
                lambda: self._merge(
                    records.filter(reference.isNotNull()), regions, delivery
                ),
                lambda: self._set_aside(
                    records.filter(reference.isNull()), regions, delivery
                ),
            ],
        )

    def _set_aside(
        self, records: DataFrame, regions: RegionLookup, delivery: str
    ) -> None:
        delivery_col = lit(delivery).alias("delivery")
        sales = clean_sales(records, regions, "layout", "row_id", delivery_col)
        self._unreferenced.overwrite_partitions(sales)

    def _merge(self, records: DataFrame, regions: RegionLookup, delivery: str) -> None:
        """Upsert new or newer rows, comparing versions on only the key and precedence columns."""
        keys = ["transaction_ref"]
        delivery_col = lit(delivery).alias("delivery")
        sales = clean_sales(records, regions, "layout", "row_id", *keys, delivery_col)
        # Spark keeps only each task's top-ranked row per reference before the shuffle.
        row_num = row_number().over(
            Window.partitionBy(keys).orderBy(*map(desc, _PRECEDENCE_COLUMNS))
        )
        latest = sales.withColumn("age", row_num).filter(col("age") == 1)
        incoming = Lookup(
            latest.withColumn("bucket", _reference_bucket(col("transaction_ref"))), keys
        )

        self.table.recover()
        partitions = [
            row.asDict() for row in incoming.table.select("bucket").distinct().collect()
        ]
        version = struct(*_PRECEDENCE_COLUMNS)
        existing_version = col("rival")
        existing = self.table.read_partitions(partitions).select(
            *keys, version.alias("rival")
        )
        joined = incoming.table.join(incoming.join(existing, "left_semi"), keys, "left")
        self.table.upsert(
            joined.filter(existing_version.isNull() | (version > existing_version)),
            keys,
        )


def _reference_bucket(reference: Column) -> Column:
    """Bucket by reference prefix. References are sequential, so a delivery touches few buckets.

    At most ``SERIAL_DIGITS`` trailing digits are stripped, which bounds the references per prefix.
    """
    prefix = regexp_replace(reference, f"[0-9]{{1,{SERIAL_DIGITS}}}$", "")
    return pmod(xxhash64(prefix), NUM_BUCKETS).cast("int")
