"""Deduplicate sale versions in a stream, since the registry resends rows and files."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from deedlens.functions.text import strip_to_null
from deedlens.operators.columns import with_columns_evaluated_once
from deedlens.plans.cleaning.records import is_sale, parse_sale_columns
from deedlens.schemas import DATE, DOUBLE, TEXT, build_schema
from deedlens.settings import session_settings
from deedlens.sources.parquet_table import ParquetTable
from deedlens.streaming.streams import (
    get_last_logged_batch_id,
    validate_checkpoint,
    start,
)

SALE_VERSION_SCHEMA = build_schema(
    transaction_ref=TEXT, date_gregorian=DATE, price=DOUBLE, area=DOUBLE
)

# Duplicates can arrive at any time, so state never expires. Keep it on disk, off the JVM heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def deduplicate_sale_versions(records: DataFrame) -> DataFrame:
    """Deduplicate valid sales on reference, date, price and area; a correction is a new version.

    Sales without a reference cannot be matched, so they are all emitted and bypass the state store.
    """
    transaction_ref = col("transaction_ref")
    records = records.withColumn("transaction_ref", strip_to_null(transaction_ref))
    sales_with_ref, sales_without_ref = (
        with_columns_evaluated_once(records.filter(condition), parse_sale_columns())
        .filter(is_sale())
        .select(SALE_VERSION_SCHEMA.names)
        for condition in (transaction_ref.isNotNull(), transaction_ref.isNull())
    )
    return (
        _deduplicate_before_shuffle(sales_with_ref)
        .dropDuplicates()
        .unionByName(sales_without_ref)
    )


def write_distinct_versions(
    records: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append the output of :func:`deduplicate_sale_versions` to a Parquet sink exactly once."""
    spark = records.sparkSession
    validate_checkpoint(
        spark,
        get_last_logged_batch_id(spark, f"{output_dir}/_spark_metadata"),
        checkpoint_dir,
    )
    writer = (
        deduplicate_sale_versions(records)
        .writeStream.format("parquet")
        .option("path", output_dir)
    )
    with session_settings(spark, _ROCKSDB_STATE_STORE_CONF):
        return start(writer, checkpoint_dir, trigger_interval)


def read_versions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all sale versions written to the output directory so far."""
    return ParquetTable(spark, output_dir, SALE_VERSION_SCHEMA).read()


def _deduplicate_before_shuffle(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, as streaming deduplication has no map-side step.

    Otherwise a sale with millions of duplicates would shuffle all of them to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(
                batch.column_names, use_threads=False
            )
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
