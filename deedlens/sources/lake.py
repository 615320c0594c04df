"""Data lake layouts for cleaned sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from deedlens.schemas import SALES, TEXT, build_schema
from deedlens.sources import filesystem
from deedlens.sources.parquet_table import ParquetTable

LOAD_DIRS = ("load-a", "load-b")
_LOAD_MARKER_PREFIX = "_LOADED-"


def open_sales_lake(spark: SparkSession, path: str) -> ParquetTable:
    """Return the full-load table, with one partition per quarter and one for undated sales.

    If :func:`replace_lake` has been used on ``path``, return its latest committed load.
    """
    load_count = _count_committed_loads(spark, path)
    return _quarter_partitioned_table(
        spark, _get_load_dir(path, load_count - 1) if load_count else path
    )


def replace_lake(path: str, clustered_sales: DataFrame) -> ParquetTable:
    """Write a full load, then commit it as the table that :func:`open_sales_lake` returns.

    Loads alternate between two directories. A failed load leaves the current table intact, and
    the previous load is retained until the next one overwrites it.
    """
    spark = clustered_sales.sparkSession
    filesystem.require_allowed_prefixes(spark, path, LOAD_DIRS)
    load_count = _count_committed_loads(spark, path)
    lake = _quarter_partitioned_table(spark, _get_load_dir(path, load_count))
    lake.overwrite(clustered_sales, clustered=True)
    filesystem.touch(spark, f"{path}/{_LOAD_MARKER_PREFIX}{load_count + 1}")
    return lake


def _quarter_partitioned_table(spark: SparkSession, path: str) -> ParquetTable:
    return ParquetTable(spark, path, SALES, ["year_quarter"])


def _get_load_dir(path: str, load_index: int) -> str:
    return f"{path}/{LOAD_DIRS[load_index % len(LOAD_DIRS)]}"


def _count_committed_loads(spark: SparkSession, path: str) -> int:
    markers = [
        name
        for name in filesystem.list_names(spark, path)
        if name.startswith(_LOAD_MARKER_PREFIX)
    ]
    return max(
        (int(marker.removeprefix(_LOAD_MARKER_PREFIX)) for marker in markers), default=0
    )


def read_quarters(
    lake: ParquetTable, start_quarter: int, end_quarter: int
) -> DataFrame:
    """Read the sales in an inclusive range of quarters, such as 202204 to 202303.

    Partition pruning limits the scan to those quarters.
    """
    return lake.read().filter(col("year_quarter").between(start_quarter, end_quarter))


def open_delivery_lake(spark: SparkSession, path: str) -> ParquetTable:
    """Return the incrementally loaded table, partitioned by year, quarter and delivery."""
    schema = build_schema(SALES, delivery=TEXT)
    sort_columns = ["region_en", "property_classification"]
    return ParquetTable(
        spark, path, schema, ["year", "quarter", "delivery"], sort_columns
    )


def append_delivery(lake: ParquetTable, sales: DataFrame, delivery_name: str) -> bool:
    """Write a delivery to an :func:`open_delivery_lake` table; return whether it already existed.

    A redelivery overwrites the same partitions and is rejected if it would leave a stale one.
    """
    if not delivery_name:
        raise ValueError("A delivery needs a name.")
    lake.require_own_layout()
    existing_quarters = read_delivery(lake, delivery_name).select("year", "quarter")
    is_redelivery = not existing_quarters.isEmpty()
    if (
        is_redelivery
        and not existing_quarters.subtract(
            sales.select(existing_quarters.columns)
        ).isEmpty()
    ):
        raise filesystem.StorageError(
            f"Delivery {delivery_name} is already stored with other quarters."
        )
    lake.overwrite_partitions(sales.withColumn("delivery", lit(delivery_name)))
    return is_redelivery


def read_delivery(lake: ParquetTable, delivery_name: str) -> DataFrame:
    """Read the stored sales of one delivery."""
    return lake.read_partitions([{"delivery": delivery_name}])
