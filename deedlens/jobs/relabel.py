"""Backfill the region of stored sales whose region was unknown at load time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from deedlens.operators.columns import union_by_name
from deedlens.plans.cleaning.regions import UNKNOWN_REGION, RegionLookup
from deedlens.runtime import checkpoint
from deedlens.schemas import SALES, TEXT, build_schema
from deedlens.sources.catalog import refresh_table
from deedlens.sources.parquet_table import ParquetTable, build_partition_filter

REGION_COLUMNS = ("region_ar", "region_en")


def store_by_region_status(
    spark: SparkSession, sales: DataFrame, folder: str
) -> ParquetTable:
    """Write sales with unknown regions in their own partition, so a backfill rewrites only them."""
    table = ParquetTable(
        spark, folder, build_schema(SALES, loaded_as=TEXT), ["loaded_as"]
    )
    status = when(col("region_en") == UNKNOWN_REGION, "unknown").otherwise("known")
    table.overwrite(sales.withColumn("loaded_as", status))
    return table


def relabel_unknown_regions(
    table: ParquetTable, regions: RegionLookup, catalog_table: str | None = None
) -> DataFrame:
    """Apply the region aliases to the ``Unknown`` rows of a lake or other partitioned sales table.

    Only partitions in which a region name changes are rewritten. Returns the updated table's row
    count per region and the number of rows this call relabelled. If a catalog table points at these
    files, pass its name as ``catalog_table`` to invalidate the session's cached file listing.
    """
    table.recover()
    sales = table.read()
    is_unknown = col("region_en").eqNullSafe(UNKNOWN_REGION)
    unknown_counts = (
        sales.filter(is_unknown).groupBy(*table.partition_by, *REGION_COLUMNS).count()
    )
    changes = checkpoint(
        regions.canonicalize(
            unknown_counts.withColumn("before", struct(*REGION_COLUMNS))
        ).filter(col("before") != struct(*REGION_COLUMNS))
    )
    partitions = [
        row.asDict() for row in changes.select(*table.partition_by).distinct().collect()
    ]
    if partitions:
        affected = sales.filter(build_partition_filter(partitions))
        relabelled = regions.canonicalize(affected.filter(is_unknown))
        table.rewrite_partitions(affected.filter(~is_unknown).unionByName(relabelled))
    if catalog_table:
        refresh_table(table.spark, catalog_table)

    counts = [
        table.read().groupBy(*REGION_COLUMNS).agg(count("*").alias("row_count")),
        changes.select(*REGION_COLUMNS, col("count").alias("relabelled_rows")),
    ]
    sum_exprs = [F.sum(name).alias(name) for name in ("row_count", "relabelled_rows")]
    return union_by_name(counts).groupBy(*REGION_COLUMNS).agg(*sum_exprs).fillna(0)
