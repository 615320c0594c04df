"""Register the sales written by any load job in the catalog, so marts can be built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deedlens.jobs.incremental import MartStore
from deedlens.jobs.publish import PublishedStore
from deedlens.jobs.reload import SalesByFile
from deedlens.jobs.upsert import CurrentSales
from deedlens.sources import filesystem
from deedlens.sources.catalog import register_table
from deedlens.sources.lake import open_delivery_lake, open_sales_lake


def register_store(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Register the sales in ``folder`` as an external table, inferring store type from the layout.

    A full load must be complete. The other stores are updated per partition, and any staged change
    that has not been swapped in is recovered first. Their tables also expose metadata columns and,
    for stores partitioned by source file, a null-price marker row per file, which staging drops.
    """
    incremental_tables = [
        open_delivery_lake(spark, folder),
        SalesByFile(spark, folder).table,
        CurrentSales(spark, folder).table,
        MartStore(spark, folder).sales,
        PublishedStore(spark, folder).sales.table,
    ]
    for table in incremental_tables:
        if filesystem.glob_paths(spark, table.path, f"{table.partition_by[0]}=*"):
            table.recover()
            return register_table(table, table_name)
    lake = open_sales_lake(spark, folder)
    filesystem.require_success_marker(spark, lake.path)
    return register_table(lake, table_name)
