"""Run jobs on the tables in a data directory, each writing to a new folder in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deedlens.jobs import export, relabel
from deedlens.jobs.check import build_data_dictionary
from deedlens.jobs.incremental import MartStore
from deedlens.jobs.publish import PublishedStore
from deedlens.jobs.quarantine import write_quarantine
from deedlens.jobs.reload import SalesByFile
from deedlens.jobs.transform import transform
from deedlens.jobs.upsert import CurrentSales
from deedlens.plans.cleaning.inputs import read_records, read_regions
from deedlens.plans.cleaning.records import clean_sales
from deedlens.plans.dashboard.selection import ARABIC, ENGLISH
from deedlens.plans.marts.definitions import MODEL_CHECKS, SEASONAL_MART
from deedlens.plans.marts.queries import staged_sales
from deedlens.runtime import new_work_dir
from deedlens.schemas import SALES
from deedlens.sources.catalog import create_work_schema, register_table
from deedlens.sources.lake import read_quarters, open_sales_lake
from deedlens.sources.layouts import ALTERNATE, STANDARD
from deedlens.sources.parquet_table import ParquetTable, build_partition_filter
from deedlens.sources.tables import read_table, get_table_path

SOURCE = "warehouse_deeds"


def build_marts(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Publish the models, in a new schema by default, and return their row and check counts."""
    schema = schema or create_work_schema(spark, "marts")
    source = f"{schema}.{SOURCE}"
    register_table(ParquetTable(spark, get_table_path(data_dir, SOURCE), SALES), source)
    return transform(
        spark, source, schema, read_table(spark, data_dir, "region_aliases")
    ).models


def describe_published_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the source and its models and return their data dictionary from the catalog."""
    schema = create_work_schema(spark, "marts")
    build_marts(spark, data_dir, schema)
    return build_data_dictionary(
        spark, {name: f"{schema}.{name}" for name in (SOURCE, *MODEL_CHECKS)}
    )


def export_marts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three marts as CSV and return the lines read back from the files."""
    export_dir = new_work_dir(spark, "exports")
    export.export_marts(staged_sales(spark, data_dir), export_dir)
    return export.read_exported_lines(spark, export_dir)


def dashboard_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the marts and compute every figure in the default dashboard view from the files."""
    export_dir = new_work_dir(spark, "exports")
    export.export_marts(staged_sales(spark, data_dir), export_dir)
    return export.dashboard(
        spark, export_dir, read_table(spark, data_dir, "city_names")
    )


def choices_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the seasonal mart and read the English and Arabic dashboard filter options from it."""
    export_dir = new_work_dir(spark, "exports")
    seasonal = SEASONAL_MART.build(staged_sales(spark, data_dir))
    export.export_tables(spark, {SEASONAL_MART.name: seasonal}, export_dir)
    return export.get_dashboard_filter_options(spark, export_dir, [ENGLISH, ARABIC])


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records excluded from the marts and return their reasons and raw values."""
    rejected = write_quarantine(
        read_records(spark, data_dir), new_work_dir(spark, "quarantine")
    )
    return rejected.select(
        "layout",
        "row_id",
        "source_file",
        "reason",
        col("price").alias("raw_price"),
        col("area").alias("raw_area"),
        col("date_gregorian").alias("raw_date"),
    )


def lake_period_scan(
    spark: SparkSession,
    data_dir: str,
    first_quarter: int = 202204,
    last_quarter: int = 202303,
) -> DataFrame:
    """Write the warehouse table to a lake partitioned by quarter and read a range of quarters."""
    lake = open_sales_lake(spark, new_work_dir(spark, "lake"))
    lake.overwrite(read_table(spark, data_dir, SOURCE))
    return read_quarters(lake, first_quarter, last_quarter)


def reload_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the extracts by source file into a copy of the warehouse table and return it."""
    table = SalesByFile(spark, new_work_dir(spark, "sales_by_file"))
    table.load(read_table(spark, data_dir, SOURCE))
    table.reload(read_records(spark, data_dir), read_regions(spark, data_dir))
    return table.read()


def publish_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the extracts to the stored sales, marts and exports; return the changed figures."""
    store = PublishedStore(spark, new_work_dir(spark, "published"))
    store.load(read_table(spark, data_dir, SOURCE))
    records = read_records(spark, data_dir)
    regions = read_regions(spark, data_dir)
    return store.publish(
        records, regions, "extracts", new_work_dir(spark, "exports")
    ).changes


def upsert_by_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each extract table as a delivery and return the current version of every sale."""
    table = CurrentSales(spark, new_work_dir(spark, "current_sales"))
    regions = read_regions(spark, data_dir)
    for layout in (ALTERNATE, STANDARD):
        table.upsert(read_records(spark, data_dir, layout), regions, delivery=layout)
    return table.read()


def incremental_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the alternate extracts to the marts; return the seasonal mart, flagging updated rows."""
    store = MartStore(spark, new_work_dir(spark, "mart_store"))
    store.add_delivery(read_table(spark, data_dir, SOURCE), "warehouse")
    sales = clean_sales(
        read_records(spark, data_dir, ALTERNATE), read_regions(spark, data_dir)
    )
    quarters = store.add_delivery(sales, ALTERNATE)
    return store.read(SEASONAL_MART).withColumn(
        "refreshed", build_partition_filter(quarters)
    )


def relabel_unknown_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel unknown regions in a copy of the warehouse table and return counts per region."""
    sales = read_table(spark, data_dir, SOURCE)
    table = relabel.store_by_region_status(spark, sales, new_work_dir(spark, "sales"))
    return relabel.relabel_unknown_regions(table, read_regions(spark, data_dir))
