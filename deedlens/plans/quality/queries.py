"""Data quality queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deedlens.plans.cleaning.inputs import read_records, read_regions
from deedlens.plans.cleaning.records import clean_sales
from deedlens.plans.marts.definitions import (
    DEAL_SIZE_MART,
    SEASONAL_MART,
    run_model_checks,
    build_marts_without_medians,
)
from deedlens.plans.marts.queries import staged_sales
from deedlens.plans.marts.staging import roll_up, stage_sales
from deedlens.plans.marts.together import build_together
from deedlens.plans.quality import deliveries, files, profiles, records, warehouse
from deedlens.sources.layouts import ALTERNATE, STANDARD
from deedlens.sources.tables import read_table


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 13 checks on the staging model and the marts, and return each result.

    No check uses a median or a rank, so the marts are built without those columns.
    """
    totals = roll_up(staged_sales(spark, data_dir))
    return run_model_checks(totals, build_marts_without_medians(totals))


def profile_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse table's row, region and city counts and its year range."""
    return profiles.profile_sales(read_table(spark, data_dir, "warehouse_deeds"))


def approx_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reference and place counts, per extract file and overall."""
    return profiles.estimate_delivery_profile(
        read_table(spark, data_dir, "standard_extracts")
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the warehouse table."""
    return warehouse.run_null_checks(read_table(spark, data_dir, "warehouse_deeds"))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find classes, quarters and regions in the warehouse table that are not accepted values."""
    sales = read_table(spark, data_dir, "warehouse_deeds")
    return warehouse.find_unaccepted_values(
        sales, read_table(spark, data_dir, "region_aliases")
    )


def period_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each region's quarters, flagging those with no sales or unusually high or low counts."""
    return warehouse.period_coverage(staged_sales(spark, data_dir))


def reconcile_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile yearly warehouse row counts against the seasonal and deal-size marts."""
    sales = read_table(spark, data_dir, "warehouse_deeds")
    marts = build_together(stage_sales(sales)).marts
    return warehouse.reconcile_marts(
        sales, marts[SEASONAL_MART.name], marts[DEAL_SIZE_MART.name]
    )


def layout_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, unknown and reordered columns for every file in the landing directory."""
    return files.layout_drift(
        files.header_lines(read_table(spark, data_dir, "extract_lines"))
    )


def late_sales_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's sales by quarter to show those outside its reporting quarter."""
    return files.late_sales_by_file(read_table(spark, data_dir, "warehouse_deeds"))


def overlapping_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of loaded files that have sales in common."""
    return files.find_overlapping_files(read_table(spark, data_dir, "warehouse_deeds"))


def repeated_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate registry references, classified as copies or conflicting versions."""
    return records.repeated_references(read_records(spark, data_dir))


def supplied_unit_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose supplied unit price is missing or inconsistent with price and area."""
    return records.check_supplied_unit_prices(read_records(spark, data_dir, ALTERNATE))


def screen_incoming_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming sales priced above 5x or below 1/5 of their market's latest benchmark."""
    raw_records = read_records(spark, data_dir, STANDARD)
    incoming = clean_sales(raw_records, read_regions(spark, data_dir), "row_id")
    return records.detect_price_anomalies(incoming, staged_sales(spark, data_dir))


def repeated_sales_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's quarterly sales count and value before and after deduplication."""
    return deliveries.duplicate_sales_impact(staged_sales(spark, data_dir))


def outstanding_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of late-arriving sales still unreported per region and quarter."""
    return deliveries.estimate_unreported_sales(staged_sales(spark, data_dir))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each extract file's region, class, price and area drift from the warehouse."""
    incoming = clean_sales(read_records(spark, data_dir), read_regions(spark, data_dir))
    return deliveries.delivery_drift(
        stage_sales(incoming), staged_sales(spark, data_dir)
    )
