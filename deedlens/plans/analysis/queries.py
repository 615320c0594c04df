"""Market analysis queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deedlens.plans.analysis import activity, change, comparables, prices
from deedlens.plans.cleaning.inputs import read_records, read_regions
from deedlens.plans.cleaning.records import clean_sales
from deedlens.plans.marts.growth import yearly_stats
from deedlens.plans.marts.queries import staged_sales
from deedlens.sources.layouts import ALTERNATE


def quarter_outperformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the quarters that consistently outperform their year in each region."""
    return activity.quarter_outperformance(staged_sales(spark, data_dir))


def rolling_city_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's rolling 90-day sales with the same window a year earlier, per day."""
    return activity.rolling_city_activity(staged_sales(spark, data_dir))


def market_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly market size and median unit price by nation, region, city and district."""
    return activity.market_drilldown(staged_sales(spark, data_dir))


def approx_busiest_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to find the districts with at least 0.5% of a year's sales."""
    return activity.approx_top_districts(staged_sales(spark, data_dir))


def deal_size_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute QoQ and YoY ratios of median price, area and unit price."""
    return prices.deal_size_changes(staged_sales(spark, data_dir))


def approx_deal_size_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the deal-size medians in a single pass over the sales."""
    return prices.approximate_deal_sizes(staged_sales(spark, data_dir))


def price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price percentiles and the top decile's value share per year, region and class."""
    return prices.price_distribution(staged_sales(spark, data_dir))


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose unit price suggests a nominal price or a data entry error."""
    return prices.unit_price_outliers(staged_sales(spark, data_dir))


def comparable_sale_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sale's value from the last three months' sales in its class and district."""
    return comparables.estimate_values_from_comparables(staged_sales(spark, data_dir))


def parcel_resales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resold parcels with their holding period in days and price change."""
    records_df = read_records(spark, data_dir, ALTERNATE)
    region_lookup = read_regions(spark, data_dir)
    return comparables.parcel_resales(
        clean_sales(records_df, region_lookup, "row_id", "plat", "parcel")
    )


def growth_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the ranked cities with statistically significant growth or decline."""
    return change.growth_confidence(
        yearly_stats(staged_sales(spark, data_dir), medians=())
    )


def value_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each region's yearly value change into volume, class mix, area and unit price."""
    return change.value_change_breakdown(staged_sales(spark, data_dir))
