"""Queries that build the staging model and the marts from a data directory's warehouse table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deedlens.plans.marts import deal_size, growth, seasonal
from deedlens.plans.marts.staging import stage_sales
from deedlens.sources.tables import read_table


def staged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, dated sales with class labels and price per square metre."""
    return stage_sales(read_table(spark, data_dir, "warehouse_deeds"))


def seasonal_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count, total value and median and mean price per region and quarter."""
    return seasonal.seasonal_patterns(staged_sales(spark, data_dir))


def emerging_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cities ranked by the compound annual growth rate of their transaction count."""
    return growth.emerging_cities(staged_sales(spark, data_dir))


def deal_size_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median and mean price and area per quarter, region and class."""
    return deal_size.deal_size_trends(staged_sales(spark, data_dir))


def yearly_city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction count, total value and median prices per city and year."""
    return growth.yearly_stats(staged_sales(spark, data_dir))


def growth_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's year span and eligibility status for the growth ranking."""
    return growth.evaluate_eligibility(
        growth.yearly_stats(staged_sales(spark, data_dir), medians=())
    )


def emerging_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return districts ranked by growth, both nationwide and within their city."""
    return growth.emerging_districts(staged_sales(spark, data_dir))


def growth_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city ranking as of the end of each year, to show whether top ranks persist."""
    return growth.rank_history(
        growth.yearly_stats(staged_sales(spark, data_dir), medians=())
    )
