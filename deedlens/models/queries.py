"""Named queries that fit each model to the warehouse table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deedlens.models import (
    anomalies,
    forecast,
    price_index,
    price_levels,
    property_type,
    segments,
    valuation,
)
from deedlens.plans.marts.queries import staged_sales


def mix_adjusted_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quarterly price index that controls for district and class."""
    return price_index.mix_adjusted_index(staged_sales(spark, data_dir))


def robust_city_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose residential unit prices into a city level, a period factor and a residual."""
    return price_levels.city_price_levels(staged_sales(spark, data_dir))


def price_valuation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices for the latest year's sales with a model trained on earlier years."""
    return valuation.predict_latest_year_prices(staged_sales(spark, data_dir)).sales


def impute_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sale with a predicted property type."""
    return property_type.impute_property_types(staged_sales(spark, data_dir)).sales


def forecast_city_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's quarterly sales for next year, with a backtest on the latest year."""
    return forecast.forecast_city_sales(staged_sales(spark, data_dir))


def city_market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into five segments by volume, price level, lot size and residential share."""
    return segments.segment_cities(staged_sales(spark, data_dir))


def unusual_deal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sale's anomaly score from its price, area, class, location and timing."""
    return anomalies.score_deals(staged_sales(spark, data_dir))
