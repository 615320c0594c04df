"""Metadata for each published model: name, schema, sort order and data quality checks."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from deedlens import schemas
from deedlens.functions.classes import CLASS_LABELS, OTHER_CLASS
from deedlens.functions.dates import QUARTERS
from deedlens.operators.checks import AcceptedValues, NotNull, run_checks
from deedlens.operators.columns import union_by_name
from deedlens.plans.marts.deal_size import DEAL_SIZE_KEYS, deal_size_trends
from deedlens.plans.marts.growth import (
    CITY_KEYS,
    emerging_cities,
    compute_growth_rates,
    yearly_stats,
)
from deedlens.plans.marts.seasonal import SEASONAL_KEYS, seasonal_patterns
from deedlens.plans.marts.staging import ROLLUP_COUNT_COLUMN


@dataclass(frozen=True)
class Mart:
    """A table that is built from staged sales and exported in a fixed sort order.

    ``key`` is its unique key, and ``sums`` lists the columns that hold summed prices.
    """

    name: str
    build: Callable[[DataFrame], DataFrame]
    schema: StructType
    key: tuple[str, ...]
    order: tuple[str, ...]
    sums: tuple[str, ...] = ("total_value",)


STAGING_TABLE = "staged_sales"
SEASONAL_MART = Mart(
    "seasonal_patterns",
    seasonal_patterns,
    schemas.SEASONAL_PATTERNS,
    SEASONAL_KEYS,
    order=("region_en", "year", "quarter", "region_ar"),
)
GROWTH_MART = Mart(
    "emerging_cities",
    emerging_cities,
    schemas.EMERGING_CITIES,
    CITY_KEYS,
    order=("growth_rank",),
    sums=("base_value", "latest_value"),
)
DEAL_SIZE_MART = Mart(
    "deal_size_trends",
    deal_size_trends,
    schemas.DEAL_SIZE_TRENDS,
    DEAL_SIZE_KEYS,
    order=(
        "year_quarter",
        "classification_ar",
        "region_en",
        "region_ar",
        "year",
        "quarter",
    ),
)
MARTS = (SEASONAL_MART, GROWTH_MART, DEAL_SIZE_MART)
# In outputs that combine the marts, a city's latest-year metrics map to the common column names.
GROWTH_METRIC_RENAMES = {
    "latest_transactions": "transaction_count",
    "latest_value": "total_value",
    "latest_median_price": "median_price",
}

MODEL_CHECKS = {
    STAGING_TABLE: (
        NotNull("region_en"),
        NotNull("price"),
        NotNull("area"),
        NotNull("year"),
        NotNull("classification_en"),
        AcceptedValues("classification_en", (*CLASS_LABELS.values(), OTHER_CLASS)),
    ),
    SEASONAL_MART.name: (
        NotNull("quarter"),
        AcceptedValues("quarter", QUARTERS),
        NotNull("region_en"),
    ),
    GROWTH_MART.name: (NotNull("city"), NotNull("transaction_cagr")),
    DEAL_SIZE_MART.name: (NotNull("year_quarter"), NotNull("classification_en")),
}


def build_marts_without_medians(totals: DataFrame) -> dict[str, DataFrame]:
    """Build the marts from the rollup, keyed by name, omitting medians and the growth rank."""
    return {
        SEASONAL_MART.name: seasonal_patterns(
            totals, medians=(), weight=ROLLUP_COUNT_COLUMN
        ),
        GROWTH_MART.name: compute_growth_rates(
            yearly_stats(totals, medians=(), weight=ROLLUP_COUNT_COLUMN)
        ),
        DEAL_SIZE_MART.name: deal_size_trends(
            totals, medians=(), weight=ROLLUP_COUNT_COLUMN
        ),
    }


def run_model_checks(totals: DataFrame, marts: Mapping[str, DataFrame]) -> DataFrame:
    """Check the staging model (via its rollup) and the named marts, returning one row per check."""

    def check_model(name: str) -> DataFrame:
        df, weight = (
            (totals, ROLLUP_COUNT_COLUMN)
            if name == STAGING_TABLE
            else (marts[name], None)
        )
        return run_checks(df, MODEL_CHECKS[name], weight)

    return union_by_name(
        check_model(n).select(lit(n).alias("table_name"), "*") for n in MODEL_CHECKS
    )
