"""The growth mart: locations ranked by compound annual growth rate (CAGR) of transaction count.

Sales are first aggregated to one row per location and year. A second aggregation then selects each
location's first and last year, which avoids a self-join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    max_by,
    min_by,
    when,
)

from deedlens.functions.numbers import compound_growth, round_half_away
from deedlens.functions.text import all_non_empty
from deedlens.operators.joins import Lookup
from deedlens.operators.quantiles import aggregate_with_quantiles
from deedlens.operators.ranking import asc_nulls_last, with_row_number
from deedlens.plans.marts.staging import median_aggregates, sale_count
from deedlens.runtime import checkpoint

CITY_KEYS = ("city", "region_en", "region_ar")
DISTRICT_KEYS = ("district", *CITY_KEYS)
GROWTH_MEDIANS = ("price", "price_per_m2")
RANKED = "ranked"
_RATE_COLUMNS = ("transaction_cagr", "value_cagr")

RATE_DECIMALS = 4
# Rates are compared at this precision, so that equal ratios tie despite floating-point noise.
RANKING_DECIMALS = 10
TIE_BREAKERS = ("region_en", "city", "region_ar", "district")


@dataclass(frozen=True)
class GrowthRules:
    """Ranking eligibility thresholds: years between first and last sale, and base-year sales."""

    min_year_span: int = 2
    min_base_transactions: int = 10

    def status(self) -> Column:
        """Return ``ranked`` or the first failed rule for a :func:`get_first_and_last_year_stats` row."""
        return (
            when(col("city").isNull(), "no_city")
            .when(col("year_span") < self.min_year_span, "short_span")
            .when(col("base_transactions") < self.min_base_transactions, "small_base")
            .otherwise(RANKED)
        )


DEFAULT_RULES = GrowthRules()


def yearly_stats(
    staged: DataFrame,
    place: Sequence[str] = CITY_KEYS,
    medians: Sequence[str] = GROWTH_MEDIANS,
    weight: str | None = None,
) -> DataFrame:
    """Compute transaction count, total value and median prices per location and year."""
    metrics = {
        "annual_transactions": sale_count(weight),
        "annual_value": F.sum("price"),
        **median_aggregates(medians),
    }
    return aggregate_with_quantiles(staged, [*place, "year"], metrics)


def get_first_and_last_year_stats(
    yearly: DataFrame, place: Sequence[str] = CITY_KEYS
) -> DataFrame:
    """Return each location's first- and last-year metrics, plus any medians for its last year."""
    median_columns = [name for name in yearly.columns if name.startswith("median_")]
    return yearly.groupBy(*place).agg(
        F.min("year").alias("base_year"),
        F.max("year").alias("latest_year"),
        (F.max("year") - F.min("year")).alias("year_span"),
        count("*").cast("int").alias("active_years"),
        min_by("annual_transactions", "year").alias("base_transactions"),
        max_by("annual_transactions", "year").alias("latest_transactions"),
        min_by("annual_value", "year").alias("base_value"),
        max_by("annual_value", "year").alias("latest_value"),
        *(max_by(name, "year").alias(f"latest_{name}") for name in median_columns),
    )


def evaluate_eligibility(
    yearly: DataFrame, rules: GrowthRules = DEFAULT_RULES
) -> DataFrame:
    """Return each city's year span and ranking eligibility status."""
    return (
        get_first_and_last_year_stats(yearly)
        .drop("base_value", "latest_value")
        .withColumn("status", rules.status())
    )


def compute_growth_rates(
    yearly: DataFrame,
    place: Sequence[str] = CITY_KEYS,
    rules: GrowthRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the CAGR of transaction count and value for each location eligible for ranking."""
    eligible = (
        get_first_and_last_year_stats(yearly, place)
        .filter(rules.status() == RANKED)
        .drop("active_years")
    )
    return eligible.withColumns(
        {
            "transaction_cagr": _rounded_cagr("transactions", RATE_DECIMALS),
            "value_cagr": _rounded_cagr("value", RATE_DECIMALS),
        }
    )


def with_growth_rank(rates: DataFrame, place: Sequence[str] = CITY_KEYS) -> DataFrame:
    """Add ``growth_rank`` to :func:`compute_growth_rates` output, keeping rows with negative growth."""
    return with_row_number(rates, _growth_sort_keys(place), "growth_rank")


def rank_cities(yearly: DataFrame, rules: GrowthRules = DEFAULT_RULES) -> DataFrame:
    """Build the growth mart from city-level :func:`yearly_stats`."""
    return with_growth_rank(compute_growth_rates(yearly, CITY_KEYS, rules))


def emerging_cities(staged: DataFrame, rules: GrowthRules = DEFAULT_RULES) -> DataFrame:
    """Build the growth mart from staged sales."""
    return _rank_locations(staged.filter(col("city").isNotNull()), CITY_KEYS, rules)


def emerging_districts(
    staged: DataFrame, rules: GrowthRules = DEFAULT_RULES
) -> DataFrame:
    """Rank named districts by the same rules as cities, both nationwide and within their city."""
    district_sales = staged.filter(col("city").isNotNull() & all_non_empty("district"))
    ranked = _rank_locations(district_sales, DISTRICT_KEYS, rules)
    return with_row_number(
        ranked, asc_nulls_last("growth_rank"), "rank_in_city", within=CITY_KEYS
    )


def _rank_locations(
    staged: DataFrame, place: Sequence[str], rules: GrowthRules
) -> DataFrame:
    """Rank locations using counts alone, computing medians only for each eligible one's latest year."""
    rates = compute_growth_rates(yearly_stats(staged, place, medians=()), place, rules)
    join_keys = [*place, "latest_year"]
    eligible_lookup = Lookup(rates, join_keys)
    [(max_group_size,)] = (
        eligible_lookup.table.agg(F.max("latest_transactions")).fillna(0).collect()
    )
    latest_sales = eligible_lookup.join(
        staged.withColumnRenamed("year", "latest_year"), "left_semi"
    )
    median_aggs = {
        f"latest_{name}": median
        for name, median in median_aggregates(GROWTH_MEDIANS).items()
    }
    enriched = eligible_lookup.join(
        aggregate_with_quantiles(latest_sales, join_keys, median_aggs, max_group_size),
        "inner",
    )
    non_rate_columns = [name for name in rates.columns if name not in _RATE_COLUMNS]
    return with_growth_rank(
        enriched.select(*non_rate_columns, *median_aggs, *_RATE_COLUMNS), place
    )


def rank_history(yearly: DataFrame, rules: GrowthRules = DEFAULT_RULES) -> DataFrame:
    """Return the city ranking as of the end of each year, with the previous year's rank."""
    yearly = checkpoint(yearly)
    [(years,)] = yearly.agg(collect_set("year")).collect()
    as_of_years = F.filter(
        lit(years).cast("array<int>"), lambda year: year >= col("year")
    )
    snapshots = yearly.withColumn("as_of_year", explode(as_of_years))
    rates = compute_growth_rates(snapshots, ["as_of_year", *CITY_KEYS], rules)
    ranked = with_row_number(
        rates, _growth_sort_keys(CITY_KEYS), "growth_rank", within=["as_of_year"]
    )
    prev_year_window = (
        Window.partitionBy(*CITY_KEYS).orderBy("as_of_year").rangeBetween(-1, -1)
    )
    return ranked.select(
        "as_of_year",
        *CITY_KEYS,
        "latest_year",
        "transaction_cagr",
        "growth_rank",
        F.max("growth_rank").over(prev_year_window).alias("previous_rank"),
    )


def _rounded_cagr(metric: str, decimals: int) -> Column:
    base = col(f"base_{metric}")
    latest = col(f"latest_{metric}")
    return round_half_away(compound_growth(base, latest, col("year_span")), decimals)


def _growth_sort_keys(place: Sequence[str]) -> list[Column]:
    tie_breakers = [name for name in TIE_BREAKERS if name in place]
    return [
        _rounded_cagr("transactions", RANKING_DECIMALS).desc(),
        *asc_nulls_last(*tie_breakers),
    ]
