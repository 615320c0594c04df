"""Tukey's median polish of residential unit prices by city and quarter."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    exp,
    from_json,
    inline,
    lit,
    map_from_entries,
    struct,
    transform,
)

from deedlens.functions.classes import RESIDENTIAL
from deedlens.functions.numbers import finite_log
from deedlens.keys import CITY_KEY
from deedlens.operators.quantiles import array_median, median, aggregate_with_quantiles
from deedlens.runtime import checkpoint


def city_price_levels(staged: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Decompose each city's quarterly median into a city level, a period factor and a residual.

    A residual factor well above 1 indicates a local boom. Each city's quarters are collected into
    one row, so its level needs no shuffle and each iteration is a single job that returns one
    value per quarter.
    """
    residential_sales = staged.filter(col("classification_en") == RESIDENTIAL)
    quarterly_medians = aggregate_with_quantiles(
        residential_sales.dropna(subset=["city", "year_quarter"]),
        [*CITY_KEY, "year_quarter"],
        {"median_price_per_m2": median("price_per_m2")},
    ).withColumn("level", finite_log(col("median_price_per_m2")))
    quarters = collect_list(struct("year_quarter", "median_price_per_m2", "level"))
    cities = checkpoint(
        quarterly_medians.groupBy(*CITY_KEY).agg(quarters.alias("quarters"))
    )
    city_count = cities.count()

    period_effects = _to_map_literal({})
    fitted = cities.select(*CITY_KEY, lit(0.0).alias("city_effect"), inline("quarters"))
    for _ in range(num_iterations):
        fitted = _with_city_effects(cities, period_effects)
        period_medians = aggregate_with_quantiles(
            fitted.withColumn("rest", col("level") - col("city_effect")),
            ["year_quarter"],
            {"effect": median("rest")},
            largest_group=city_count,
        )
        period_effects = _to_map_literal(dict(period_medians.collect()))

    period_effect = coalesce(period_effects[col("year_quarter")], lit(0.0))
    return fitted.select(
        *CITY_KEY,
        "year_quarter",
        "median_price_per_m2",
        exp("city_effect").alias("city_level"),
        exp(period_effect).alias("period_factor"),
        exp(col("level") - col("city_effect") - period_effect).alias("residual_factor"),
    )


def _with_city_effects(cities: DataFrame, period_effects: Column) -> DataFrame:
    def subtract_period_effect(quarter: Column) -> Column:
        return quarter["level"] - coalesce(
            period_effects[quarter["year_quarter"]], lit(0.0)
        )

    return (
        cities.withColumn("rests", transform("quarters", subtract_period_effect))
        .withColumn("city_effect", array_median(col("rests")))
        .select(*CITY_KEY, "city_effect", inline("quarters"))
    )


def _to_map_literal(effects: Mapping[int, float]) -> Column:
    """Build a map column from a single JSON literal, to avoid passing each entry separately."""
    entries = json.dumps(
        [{"key": quarter, "value": effect} for quarter, effect in effects.items()]
    )
    return map_from_entries(
        from_json(lit(entries), "array<struct<key:int,value:double>>")
    )
