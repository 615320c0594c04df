"""Compute an anomaly score for each sale and identify its main contributing factor.

A deal's probability is factorised with the chain rule: location, period and class given the city,
lot size given the class, weekday, and price given all of these. Each factor contributes a
surprisal, the log ratio of a typical value's probability to the observed value's. A fully typical
deal therefore scores 0, and a price that is normal in one city can be anomalous in another.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dayofweek,
    exp,
    greatest,
    isnull,
    lit,
    log,
    log1p,
    nullif,
    percentile_approx,
    when,
)

from deedlens.keys import CITY_KEY, DEAL_COLUMNS, DISTRICT_KEY
from deedlens.models.price_surface import PriceSurface, size_band
from deedlens.operators.joins import Lookup, null_safe_join, lookup_join
from deedlens.plans.marts.staging import log_unit_price
from deedlens.runtime import checkpoint, run_concurrently

# Feature name -> (column to score, columns to condition on).
CATEGORICAL_FEATURES = {
    "area": ("lot_band", ("classification_en",)),
    "class": ("classification_en", CITY_KEY),
    "period": ("year", CITY_KEY),
    "weekday": ("weekday", ("region_en",)),
}
# Pseudo-count that smooths each group's distribution toward that of its parent group.
PRIOR_SALES = 10
# A location scores 0 if it has at least this fraction of the volume of a typical sale's location.
TYPICAL_PLACE_SHARE = 0.05
# Price residuals are modelled as Student's t: its degrees of freedom and median absolute value.
DEGREES_OF_FREEDOM, MEDIAN_T = 4, 0.741
_MIN_PRICE_SCALE = 0.01


def score_deals(staged: DataFrame) -> DataFrame:
    """Return each sale with ``expected_price``, six surprisals, their sum and ``main_reason``.

    ``main_reason`` is null when all surprisals are zero.
    """
    sales = staged.withColumns(
        {"lot_band": size_band(), "weekday": dayofweek("date_gregorian")}
    )
    tasks = [
        partial(PriceSurface.fit, staged),
        partial(_build_rarity_lookups, sales),
        partial(_build_place_rarity_lookup, staged),
    ]
    surface, rarity_lookups, place_lookup = run_concurrently(staged.sparkSession, tasks)

    scored = surface.with_expected_level(sales)
    scored = scored.withColumn("price_surprise", _price_surprisal(scored))
    for lookup in (place_lookup, *rarity_lookups):
        scored = lookup.join(scored)

    score_cols = {
        name: f"{name}_surprise" for name in ("price", "place", *CATEGORICAL_FEATURES)
    }
    max_score = nullif(greatest(*score_cols.values()), lit(0.0))
    reasons = [
        when(col(column) == max_score, name) for name, column in score_cols.items()
    ]
    return scored.fillna(0.0, subset=list(score_cols.values())).select(
        *DEAL_COLUMNS,
        "source_file",
        (col("area") * exp("expected_level")).alias("expected_price"),
        *score_cols.values(),
        sum(map(col, score_cols.values())).alias("unusual_score"),
        coalesce(*reasons).alias("main_reason"),
    )


def _build_rarity_lookups(sales: DataFrame) -> list[Lookup]:
    """Build a surprisal lookup for each categorical feature from a single scan."""
    columns = {
        name
        for column, group_cols in CATEGORICAL_FEATURES.values()
        for name in (column, *group_cols)
    }
    joint_counts = checkpoint(sales.groupBy(*sorted(columns)).count())
    return [
        _build_rarity_lookup(joint_counts, name, *spec)
        for name, spec in CATEGORICAL_FEATURES.items()
    ]


def _build_rarity_lookup(
    joint_counts: DataFrame, name: str, column: str, group_cols: Sequence[str]
) -> Lookup:
    """Build a surprisal lookup for the values of ``column``. Nulls are not scored.

    Shares are smoothed hierarchically from the national level down, so a city's only sale is not
    automatically typical. ``top`` is a group's highest share, including values unseen in the group.
    """
    non_null_counts = joint_counts.filter(col(column).isNotNull())
    smoothed_shares = None
    for depth in range(len(group_cols) + 1):
        keys = [*group_cols[:depth], column]
        counts = non_null_counts.groupBy(*keys).agg(F.sum("count").alias("count"))
        if smoothed_shares is None:
            counts = counts.withColumns({"share": lit(0.0), "top": lit(0.0)})
            prior = 0
        else:
            counts = null_safe_join(
                counts, smoothed_shares, [*group_cols[: depth - 1], column]
            )
            prior = PRIOR_SALES
        # Partitions stay small at any sales volume: one row per class, year, weekday or size band.
        window = Window.partitionBy(*group_cols[:depth], isnull(column))
        total = F.sum("count").over(window) + prior
        smoothed_shares = (
            counts.withColumn("share", (col("count") + prior * col("share")) / total)
            .withColumn(
                "top", greatest(F.max("share").over(window), prior * col("top") / total)
            )
            .drop("count")
        )
    surprisal = log(col("top") / col("share")).alias(f"{name}_surprise")
    return Lookup(
        smoothed_shares.select(*group_cols, column, surprisal), [*group_cols, column]
    )


def _build_place_rarity_lookup(staged: DataFrame) -> Lookup:
    """Build a lookup that scores unusually low sales volume at region, city or district level."""
    districts = checkpoint(staged.groupBy(*DISTRICT_KEY).agg(count("*").alias("sales")))
    places, level_scores = districts, [lit(0.0)]
    for depth in range(1, len(DISTRICT_KEY) + 1):
        keys = DISTRICT_KEY[:depth]
        volume = col(f"size_{depth}")
        volumes = districts.groupBy(*keys).agg(F.sum("sales").alias(f"size_{depth}"))
        [(mean_log_volume,)] = volumes.agg(
            F.sum(volume * log(volume)) / F.sum(volume)
        ).collect()
        places = lookup_join(places, volumes, keys)
        level_scores.append(lit(mean_log_volume) - log(volume / TYPICAL_PLACE_SHARE))
    surprisal = greatest(*level_scores).alias("place_surprise")
    return Lookup(places.select(*DISTRICT_KEY, surprisal), DISTRICT_KEY)


def _price_surprisal(scored: DataFrame) -> Column:
    residual = log_unit_price() - col("expected_level")
    [(median_abs_residual,)] = scored.agg(
        percentile_approx(F.abs(residual), 0.5)
    ).collect()
    scale = max((median_abs_residual or 0.0) / MEDIAN_T, _MIN_PRICE_SCALE)
    return (
        (DEGREES_OF_FREEDOM + 1)
        / 2
        * log1p((residual / scale) ** 2 / DEGREES_OF_FREEDOM)
    )
