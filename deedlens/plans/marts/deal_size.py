"""The deal-size mart: price and area trends per property class."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from deedlens.functions.numbers import round_half_away
from deedlens.operators.quantiles import aggregate_with_quantiles
from deedlens.plans.marts.staging import (
    MEASURES,
    filter_known_classes,
    median_aggregates,
    sale_count,
)

DEAL_SIZE_KEYS = (
    "year_quarter",
    "year",
    "quarter",
    "region_en",
    "region_ar",
    "classification_ar",
    "classification_en",
)
AREA_PLACES, MONEY_PLACES = 1, 0


def deal_size_trends(
    staged: DataFrame, medians: Sequence[str] = MEASURES, weight: str | None = None
) -> DataFrame:
    """Apply :func:`aggregate_deal_sizes` to sales of the four known classes."""
    return aggregate_deal_sizes(filter_known_classes(staged), medians, weight)


def aggregate_deal_sizes(
    staged: DataFrame, medians: Sequence[str] = MEASURES, weight: str | None = None
) -> DataFrame:
    """Compute the rounded median and mean price and area per quarter, region and class.

    If no medians are requested, the input may be pre-aggregated, with ``weight`` naming the column
    that holds each row's sale count.
    """
    count = sale_count(weight)
    metrics = {
        **median_aggregates(medians),
        "avg_price": F.sum("price") / count,
        "avg_area": F.sum("area") / count,
        "total_value": F.sum("price"),
    }
    mart = aggregate_with_quantiles(
        staged, DEAL_SIZE_KEYS, {"transaction_count": count, **metrics}
    )
    return round_metrics(mart, metrics)


def round_metrics(mart: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Round monetary columns to whole units and area columns to one decimal place."""
    decimals = {
        name: AREA_PLACES if name.endswith("_area") else MONEY_PLACES
        for name in columns
    }
    return mart.withColumns(
        {name: round_half_away(col(name), decimals[name]) for name in decimals}
    )
