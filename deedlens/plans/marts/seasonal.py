"""The seasonal mart: sales volume per region and quarter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedlens.operators.quantiles import aggregate_with_quantiles
from deedlens.plans.marts.staging import median_aggregates, sale_count

SEASONAL_KEYS = ("year", "quarter", "region_en", "region_ar")


def seasonal_patterns(
    staged: DataFrame,
    medians: Sequence[str] = ("price", "price_per_m2"),
    weight: str | None = None,
) -> DataFrame:
    """Compute transaction count, total value and median and mean price per region and quarter.

    Values are not rounded. Exact medians dominate the cost, so callers can request fewer of them.
    If none are requested, the input may be pre-aggregated, with ``weight`` naming the column that
    holds each row's sale count.
    """
    metrics = {
        "transaction_count": sale_count(weight),
        "total_value": F.sum("price"),
        **median_aggregates(medians),
        "avg_deal_value": F.sum("price") / sale_count(weight),
    }
    return aggregate_with_quantiles(staged, SEASONAL_KEYS, metrics)
