"""Build the three marts from shared scans of the sales.

A single rollup provides all counts, sums and ranges, and therefore the growth ranking. One quantile
aggregation then computes the medians for the seasonal groups, the deal-size groups and each ranked
city's latest year. The sales are scanned twice if all groups are small, and otherwise three or at
most four times.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from deedlens.plans.marts.definitions import (
    GROWTH_MART,
    MARTS,
    build_marts_without_medians,
)
from deedlens.plans.marts.groups import with_medians
from deedlens.plans.marts.growth import with_growth_rank
from deedlens.plans.marts.staging import MEASURES, median_aggregates, roll_up
from deedlens.runtime import checkpoint


@dataclass(frozen=True)
class BuiltMarts:
    """The marts keyed by name and the :func:`roll_up` ``totals``. None of them rescans the sales."""

    marts: Mapping[str, DataFrame]
    totals: DataFrame


def build_together(staged: DataFrame, totals: DataFrame | None = None) -> BuiltMarts:
    """Build all three marts, with the same results as their individual build functions.

    Pass a precomputed :func:`roll_up` of ``staged`` as ``totals`` to save a scan.
    """
    if totals is None:
        totals = roll_up(staged)
    aggregates = build_marts_without_medians(totals)
    rates = checkpoint(
        aggregates[GROWTH_MART.name].withColumn("year", col("latest_year"))
    )
    enriched = with_medians(
        staged, totals, {**aggregates, GROWTH_MART.name: with_growth_rank(rates)}
    )
    median_renames = {name: f"latest_{name}" for name in median_aggregates(MEASURES)}
    enriched[GROWTH_MART.name] = enriched[GROWTH_MART.name].withColumnsRenamed(
        median_renames
    )
    marts = {mart.name: enriched[mart.name].select(mart.schema.names) for mart in MARTS}
    return BuiltMarts(marts, totals)
