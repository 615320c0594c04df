"""Compute metrics for selected groups of all three marts using shared scans of the sales.

A *cell* is one combination of all the marts' key columns. The cell-to-group mapping is computed on
the small rollup. Each scan then looks up a sale's string keys once, so the median computation only
processes numeric group IDs and values.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
)

from deedlens.operators.columns import union_by_name
from deedlens.operators.joins import Lookup, null_safe_join
from deedlens.operators.quantiles import aggregate_with_quantiles
from deedlens.plans.marts.deal_size import round_metrics
from deedlens.plans.marts.definitions import (
    DEAL_SIZE_MART,
    GROWTH_MART,
    MARTS,
    SEASONAL_MART,
    Mart,
)
from deedlens.plans.marts.growth import yearly_stats
from deedlens.plans.marts.staging import (
    MART_KEYS,
    MEASURES,
    ROLLUP_COUNT_COLUMN,
    median_aggregates,
    roll_up,
)
from deedlens.runtime import checkpoint, run_concurrently

# The growth mart is ranked from aggregates at city-year grain.
GROUP_KEYS = {
    SEASONAL_MART.name: SEASONAL_MART.key,
    GROWTH_MART.name: (*GROWTH_MART.key, "year"),
    DEAL_SIZE_MART.name: DEAL_SIZE_MART.key,
}


def get_group_aggregator(mart: Mart) -> Callable[..., DataFrame]:
    """Return the function that aggregates staged sales to one row per group of the mart."""
    return yearly_stats if mart is GROWTH_MART else mart.build


def build_group_aggregates(
    staged: DataFrame, filter_groups: Callable[[Mart, DataFrame], DataFrame]
) -> dict[str, DataFrame]:
    """Return each mart's :func:`get_group_aggregator` output for selected groups, keyed by name.

    ``filter_groups`` takes a mart and the rollup, and must return all rows of the selected groups.
    """
    totals = roll_up(staged)

    def aggregate_mart(mart: Mart) -> tuple[str, DataFrame]:
        aggregated = get_group_aggregator(mart)(
            filter_groups(mart, totals), medians=(), weight=ROLLUP_COUNT_COLUMN
        )
        return mart.name, checkpoint(aggregated)

    aggregates = run_concurrently(
        staged.sparkSession, [partial(aggregate_mart, mart) for mart in MARTS]
    )
    return with_medians(staged, totals, dict(aggregates))


def with_medians(
    staged: DataFrame, totals: DataFrame, aggregates: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Add exact medians to ``aggregates``, which maps each mart name to its selected groups.

    ``totals`` is the :func:`roll_up` of ``staged``. The results do not rescan the sales.
    """
    median_aggs = median_aggregates(MEASURES)
    groups_with_ids = _union_group_keys(aggregates).withColumn(
        "group_id", monotonically_increasing_id()
    )
    groups, max_group_size = run_concurrently(
        staged.sparkSession,
        [partial(checkpoint, groups_with_ids), partial(_max_group_size, totals)],
    )
    cell_lookup = _build_cell_group_lookup(totals, groups)
    group_sales, group_totals = (
        cell_lookup.join(df, "inner").withColumn("group_id", explode("group_ids"))
        for df in (staged, totals)
    )
    medians_by_id = aggregate_with_quantiles(
        group_sales.select("group_id", *MEASURES),
        ["group_id"],
        median_aggs,
        max_group_size,
        group_totals,
    )
    medians = checkpoint(medians_by_id.join(groups, "group_id"))

    def join_medians(name: str) -> DataFrame:
        mart_medians = medians.filter(col("mart") == name).select(
            *GROUP_KEYS[name], *median_aggs
        )
        rounded = (
            round_metrics(mart_medians, median_aggs)
            if name == DEAL_SIZE_MART.name
            else mart_medians
        )
        return null_safe_join(aggregates[name], rounded, GROUP_KEYS[name], "inner")

    return {name: join_medians(name) for name in GROUP_KEYS}


def _max_group_size(totals: DataFrame) -> int:
    """Return an upper bound on group size; every mart group lies within one region and year."""
    sizes = totals.groupBy("region_en", "region_ar", "year").agg(
        F.sum(ROLLUP_COUNT_COLUMN).alias("sales")
    )
    [(max_size,)] = sizes.agg(F.max("sales")).fillna(0).collect()
    return max_size


def _union_group_keys(
    tables: Mapping[str, DataFrame], *extra_columns: Column
) -> DataFrame:
    """Union the tables' group keys, tagged by ``mart``, with nulls for keys that a mart lacks."""
    return union_by_name(
        tables[name].select(lit(name).alias("mart"), *keys, *extra_columns)
        for name, keys in GROUP_KEYS.items()
    )


def _build_cell_group_lookup(totals: DataFrame, groups: DataFrame) -> Lookup:
    """Build a lookup from each cell in a selected group to its ``group_ids``."""
    cells = _union_group_keys(
        dict.fromkeys(GROUP_KEYS, totals), struct(*MART_KEYS).alias("cell")
    )
    memberships = null_safe_join(cells, groups, ["mart", *MART_KEYS], "inner")
    group_ids_by_cell = memberships.groupBy("cell").agg(
        collect_set("group_id").alias("group_ids")
    )
    return Lookup(group_ids_by_cell.select("cell.*", "group_ids"), MART_KEYS)
