"""Exact medians and percentiles for groups of any size.

Spark's built-in ``median`` holds all distinct values of a group in one task's memory. This module
counts the groups first and sorts those within the size limit in a single task. For a larger group,
a histogram identifies the bin containing each target rank and the number of values below that bin.
Only the values in those bins are then shuffled and sorted.

One histogram narrows the search by a factor of several hundred. If that is not enough, the
remaining candidates are checkpointed and later histograms read only those. The input is therefore
scanned twice if all groups are small, and three or at most four times otherwise.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    first,
    floor,
    get,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    sort_array,
    struct,
    try_divide,
    when,
)

from deedlens.functions.numbers import clamp
from deedlens.operators.columns import sort_hash, union_by_name
from deedlens.operators.joins import Lookup, lookup_join
from deedlens.runtime import checkpoint
from deedlens.settings import get_max_group_rows

HISTOGRAM_BINS = 2048
# When a histogram search is needed, it also covers groups above this size, where a histogram is
# cheaper than a sort. They are skipped if there are so many that the range table would be large.
_WORTH_SEARCHING = 4 * HISTOGRAM_BINS
_MOST_WORTH_SEARCHING = 10_000

# Values are clamped to this bound during binning so that subtraction cannot overflow.
_MAX_VALUE = sys.float_info.max / 2
_RANGE_COLUMNS = ("_column", "_count", "_below", "_size", "_low", "_high")


@dataclass(frozen=True)
class OrderStatistic:
    """The value at a given position in a sorted column. The column must not contain NaN.

    ``position`` maps the non-null count to a zero-based position. Fractional positions are
    linearly interpolated.
    """

    column: str
    position: Callable[[Column], Column]


def quantile(column: str, share: float) -> OrderStatistic:
    """The exact, interpolated quantile at ``share`` between 0 and 1."""
    if not 0 <= share <= 1:
        raise ValueError(f"A quantile's share must lie between 0 and 1, not {share}.")
    return OrderStatistic(column, lambda count: (count - 1) * float(share))


def median(column: str) -> OrderStatistic:
    """Define the exact median, averaging the two middle values when the count is even."""
    return quantile(column, 0.5)


def array_median(values: Column) -> Column:
    """Return the median of a small array that contains no nulls."""
    return _interpolate_sorted_array(sort_array(values), (F.size(values) - 1) * 0.5)


def aggregate_with_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column | OrderStatistic],
    largest_group: int | None = None,
    rollup: DataFrame | None = None,
) -> DataFrame:
    """Group by ``keys`` and compute regular aggregates and exact order statistics together.

    Null is a valid grouping key. ``rows`` is scanned more than once, in part eagerly, so it must be
    deterministic. Pass a known upper bound on the group size as ``largest_group`` to skip the
    counting pass. If all measures are order statistics of non-null columns, passing ``rollup`` also
    avoids that scan. It is a pre-aggregation of ``rows`` with the keys, a ``row_count``, and
    ``min_<column>`` and ``max_<column>`` for each column.
    """
    summary = _Summary(rows, keys, measures)
    if not summary.statistics:
        return rows.groupBy(*keys).agg(*summary.totals.values())
    if largest_group is not None and largest_group <= summary.limit:
        return summary.by_sorting()
    groups = summary.find_large_groups(rollup)
    is_above_limit = col("_totals._rows") > summary.limit
    [(group_count, oversized_count)] = groups.agg(
        F.count("*"), count_if(is_above_limit)
    ).collect()
    if not oversized_count:
        return summary.by_sorting()
    can_search_all = group_count <= _MOST_WORTH_SEARCHING
    return summary.by_searching(
        groups if can_search_all else groups.filter(is_above_limit)
    )


class _Summary:
    """State and execution steps for one call to :func:`aggregate_with_quantiles`.

    A *range* is a row describing the ``_size`` values from ``_low`` to ``_high`` in one ``_column``
    of one large ``_group``. ``_count`` is the group's non-null count for that column, and
    ``_below`` is the number of values less than ``_low``.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        measures: Mapping[str, Column | OrderStatistic],
    ):
        self.rows = rows
        self.keys = list(keys)
        self.output = [*keys, *measures]
        self.limit = get_max_group_rows(rows.sparkSession)
        self.least_searched = min(self.limit, _WORTH_SEARCHING)
        self.statistics = {
            n: m for n, m in measures.items() if isinstance(m, OrderStatistic)
        }
        self.totals = {
            n: m.alias(n) for n, m in measures.items() if n not in self.statistics
        }
        self.columns = sorted(
            {statistic.column for statistic in self.statistics.values()}
        )
        self.values = [col(column).cast("double") for column in self.columns]

    def find_large_groups(self, rollup: DataFrame | None) -> DataFrame:
        """Return groups eligible for histogram search, with their aggregates and column bounds."""
        size = F.count("*") if rollup is None else F.sum("row_count")

        def column_stats(index: int, name: str) -> Column:
            low, high = (
                (name, name) if rollup is None else (f"min_{name}", f"max_{name}")
            )
            return struct(
                lit(index).alias("_column"),
                (F.count(name) if rollup is None else size).alias("_count"),
                F.min(low).cast("double").alias("_low"),
                F.max(high).cast("double").alias("_high"),
            )

        groups = (
            (self.rows if rollup is None else rollup)
            .groupBy(*self.keys)
            .agg(
                struct(size.alias("_rows"), *self.totals.values()).alias("_totals"),
                array(
                    *(column_stats(*column) for column in enumerate(self.columns))
                ).alias("_extents"),
            )
        )
        large_groups = groups.filter(col("_totals._rows") > self.least_searched)
        return checkpoint(
            large_groups.withColumn("_group", monotonically_increasing_id())
        )

    def by_sorting(self) -> DataFrame:
        """Aggregate by sorting each group. All groups must be within the size limit."""
        groups = self._sort_values(self.rows, self.values)
        statistic_cols = {
            name: self._pick(statistic) for name, statistic in self.statistics.items()
        }
        return groups.withColumns(statistic_cols).select(self.output)

    def by_searching(self, large_groups: DataFrame) -> DataFrame:
        """Aggregate using histogram search when some groups exceed the size limit.

        Each large group is reduced to its candidate values plus one metadata row per range, which
        also carries the regular aggregates. Small and large groups then share the final scan and
        shuffle.
        """
        ranges = self._find_ranges(large_groups)
        is_small = col("_group").isNull()
        is_candidate = is_small | (
            _has_nonzero_width() & _in_range(self._range_value())
        )
        candidates = ranges.join(self.rows).filter(is_candidate).drop("_totals")
        range_metadata = ranges.table.select(
            *self.keys, "_totals", struct(*_RANGE_COLUMNS).alias("_range")
        )
        groups = self._sort_values(
            union_by_name([candidates, range_metadata]),
            [
                when(is_small | (col("_column") == i), v)
                for i, v in enumerate(self.values)
            ],
            first("_totals", ignorenulls=True).alias("_totals"),
            collect_list("_range").alias("_ranges"),
        )

        precomputed = col("_totals")
        branches = {name: (col(name), precomputed[name]) for name in self.totals}
        branches |= {
            n: (self._pick(s), self._pick_in_ranges(s))
            for n, s in self.statistics.items()
        }
        measure_cols = {
            n: when(precomputed.isNull(), small).otherwise(large)
            for n, (small, large) in branches.items()
        }
        return groups.withColumns(measure_cols).select(self.output)

    def _sort_values(
        self, rows: DataFrame, values: Sequence[Column], *extra_aggs: Column
    ) -> DataFrame:
        """Collect each group's values into sorted arrays.

        Repartitions first to skip map-side aggregation, since every value must be shuffled anyway.
        """
        sorted_arrays = [
            sort_array(collect_list(value)).alias(f"_sorted_{column}")
            for column, value in zip(self.columns, values)
        ]
        hashed = rows.withColumn("_hash", sort_hash(self.keys))
        groups = hashed.repartition("_hash").groupBy("_hash", *self.keys)
        return groups.agg(*self.totals.values(), *sorted_arrays, *extra_aggs)

    def _pick(self, statistic: OrderStatistic) -> Column:
        sorted_values = col(f"_sorted_{statistic.column}")
        return _interpolate_sorted_array(
            sorted_values, statistic.position(F.size(sorted_values))
        )

    def _pick_in_ranges(self, statistic: OrderStatistic) -> Column:
        sorted_values = col(f"_sorted_{statistic.column}")
        index = self.columns.index(statistic.column)
        ranges = F.filter("_ranges", lambda range_: range_["_column"] == index)

        def value_at(rank: Column) -> Column:
            matches = F.filter(
                ranges, lambda r: (rank - r["_below"]).between(0, r["_size"] - 1)
            )
            rank_range = get(matches, 0)
            candidates = F.filter(
                sorted_values, lambda value: value >= rank_range["_low"]
            )
            rank_value = get(candidates, (rank - rank_range["_below"]).cast("int"))
            return when(rank_range["_low"] < rank_range["_high"], rank_value).otherwise(
                rank_range["_low"]
            )

        return _interpolate(value_at, statistic.position(get(ranges, 0)["_count"]))

    def _find_ranges(self, large_groups: DataFrame) -> Lookup:
        """Refine the ranges until each is within the size limit or has only one distinct value."""
        groups = large_groups.drop("_extents")
        needs_refinement = (col("_size") > self.limit) & _has_nonzero_width()
        should_bin = (col("_size") > self.least_searched) & _has_nonzero_width()

        def filter_candidates(values: DataFrame, condition: Column) -> DataFrame:
            return values.filter(condition & _in_range(col("_value")))

        def join_input_rows(ranges: Lookup) -> DataFrame:
            value_cols = {"_value": self._range_value(), "_copies": lit(1)}
            return ranges.join(self.rows, "inner").withColumns(value_cols)

        def refine_ranges(
            ranges: Lookup, values: DataFrame, condition: Column
        ) -> Lookup:
            target_bins = self._wanted_slices(filter_candidates(values, condition))
            subranges = _with_scale(target_bins).join(groups, "_group")
            return Lookup(
                ranges.table.filter(~condition).unionByName(subranges), self.keys
            )

        initial_ranges = large_groups.select(
            *groups.columns, inline("_extents")
        ).withColumns({"_size": col("_count"), "_below": lit(0).cast("long")})
        ranges = Lookup(_with_scale(initial_ranges), self.keys)
        ranges = refine_ranges(ranges, join_input_rows(ranges), should_bin)
        value_counts = None
        while not ranges.table.filter(needs_refinement).isEmpty():
            if value_counts is None:
                candidates = filter_candidates(
                    join_input_rows(ranges), needs_refinement
                )
                by_value = candidates.groupBy("_group", "_column", "_value")
                value_counts = checkpoint(by_value.agg(F.count("*").alias("_copies")))
            values = lookup_join(
                value_counts, ranges.table, ["_group", "_column"], "inner"
            )
            ranges = refine_ranges(ranges, values, needs_refinement)
        return ranges

    def _wanted_slices(self, values: DataFrame) -> DataFrame:
        """Build a histogram per range and return the bins containing a target rank as new ranges."""
        value = col("_value")
        below = col("_below")
        size = col("_size")
        range_keys = ["_group", "_column", "_count", "_below"]
        histogram = values.groupBy(*range_keys, _bin_index(value).alias("_slice")).agg(
            F.min(value).alias("_low"),
            F.max(value).alias("_high"),
            F.sum("_copies").alias("_size"),
        )
        preceding_count = (
            F.sum(size).over(Window.partitionBy(*range_keys).orderBy("_slice")) - size
        )
        has_target_rank = lit(False)
        for statistic in self.statistics.values():
            position = statistic.position(col("_count"))
            matches_column = col("_column") == self.columns.index(statistic.column)
            has_target_rank |= (
                matches_column & (position > below - 1) & (position < below + size)
            )
        return (
            histogram.withColumn("_below", below + preceding_count)
            .filter(has_target_rank)
            .drop("_slice")
        )

    def _range_value(self) -> Column:
        """Return the row's value for the column referenced by its joined range."""
        return coalesce(
            *(when(col("_column") == i, v) for i, v in enumerate(self.values))
        )


def _has_nonzero_width() -> Column:
    return col("_low") < col("_high")


def _in_range(value: Column) -> Column:
    return (value >= col("_low")) & (value <= col("_high"))


def _with_scale(ranges: DataFrame) -> DataFrame:
    """Choose a binning scale per range and add the scaled bounds as ``_start`` and ``_end``.

    Wide positive ranges use a logarithmic scale, which suits long-tailed prices.
    """
    low, high = col("_low"), col("_high")
    return ranges.withColumn(
        "_is_logarithmic", (low > 0) & (high > low * 2)
    ).withColumns({"_start": _apply_scale(low), "_end": _apply_scale(high)})


def _apply_scale(value: Column) -> Column:
    clamped = clamp(value, -_MAX_VALUE, _MAX_VALUE)
    return when(col("_is_logarithmic"), log(clamped)).otherwise(clamped)


def _bin_index(value: Column) -> Column:
    """Return a bin index that is monotonic in ``value`` and always separates the range's bounds."""
    fraction = try_divide(
        _apply_scale(value) - col("_start"), col("_end") - col("_start")
    )
    return (
        when(value == col("_low"), -1)
        .when(value == col("_high"), HISTOGRAM_BINS + 1)
        .otherwise(coalesce(floor(fraction * HISTOGRAM_BINS), lit(0)))
    )


def _interpolate_sorted_array(sorted_values: Column, position: Column) -> Column:
    return _interpolate(lambda rank: get(sorted_values, rank.cast("int")), position)


def _interpolate(value_at: Callable[[Column], Column], position: Column) -> Column:
    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    weight = position - floor(position)
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)
