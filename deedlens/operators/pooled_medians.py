"""Exact medians over overlapping pools of groups, without replicating rows per pool.

Rows are aggregated into one histogram per base group (*cell*), using shared logarithmic bins.
Merging a pool's histograms identifies its median bins. A second scan reads only the values in
those bins, so the row count of neither scan is multiplied by the number of pools.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    lit,
    log,
    posexplode,
    when,
)

from deedlens.functions.numbers import clamp
from deedlens.operators.joins import Lookup
from deedlens.runtime import checkpoint
from deedlens.settings import get_max_group_rows

# Bins per unit of the natural logarithm. They are powers of two, so finer bins nest exactly.
BIN_SCALES = (2.0**8, 2.0**19, 2.0**30, 2.0**41)
# Exceeds the absolute log of any positive finite double. Zero and infinity map to these bounds.
_LOG_LIMIT = 800.0


class PooledMedians:
    """Per-cell histograms of ``columns``. Values must not be null, NaN or negative."""

    def __init__(
        self, rows: DataFrame, cell_keys: Sequence[str], columns: Sequence[str]
    ):
        self._cell = list(cell_keys)
        self._columns = list(columns)
        unpivoted = posexplode(array(*columns)).alias("_column", "_value")
        self._values = rows.select(*cell_keys, unpivoted, lit(1).alias("_copies"))
        self._histograms = checkpoint(
            self._count(self._values, _bin_index(BIN_SCALES[0]))
        )

    def cells(self) -> DataFrame:
        """Return the distinct keys of all non-empty cells."""
        return self._histograms.select(*self._cell).distinct()

    def of(self, memberships: DataFrame) -> DataFrame:
        """Return ``row_count`` and a ``median_<column>`` for every column, per ``pool``.

        ``memberships`` maps cell keys to pools, with one row per cell and ``pool``.
        """
        pool_lookup = Lookup(memberships.select(*self._cell, "pool"), self._cell)
        max_group_rows = get_max_group_rows(memberships.sparkSession)
        pool_histograms = pool_lookup.join(self._histograms, "inner").withColumns(
            {"_below": lit(0), "_count": lit(None).cast("long")}
        )
        median_bins = _find_median_bins(pool_histograms)
        values = self._values
        join_keys = [*self._cell, "_column", "_in"]
        for scale, next_scale in zip(BIN_SCALES, [*BIN_SCALES[1:], None]):
            ranges = median_bins.withColumnRenamed("_bin", "_in").drop("_size")
            bin_lookup = Lookup(pool_lookup.table.join(ranges, "pool"), join_keys)
            candidates = bin_lookup.join(
                values.withColumn("_in", _bin_index(scale)), "left_semi"
            )
            value_counts = self._count(candidates, col("_value"), "_in")
            if (
                next_scale is None
                or median_bins.filter(col("_size") > max_group_rows).isEmpty()
            ):
                break
            values = checkpoint(value_counts.withColumnRenamed("_bin", "_value"))
            median_bins = _find_median_bins(
                bin_lookup.join(
                    self._count(values, _bin_index(next_scale), "_in"), "inner"
                )
            )
        medians = [
            _median(i).alias(f"median_{name}") for i, name in enumerate(self._columns)
        ]
        middle_values = _find_median_bins(
            bin_lookup.join(checkpoint(value_counts), "inner")
        )
        return middle_values.groupBy("pool").agg(
            F.max("_count").alias("row_count"), *medians
        )

    def _count(
        self, values: DataFrame, bin_expr: Column, *extra_keys: str
    ) -> DataFrame:
        bins = values.groupBy(
            *self._cell, "_column", *extra_keys, bin_expr.alias("_bin")
        )
        return bins.agg(F.sum("_copies").alias("_copies"))


def _bin_index(scale: float) -> Column:
    log_value = coalesce(log("_value"), lit(-_LOG_LIMIT))
    return floor(clamp(log_value, -_LOG_LIMIT, _LOG_LIMIT) * scale)


def _find_median_bins(histograms: DataFrame) -> DataFrame:
    """Return the one or two median bins per pool and column, with the count of smaller values."""
    range_keys = ["pool", "_column", "_count", "_below"]
    size = col("_size")
    window = Window.partitionBy(*range_keys)
    bins = histograms.groupBy(*range_keys, "_bin").agg(F.sum("_copies").alias("_size"))
    ranked = bins.withColumns(
        {
            "_count": coalesce("_count", F.sum(size).over(window)),
            "_below": col("_below") + F.sum(size).over(window.orderBy("_bin")) - size,
        }
    )
    offset = (col("_count") - 1) / 2 - col("_below")
    return checkpoint(ranked.filter((offset > -1) & (offset < size)))


def _median(column_index: int) -> Column:
    value = when(col("_column") == column_index, col("_bin"))
    low, high = F.min(value), F.max(value)
    return when(low == high, low).otherwise(low / 2 + high / 2)
