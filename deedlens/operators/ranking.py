"""Distributed row numbering that avoids shuffling the whole table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from deedlens.operators.joins import lookup_join
from deedlens.runtime import checkpoint


def asc_nulls_last(*names: str) -> list[Column]:
    """Return ascending sort keys with nulls last. Strings sort by code point."""
    return [F.asc_nulls_last(name) for name in names]


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number ordered by ``order_by``, restarting for each ``within`` group.

    The data is range-partitioned and sorted, and each partition numbers its rows locally. Only each
    partition's first ID and row count are collected, to compute offsets to global row numbers.
    """
    sorted_df = checkpoint(
        df.orderBy(*within, *order_by).withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    next_row_number = 1
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    offset = get(lit(offsets), col("_range"))
    numbered = sorted_df.withColumn(output_col, col("_serial") + offset).drop(
        "_range", "_serial"
    )
    return _renumber_within_groups(numbered, within, output_col) if within else numbered


def _renumber_within_groups(
    numbered: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    group_starts = numbered.groupBy(*keys).agg(F.min(output_col).alias("_start"))
    row_number = col(output_col) - col("_start") + 1
    return (
        lookup_join(numbered, group_starts, keys)
        .withColumn(output_col, row_number)
        .drop("_start")
    )
