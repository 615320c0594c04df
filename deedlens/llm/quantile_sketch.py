"""A mergeable quantile sketch, stored as a DataFrame of bucket counts.

Buckets grow geometrically, as in Masson, Rim and Lee, "DDSketch" (VLDB 2019), so every quantile
has a bounded relative error. Merging sums the counts. Unlike with a sampling-based sketch, results
are deterministic regardless of partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, log, when

RELATIVE_ERROR = 0.005
SMALLEST_VALUE = 1e-9

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = math.floor(math.log(SMALLEST_VALUE, _GAMMA))


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build each group's ``bucket`` and ``count`` rows from a column of non-negative values.

    Nulls are skipped, and values up to ``SMALLEST_VALUE`` are treated as zero.
    """
    value = col(value_col)
    bucket = when(value > SMALLEST_VALUE, ceil(log(_GAMMA, value))).otherwise(
        _ZERO_BUCKET
    )
    return df.filter(value.isNotNull()).groupBy(*keys, bucket.alias("bucket")).count()


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Merge by ``keys`` and return each group's ``count`` and its quantile at each named probability."""
    group_window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(group_window.orderBy("bucket")) / F.sum("count").over(
        group_window
    )
    quantile_cols = [
        _bucket_midpoint(
            F.min(when(col("reached") >= probability, col("bucket")))
        ).alias(name)
        for name, probability in probabilities.items()
    ]
    cumulative_df = merge_sketches(sketches, keys).withColumn("reached", cdf)
    return cumulative_df.groupBy(*keys).agg(
        F.sum("count").alias("count"), *quantile_cols
    )


def _bucket_midpoint(bucket: Column) -> Column:
    return when(bucket == _ZERO_BUCKET, 0.0).otherwise(
        2 * F.pow(_GAMMA, bucket) / (1 + _GAMMA)
    )
