"""Aggregation by high-cardinality keys with bounded partition sizes.

Spark partially aggregates each input split before the shuffle. With nearly unique keys this does
not reduce the row count, yet each task has to buffer or sort its whole split. This module
repartitions the rows before aggregating instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from deedlens.operators.joins import KEY_BUCKETS
from deedlens.settings import get_max_group_rows

# Approximate maximum rows per task, as a multiple of the group size limit.
_GROUP_LIMITS_PER_TASK = 10
# Spark's default shuffle bypass-merge threshold. With more partitions, it buffers and sorts rows.
_UNBUFFERED_TASKS = 200


def aggregate_high_cardinality(
    df: DataFrame, keys: Sequence[str], *measures: Column
) -> DataFrame:
    """Compute ``df.groupBy(*keys).agg(*measures)``, optimized for nearly unique keys.

    Runs an eager count to choose the number of partitions and detect hot keys. Hot keys are
    partially aggregated before the shuffle, so no single task receives all of their rows.
    """
    max_group_rows = get_max_group_rows(df.sparkSession)
    hashed = df.withColumn("_hash", F.hash(*keys))
    bucket = pmod("_hash", KEY_BUCKETS)
    bucket_sizes = dict(hashed.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    hot_buckets = [
        index
        for index, size in bucket_sizes.items()
        if size > max_group_rows + 2 * total_rows / KEY_BUCKETS
    ]

    def aggregate(subset: DataFrame) -> DataFrame:
        return subset.groupBy("_hash", *keys).agg(*measures).drop("_hash")

    def repartition_by_hash(subset: DataFrame) -> DataFrame:
        size_ratio = total_rows / max_group_rows
        num_partitions = max(
            min(size_ratio, _UNBUFFERED_TASKS), size_ratio / _GROUP_LIMITS_PER_TASK, 1
        )
        return subset.repartition(math.ceil(num_partitions), "_hash")

    if not hot_buckets:
        return aggregate(repartition_by_hash(hashed))
    skewed = hashed.filter(bucket.isin(hot_buckets))
    unskewed = hashed.filter(~bucket.isin(hot_buckets))
    return aggregate(repartition_by_hash(unskewed)).unionByName(aggregate(skewed))
