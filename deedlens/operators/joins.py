"""Lookup joins that broadcast tables measured to be small and salt hot keys otherwise."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    get,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from deedlens.runtime import checkpoint
from deedlens.settings import get_max_broadcast_bytes

# Keys are hashed into this many buckets so that skew can be detected from a fixed-size summary.
KEY_BUCKETS = 4096
_FIELD_OVERHEAD_BYTES = 8


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated size is within the broadcast threshold."""
    overhead = _FIELD_OVERHEAD_BYTES * len(df.columns)
    row_bytes = octet_length(struct("*").cast("string")) + overhead
    [(total_bytes,)] = df.agg(F.sum(row_bytes)).collect()
    return (total_bytes or 0) <= get_max_broadcast_bytes(df.sparkSession)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on null-safe equality of ``keys``, keeping the key columns from ``left``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


class Lookup:
    """A checkpointed lookup table with one or a few rows per join key.

    Its size is measured once. A small table is broadcast, which avoids shuffling the other side.
    Otherwise, a salted join spreads the other side's hot keys across tasks.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = checkpoint(table)
        self.keys = list(keys)
        self.is_small = fits_broadcast(self.table)

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to this table using ``left``, ``inner``, ``left_semi`` or ``left_anti``."""
        if self.is_small:
            return null_safe_join(df, broadcast(self.table), self.keys, how)
        return _salted_join(df, self.table, self.keys, how)


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a :class:`Lookup` using null-safe equality."""
    return Lookup(table, keys).join(df, how)


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join, salting each oversized key bucket into splits of average bucket size.

    The salt is derived from the input partition ID. Unlike a random salt it is stable across task
    retries, and unlike a row hash it also spreads duplicate rows.
    """
    key_types = dict(df.dtypes)
    bucket = pmod(
        xxhash64(*(col(key).cast(key_types[key]) for key in keys)), KEY_BUCKETS
    )
    salt_count = _salt_count_per_bucket(df, bucket)
    salted = df.withColumn("_salt", pmod(spark_partition_id(), salt_count))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), salt_count - 1)))
    return null_safe_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def _salt_count_per_bucket(df: DataFrame, bucket: Column) -> Column:
    """Return the salt count for a row's bucket. The counts sum to at most ``2 * KEY_BUCKETS``."""
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    avg_size = max(sum(bucket_sizes.values()) / KEY_BUCKETS, 1)
    salt_counts = [
        math.ceil(bucket_sizes.get(index, 1) / avg_size) for index in range(KEY_BUCKETS)
    ]
    return get(expr(f"array({', '.join(map(str, salt_counts))})"), bucket.cast("int"))
