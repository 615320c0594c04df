"""Diff two versions of a mart by key."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, struct, when
from pyspark.sql.types import IntegralType

from deedlens.operators.columns import conform_to_schema, union_by_name
from deedlens.plans.marts.definitions import GROWTH_METRIC_RENAMES, Mart
from deedlens.schemas import DOUBLE, INT, LONG, TEXT, build_schema

# Floating-point sums depend on summation order, so a difference only counts if it exceeds both the
# absolute and the relative tolerance.
SUM_TOLERANCE, SUM_TOLERANCE_SHARE = 1.0, 1e-6

_METRIC_TYPES = {
    "transaction_count": LONG,
    "total_value": DOUBLE,
    "median_price": DOUBLE,
    "growth_rank": LONG,
}
_ALL_KEYS_SCHEMA = build_schema(
    region_en=TEXT,
    region_ar=TEXT,
    city=TEXT,
    year_quarter=INT,
    year=INT,
    quarter=INT,
    classification_ar=TEXT,
)
MART_DIFF_SCHEMA = build_schema(
    build_schema(mart_name=TEXT),
    _ALL_KEYS_SCHEMA,
    change_kind=TEXT,
    **{
        f"{side}_{name}": dtype
        for name, dtype in _METRIC_TYPES.items()
        for side in ("old", "new")
    },
)


def matches_source(mart: Mart, published: DataFrame, expected: DataFrame) -> DataFrame:
    """Return one check result counting keys that are unmatched or differ in an integer or sum column."""
    integer_columns = [
        field.name for field in mart.schema if isinstance(field.dataType, IntegralType)
    ]
    return _diff_by_key(published, expected, mart.key, integer_columns, mart.sums).agg(
        lit(mart.name).alias("table_name"),
        lit("*").alias("column_name"),
        lit("matches_source").alias("check_name"),
        count("*").alias("rows_checked"),
        count("change_kind").alias("failing_rows"),
        (count("change_kind") == 0).alias("passed"),
    )


def changed_figures(mart: Mart, old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ``added``, ``removed`` and ``restated`` keys with their main metrics."""
    common_schema = build_schema(_ALL_KEYS_SCHEMA, **_METRIC_TYPES)
    old, new = (
        conform_to_schema(df.withColumnsRenamed(GROWTH_METRIC_RENAMES), common_schema)
        for df in (old, new)
    )
    exact_columns = [name for name in _METRIC_TYPES if name != "total_value"]
    diff = _diff_by_key(
        old, new, _ALL_KEYS_SCHEMA.names, exact_columns, ["total_value"]
    )
    metrics = {
        f"{side}_{name}": col(side)[name]
        for name in _METRIC_TYPES
        for side in ("old", "new")
    }
    changed = diff.filter(col("change_kind").isNotNull())
    return conform_to_schema(
        changed.withColumns({"mart_name": lit(mart.name), **metrics}), MART_DIFF_SCHEMA
    )


def _diff_by_key(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    exact_columns: Sequence[str],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Return each key's ``old`` and ``new`` metrics and its ``change_kind``, null if unchanged."""
    sides = {"old": old, "new": new}
    combined = union_by_name(
        df.select(*keys, struct(*exact_columns, *sum_columns).alias(s))
        for s, df in sides.items()
    )
    paired = combined.groupBy(*keys).agg(*(F.max(side).alias(side) for side in sides))

    before, after = map(col, sides)
    mismatches = [~before[name].eqNullSafe(after[name]) for name in exact_columns]
    for name in sum_columns:
        tolerance = greatest(
            lit(SUM_TOLERANCE), SUM_TOLERANCE_SHARE * F.abs(before[name])
        )
        exceeds_tolerance = F.abs(before[name] - after[name]) > tolerance
        mismatches.append((before[name] != after[name]) & exceeds_tolerance)
    change_kind = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when(reduce(operator.or_, mismatches), "restated")
    )
    return paired.withColumn("change_kind", change_kind)
