"""Column and schema helpers for DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct, xxhash64
from pyspark.sql.types import StructType


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the schema's columns, in order, filling missing columns with nulls."""
    existing_cols = set(df.columns)
    missing_cols = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name not in existing_cols
    }
    return df.withColumns(missing_cols).select(schema.names)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sort_hash(keys: Sequence[str]) -> Column:
    """Return a hash to prepend to string grouping keys for ``collect_list`` or ``collect_set``.

    The groups are unchanged. Spark sorts by the keys for these aggregates, and a leading numeric
    key resolves most comparisons, which halves the run time when there are many groups.
    """
    return xxhash64(*keys)


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add or replace columns that must be evaluated only once per row.

    Catalyst inlines a column's whole expression into each filter on it. Passing the values
    through a single-row generator blocks that predicate pushdown within the same codegen stage.
    """
    fields = struct(*(column.alias(f"_new_{name}") for name, column in columns.items()))
    return (
        df.select("*", inline(array(fields)))
        .drop(*columns)
        .withColumnsRenamed({f"_new_{name}": name for name in columns})
    )
