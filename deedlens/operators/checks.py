"""Declarative data quality checks that return their results as a DataFrame instead of raising."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when, zeroifnull


@dataclass(frozen=True)
class NotNull:
    """Check that a column is not null."""

    column: str
    name: ClassVar[str] = "not_null"

    def fails(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedValues:
    """Check that a column exactly matches one of the accepted values. Nulls pass."""

    column: str
    values: tuple[str | int, ...]
    name: ClassVar[str] = "accepted_values"

    def fails(self) -> Column:
        value = col(self.column)
        return value.isNotNull() & ~value.isin(list(self.values))


Check = NotNull | AcceptedValues


def run_checks(
    df: DataFrame, checks: Sequence[Check], weight_col: str | None = None
) -> DataFrame:
    """Run all checks in a single scan and return one row per check. An empty DataFrame passes.

    If ``weight_col`` is given, it holds the number of records that each row represents.
    """
    row_weight = col(weight_col) if weight_col else lit(1)
    results = [
        struct(
            lit(check.column).alias("column_name"),
            lit(check.name).alias("check_name"),
            zeroifnull(F.sum(row_weight)).alias("rows_checked"),
            zeroifnull(F.sum(when(check.fails(), row_weight))).alias("failing_rows"),
        )
        for check in checks
    ]
    return (
        df.agg(array(*results).alias("findings"))
        .select(inline("findings"))
        .withColumn("passed", col("failing_rows") == 0)
    )


def get_failing_values(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each row once per failed check, with ``column_name`` and ``bad_value`` added."""
    results = [
        struct(
            lit(check.column).alias("column_name"),
            col(check.column).cast("string").alias("bad_value"),
            check.fails().alias("_fails"),
        )
        for check in checks
    ]
    return df.select("*", inline(array(*results))).filter("_fails").drop("_fails")
