"""Record-level quality checks on a delivery: duplicate references and price anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lead,
    struct,
    try_divide,
    when,
)

from deedlens.functions.numbers import parse_amount
from deedlens.functions.text import all_non_empty, strip_text
from deedlens.operators.columns import with_columns_evaluated_once
from deedlens.operators.joins import lookup_join
from deedlens.operators.quantiles import median, aggregate_with_quantiles
from deedlens.plans.cleaning.records import (
    is_sale,
    parse_sale_columns,
    with_numeric_columns,
)

BENCHMARK_KEYS = ("region_en", "city", "property_classification")


def repeated_references(records: DataFrame) -> DataFrame:
    """Find registry references with multiple records and classify each as a copy or a conflict.

    A count on the key column finds the duplicates first, so only their records are parsed.
    """
    key = "transaction_ref"
    keyed_records = records.withColumn(key, strip_text(col(key))).filter(
        all_non_empty(key)
    )
    duplicate_keys = (
        keyed_records.groupBy(key).count().filter(col("count") > 1).select(key)
    )
    version = struct(
        *(column.alias(name) for name, column in parse_sale_columns().items())
    )
    version_counts = (
        lookup_join(keyed_records, duplicate_keys, [key], "left_semi")
        .groupBy(key, "source_file", version.alias("version"))
        .count()
    )
    return (
        version_counts.groupBy(key)
        .agg(
            F.sum("count").alias("row_count"),
            count_distinct("source_file").alias("file_count"),
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
            count_distinct("version").alias("version_count"),
        )
        .withColumn(
            "repeat_kind", when(col("version_count") == 1, "copy").otherwise("conflict")
        )
    )


def check_supplied_unit_prices(
    records: DataFrame, tolerance: float = 0.01, relative_tolerance: float = 0.01
) -> DataFrame:
    """Return sales whose supplied unit price is missing or off by more than both tolerances."""
    computed = col("computed_unit_price")
    supplied = col("supplied_unit_price")
    unit_prices = {
        "computed_unit_price": col("price") / col("area"),
        "supplied_unit_price": parse_amount(col("price_per_m2_original")),
    }
    abs_diff = F.abs(supplied - computed)
    finding = when(supplied.isNull(), "missing").when(
        (abs_diff > tolerance) & (abs_diff > relative_tolerance * computed), "mismatch"
    )
    return (
        with_columns_evaluated_once(
            with_numeric_columns(records).filter(is_sale()), unit_prices
        )
        .select("row_id", "source_file", computed, supplied, finding.alias("finding"))
        .filter(col("finding").isNotNull())
    )


def detect_price_anomalies(
    incoming: DataFrame,
    staged: DataFrame,
    max_ratio: float = 5.0,
    min_benchmark_sales: int = 5,
) -> DataFrame:
    """Return cleaned ``incoming`` sales priced far above or below their market's latest benchmark.

    A benchmark is the median unit price for a city and class in a quarter. It is effective from
    the next quarter until it is superseded, so each sale matches at most one benchmark.
    """
    keys = [*BENCHMARK_KEYS, "year_quarter"]
    measures = {"sales": count("*"), "benchmark_price_per_m2": median("price_per_m2")}
    quarterly_stats = aggregate_with_quantiles(
        staged.dropna(subset=keys), keys, measures
    )
    market_window = Window.partitionBy(*BENCHMARK_KEYS).orderBy("year_quarter")
    benchmarks = quarterly_stats.filter(col("sales") >= min_benchmark_sales).select(
        *BENCHMARK_KEYS,
        col("year_quarter").alias("benchmark_quarter"),
        lead("year_quarter").over(market_window).alias("holds_through"),
        "benchmark_price_per_m2",
    )
    sale_quarter = col("year_quarter")
    is_effective = (col("benchmark_quarter") < sale_quarter) & (
        sale_quarter <= coalesce("holds_through", sale_quarter)
    )
    unit_price = col("price") / col("area")
    return (
        lookup_join(incoming, benchmarks, BENCHMARK_KEYS, "inner")
        .filter(is_effective)
        .select(
            "row_id",
            *keys,
            unit_price.alias("price_per_m2"),
            "benchmark_quarter",
            "benchmark_price_per_m2",
            try_divide(unit_price, "benchmark_price_per_m2").alias("price_ratio"),
        )
        .filter(~col("price_ratio").between(1 / max_ratio, max_ratio))
    )
