"""Quality checks on the loaded warehouse table and the marts built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    when,
)

from deedlens.functions.classes import CLASS_LABELS, is_known_class
from deedlens.functions.dates import (
    QUARTERS,
    quarter_from_index,
    quarter_index,
    year_quarter,
)
from deedlens.operators.checks import (
    AcceptedValues,
    NotNull,
    get_failing_values,
    run_checks,
)
from deedlens.operators.columns import union_by_name
from deedlens.operators.quantiles import array_median
from deedlens.plans.marts.staging import passes_staging_filter
from deedlens.runtime import checkpoint

_RECONCILIATION_COLUMNS = (
    "source_rows",
    "dropped_rows",
    "seasonal_rows",
    "deal_size_rows",
    "other_class_rows",
    "seasonal_value",
    "deal_size_value",
    "other_class_value",
)


def run_null_checks(df: DataFrame) -> DataFrame:
    """Run a not-null check on every column of ``df``."""
    return run_checks(df, [NotNull(name) for name in df.columns]).drop("check_name")


def find_unaccepted_values(sales: DataFrame, aliases: DataFrame) -> DataFrame:
    """Find classes, quarters and English region names that are not accepted values.

    Accepted regions come from ``aliases``, so every region first fails an empty accepted-values
    check, and an anti join then removes the known ones.
    """
    checks = [
        AcceptedValues("property_classification", tuple(CLASS_LABELS)),
        AcceptedValues("quarter", QUARTERS),
        AcceptedValues("region_en", ()),
    ]
    accepted_regions = aliases.select(
        lit("region_en").alias("column_name"), col("canonical_en").alias("bad_value")
    )
    value_counts = sales.groupBy(
        "source_file", *(check.column for check in checks)
    ).count()
    return (
        get_failing_values(value_counts, checks)
        .groupBy("column_name", "bad_value")
        .agg(
            F.sum("count").alias("failing_rows"),
            count_distinct("source_file").alias("file_count"),
        )
        .join(accepted_regions, ["column_name", "bad_value"], "left_anti")
    )


def period_coverage(
    staged: DataFrame, high_ratio: float = 1.5, low_ratio: float = 0.5
) -> DataFrame:
    """Compare each region's sales count in every quarter of the period with its median count.

    A missing file shows as ``missing`` or ``low``, and a file loaded twice as ``high``.
    """
    index = quarter_index(year_quarter(col("date_gregorian"))).alias("index")
    dated_sales = staged.filter(col("date_gregorian").isNotNull())
    counts = checkpoint(dated_sales.groupBy("region_en", index).count())
    [(min_index, max_index)] = (
        counts.agg(F.min("index"), F.max("index")).fillna(0).collect()
    )

    region_stats = counts.groupBy("region_en").agg(
        map_from_entries(collect_list(struct("index", "count"))).alias("counts"),
        array_median(collect_list(col("count").cast("double"))).alias("typical_count"),
    )
    count = coalesce(col("counts")[col("index")], lit(0))
    median_count = col("typical_count")
    status = (
        when(count == 0, "missing")
        .when(count > high_ratio * median_count, "high")
        .when(count < low_ratio * median_count, "low")
        .otherwise("ok")
    )
    return region_stats.withColumn(
        "index", explode(sequence(lit(min_index), lit(max_index)))
    ).select(
        "region_en",
        quarter_from_index(col("index")).alias("year_quarter"),
        count.alias("transaction_count"),
        median_count,
        status.alias("status"),
    )


def reconcile_marts(
    sales: DataFrame, seasonal: DataFrame, deal_size: DataFrame
) -> DataFrame:
    """Check, for each year, that the given marts account for every row of the warehouse table."""
    is_other_class = passes_staging_filter() & ~is_known_class(
        col("property_classification")
    )
    source_totals = sales.groupBy("year").agg(
        F.count("*").alias("source_rows"),
        (F.count("*") - count_if(passes_staging_filter())).alias("dropped_rows"),
        count_if(is_other_class).alias("other_class_rows"),
        F.sum(when(is_other_class, col("price"))).alias("other_class_value"),
    )
    mart_columns = ["year", "transaction_count", "total_value"]
    combined_totals = union_by_name(
        [
            source_totals,
            seasonal.select(mart_columns).toDF(
                "year", "seasonal_rows", "seasonal_value"
            ),
            deal_size.select(mart_columns).toDF(
                "year", "deal_size_rows", "deal_size_value"
            ),
        ]
    )
    sums = [
        coalesce(F.sum(name), lit(0)).alias(name) for name in _RECONCILIATION_COLUMNS
    ]
    seasonal_rows = col("seasonal_rows")
    is_balanced = (col("source_rows") == col("dropped_rows") + seasonal_rows) & (
        seasonal_rows == col("deal_size_rows") + col("other_class_rows")
    )
    return (
        combined_totals.groupBy("year").agg(*sums).withColumn("balanced", is_balanced)
    )
