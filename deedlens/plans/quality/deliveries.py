"""Audits of file deliveries: duplicate records, late-arriving sales and distribution drift."""

from __future__ import annotations

import statistics

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    floor,
    greatest,
    inline,
    lit,
    log,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from deedlens.functions.dates import (
    claimed_quarter,
    quarter_from_index,
    quarter_index,
    year_quarter,
)
from deedlens.keys import SALE_DEDUP_KEY
from deedlens.operators.columns import with_columns_evaluated_once
from deedlens.operators.grouping import aggregate_high_cardinality
from deedlens.operators.joins import lookup_join
from deedlens.runtime import checkpoint

# A quarter's files are a valid delivery only if at least this share of their new sales date from it.
MIN_OWN_SHARE = 0.5
# Those in-quarter sales must also reach this share of the median delivery's sale count.
MIN_DELIVERY_SHARE = 0.05


def duplicate_sales_impact(staged: DataFrame) -> DataFrame:
    """Measure how much duplicate rows, which the marts keep, inflate totals per region and quarter."""
    keys = ["region_en", "year", "quarter"]
    report_count = col("count")
    return (
        aggregate_high_cardinality(
            staged, [*keys, *SALE_DEDUP_KEY], F.count("*").alias("count")
        )
        .groupBy(*keys)
        .agg(
            F.sum(report_count).alias("reported_sales"),
            F.count("*").alias("distinct_sales"),
            F.sum(report_count * col("price")).alias("reported_value"),
            F.sum("price").alias("distinct_value"),
        )
        .withColumn("inflation", col("reported_sales") / col("distinct_sales") - 1)
    )


def estimate_unreported_sales(
    staged: DataFrame, as_of_quarter: int | None = None
) -> DataFrame:
    """Estimate the number of sales not yet reported per region and quarter.

    Recent quarters are undercounted because of late-arriving sales. Older quarters give the ratio
    of late to on-time sales for each reporting lag (one, two or more quarters). A quarter's
    estimate is its on-time count times the sum of the ratios for all lags greater than its age.
    Sales are deduplicated and attributed to the earliest file that contains them.

    The estimate is as of the end of ``as_of_quarter``, such as 202404: files named for a later
    quarter are ignored. It defaults to the latest quarter with a valid delivery.
    """
    reports = with_columns_evaluated_once(
        staged, {"file_quarter": claimed_quarter(col("source_file"))}
    )
    first_reports = aggregate_high_cardinality(
        reports.dropna(subset=["file_quarter", "date_gregorian"]),
        ["region_en", *SALE_DEDUP_KEY],
        quarter_index(F.min("file_quarter")).alias("reported"),
    ).withColumn("sold", quarter_index(year_quarter(col("date_gregorian"))))
    counts = checkpoint(first_reports.groupBy("region_en", "sold", "reported").count())
    as_of_index = (
        quarter_index(lit(as_of_quarter))
        if as_of_quarter
        else _last_delivered_quarter(counts)
    )
    counts = counts.filter(col("reported") <= as_of_index)

    # ``step`` holds both quarter age and reporting lag: a quarter of age 2 has observed lags up to 2.
    lag = col("reported") - col("sold")
    count = col("count")
    age_struct = struct(
        (as_of_index - col("sold")).alias("step"),
        count.alias("reported_sales"),
        when(lag <= 0, count).otherwise(0).alias("on_time_sales"),
        lit(0).alias("delayed"),
    )
    lag_struct = struct(
        lag.alias("step"),
        lit(0).alias("reported_sales"),
        lit(0).alias("on_time_sales"),
        when(lag > 0, count).otherwise(0).alias("delayed"),
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("reported_sales", "on_time_sales", "delayed")
    ]
    oldest_first_window = Window.partitionBy("region_en").orderBy(desc("step"))
    unreported_rate = F.sum("rate").over(
        oldest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        counts.select("region_en", inline(array(age_struct, lag_struct)))
        .groupBy("region_en", "step")
        .agg(*sums)
        .withColumn(
            "rate",
            try_divide("delayed", F.sum("on_time_sales").over(oldest_first_window)),
        )
        .select(
            "region_en",
            quarter_from_index(as_of_index - col("step")).alias("year_quarter"),
            "reported_sales",
            "on_time_sales",
            (col("on_time_sales") * zeroifnull(unreported_rate)).alias(
                "outstanding_sales"
            ),
        )
        .filter(col("reported_sales") > 0)
    )


def _last_delivered_quarter(counts: DataFrame) -> Column:
    """Return the index of the latest quarter with a valid delivery, or else the latest with any file."""
    in_quarter_sales = F.sum(
        when(col("sold") == col("reported"), col("count")).otherwise(0)
    )
    quarter_counts = counts.groupBy("reported").agg(
        F.sum("count").alias("sales"), in_quarter_sales.alias("own")
    )
    deliveries = quarter_counts.collect()
    min_sales = MIN_DELIVERY_SHARE * statistics.median(
        [row.sales for row in deliveries] or [0]
    )
    valid_deliveries = [
        row
        for row in deliveries
        if row.own >= max(MIN_OWN_SHARE * row.sales, min_sales)
    ]
    return lit(max((row.reported for row in valid_deliveries or deliveries), default=0))


def delivery_drift(incoming: DataFrame, staged: DataFrame) -> DataFrame:
    """Measure distribution drift from the warehouse per aspect and file of staged ``incoming`` sales.

    ``drift`` is the total variation distance: the share of the file's sales that would have to
    change bins to match the warehouse distribution. Swapped columns or a changed unit push it
    toward 1 even when every record is valid. Small files drift due to sampling noise, so interpret
    it together with ``file_sales``.
    """
    baseline = _bin_shares(staged).select(
        "aspect", "bin", col("share").alias("usual_share")
    )
    excess_share = greatest(col("share") - zeroifnull("usual_share"), lit(0.0))
    return (
        lookup_join(_bin_shares(incoming, "source_file"), baseline, ["aspect", "bin"])
        .groupBy("source_file", "aspect")
        .agg(F.sum("count").alias("file_sales"), F.sum(excess_share).alias("drift"))
    )


def _bin_shares(staged: DataFrame, *keys: str) -> DataFrame:
    def log_bin(name: str) -> Column:
        return floor(log(name))

    bins = {
        "region": col("region_en"),
        "class": col("classification_en"),
        "price": log_bin("price"),
        "area": log_bin("area"),
    }
    grouped = staged.groupBy(*keys, *(expr.alias(name) for name, expr in bins.items()))
    return (
        grouped.count()
        .withColumns({name: col(name).cast("string") for name in bins})
        .unpivot([*keys, "count"], list(bins), "aspect", "bin")
        .groupBy(*keys, "aspect", "bin")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "share",
            col("count") / F.sum("count").over(Window.partitionBy(*keys, "aspect")),
        )
    )
