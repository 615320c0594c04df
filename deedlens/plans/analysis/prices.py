"""Price distribution and price trend analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    exp,
    percentile_approx,
    try_divide,
    when,
)

from deedlens.functions.dates import quarter_index, year_quarter
from deedlens.operators.joins import lookup_join
from deedlens.operators.quantiles import (
    OrderStatistic,
    quantile,
    aggregate_with_quantiles,
)
from deedlens.plans.marts.staging import (
    MEASURES,
    filter_known_classes,
    log_unit_price,
    median_aggregates,
)

PERCENTILES = (10, 25, 50, 75, 90)
MEDIAN_COLUMNS = {
    "price": "median_price",
    "area": "median_area",
    "unit_price": "median_price_per_m2",
}
QUARTER_LAGS = {"qoq": 1, "yoy": 4}
# Floating-point tolerance: equal unit prices can have slightly different logs and are not outliers.
_LOG_EPSILON = 1e-12


def deal_size_changes(staged_df: DataFrame) -> DataFrame:
    """Compute quarterly medians per region and class, with their QoQ and YoY ratios.

    A ratio is null if the comparison quarter had no sales; it never falls back to an older quarter.
    """
    series_keys = ["region_en", "classification_en"]
    date = col("date_gregorian")
    dated_df = filter_known_classes(staged_df).filter(date.isNotNull())
    quarterly_df = aggregate_with_quantiles(
        dated_df.withColumn("year_quarter", year_quarter(date)),
        [*series_keys, "year_quarter"],
        {"transaction_count": F.count("*"), **median_aggregates(MEASURES)},
    ).withColumn("index", quarter_index(col("year_quarter")))
    window = Window.partitionBy(*series_keys).orderBy("index")
    lag_windows = {
        period: window.rangeBetween(-n, -n) for period, n in QUARTER_LAGS.items()
    }
    ratios = {
        f"{measure}_{period}": try_divide(name, F.max(name).over(lag_windows[period]))
        for period in QUARTER_LAGS
        for measure, name in MEDIAN_COLUMNS.items()
    }
    return quarterly_df.withColumns(ratios).drop("index")


def approximate_deal_sizes(
    staged_df: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Approximate the deal-size medians in one pass, to within about ``rank_error`` in rank."""
    accuracy = round(1 / rank_error)
    return (
        filter_known_classes(staged_df)
        .groupBy("year_quarter", "region_en", "region_ar", "classification_en")
        .agg(
            F.count("*").alias("transaction_count"),
            *(
                percentile_approx(name, 0.5, accuracy).alias(f"median_{name}")
                for name in MEASURES
            ),
        )
    )


def price_distribution(staged_df: DataFrame) -> DataFrame:
    """Compute exact price percentiles and the value share of the top price decile.

    The top decile is summed without sorting: it consists of all sales above its minimum price, plus
    as many sales tied at that price as are needed to complete the decile.
    """
    keys = ["year", "region_en", "classification_en"]
    percentiles = {
        f"p{percent}": quantile("price", percent / 100) for percent in PERCENTILES
    }
    top_decile_min = OrderStatistic("price", lambda count: count - ceil(count / 10))
    stats_df = aggregate_with_quantiles(
        staged_df, keys, {**percentiles, "threshold": top_decile_min}
    )

    is_above = col("price") > col("threshold")
    ties_needed = ceil(F.count("*") / 10) - count_if(is_above)
    top_value = F.sum(when(is_above, col("price")).otherwise(0)) + ties_needed * F.max(
        "threshold"
    )
    return (
        lookup_join(staged_df, stats_df, keys, "inner")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("transaction_count"),
            *(F.max(name).alias(name) for name in percentiles),
            (top_value / F.sum("price")).alias("top_tenth_value_share"),
        )
    )


def unit_price_outliers(
    staged_df: DataFrame, min_sales: int = 20, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return sales whose log unit price is outside Tukey's fences for their city, class and year."""
    keys = ["region_en", "city", "classification_en", "year"]
    log_price_df = staged_df.withColumn("level", log_unit_price())
    quartiles_df = aggregate_with_quantiles(
        log_price_df,
        keys,
        {
            "sales": F.count("*"),
            "q1": quantile("level", 0.25),
            "q3": quantile("level", 0.75),
        },
    )
    margin = iqr_multiplier * (col("q3") - col("q1"))
    fences_df = quartiles_df.filter(col("sales") >= min_sales).select(
        *keys, (col("q1") - margin).alias("lower"), (col("q3") + margin).alias("upper")
    )
    log_price = col("level")
    return (
        lookup_join(log_price_df, fences_df, keys, "inner")
        .filter(
            ~log_price.between(col("lower") - _LOG_EPSILON, col("upper") + _LOG_EPSILON)
        )
        .select(
            *keys,
            "date_gregorian",
            "area",
            "price",
            "source_file",
            "price_per_m2",
            exp("lower").alias("lower_fence"),
            exp("upper").alias("upper_fence"),
            when(log_price < col("lower"), "low").otherwise("high").alias("side"),
        )
    )
