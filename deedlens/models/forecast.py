"""Forecast each city's quarterly sales from its own trend and its region's seasonality.

Every estimate is a grouped sum over yearly or quarterly counts, so all cities are fitted at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    explode,
    get,
    greatest,
    least,
    lit,
    log,
    max_by,
    posexplode,
    sort_array,
    transform,
    when,
    year,
)

from deedlens.functions.dates import QUARTERS
from deedlens.keys import CITY_KEY
from deedlens.operators.joins import null_safe_join
from deedlens.operators.quantiles import array_median
from deedlens.runtime import checkpoint

# Exponential weight decay per year of age, with a floor to prevent underflow to zero.
YEARLY_DECAY, MIN_YEAR_WEIGHT = 0.5, 1e-18
# Log-scale standard deviations of yearly sales around a city's trend, and of trends across cities.
YEAR_NOISE, TREND_SPREAD = 0.05, 0.15
# Sales count at which regional and national seasonality are weighted equally.
SEASON_PRIOR_SALES = 500
# Cap a quarter's annualised sales at this multiple of the second highest, plus this allowance.
MAX_SPIKE, SPIKE_ALLOWANCE = 1.25, 20


def forecast_city_sales(
    staged: DataFrame, min_sales: int = 10, latest_year: int | None = None
) -> DataFrame:
    """Forecast next year's quarterly sales, and backtest the latest year using earlier years.

    A city needs ``min_sales`` in the year before the target year. The output includes the count
    for the same quarter of that year as a baseline, and the actual count where known.
    ``latest_year`` defaults to the year of the last sale; set it if the data may contain
    erroneous future dates.
    """
    date = col("date_gregorian")
    yearly_sales = checkpoint(
        staged.dropna(subset=["city", "date_gregorian"])
        .groupBy(*CITY_KEY, year(date).alias("year"))
        .agg(
            F.count("*").alias("sales"),
            array(*(count_if(F.quarter(date) == q) for q in QUARTERS)).alias("counts"),
        )
    )
    if latest_year is None:
        [(latest_year,)] = yearly_sales.agg(F.max("year")).fillna(0).collect()
    targets = yearly_sales.withColumn(
        "target_year", explode(lit([latest_year, latest_year + 1]))
    )
    history = targets.filter(col("year") < col("target_year"))

    forecasts = _project_city_trends(history).filter(
        (col("last_year") == col("target_year") - 1) & (col("last_sales") >= min_sales)
    )
    actuals = yearly_sales.select(*CITY_KEY, col("year").alias("target_year"), "counts")
    quarter_index = col("index")
    actual_count = when(
        col("target_year") == latest_year,
        coalesce(get("counts", quarter_index), lit(0)),
    )
    return (
        null_safe_join(forecasts, actuals, [*CITY_KEY, "target_year"])
        .select("*", posexplode("shares").alias("index", "share"))
        .select(
            *CITY_KEY,
            "target_year",
            (quarter_index + 1).alias("quarter"),
            (col("annual_forecast") * col("share")).alias("forecast_transactions"),
            get("last_counts", quarter_index).alias("baseline_transactions"),
            actual_count.alias("actual_transactions"),
        )
    )


def _quarter_columns(array_col: str) -> list[Column]:
    return [col(array_col)[quarter - 1] for quarter in QUARTERS]


def _project_city_trends(history: DataFrame) -> DataFrame:
    """Fit a weighted linear trend to each city's log yearly sales and project the target year.

    Years in which the region has missing quarters are annualised. Low-volume and older years are
    down-weighted, and the slope is shrunk toward zero when data is sparse.
    """
    city_years = history.join(
        _compute_region_seasonality(history), ["target_year", "region_en", "year"]
    )
    x = col("year") - col("target_year")
    y = log(_spike_capped_sales() / col("coverage"))
    recency = greatest(F.pow(lit(YEARLY_DECAY), -x - 1), lit(MIN_YEAR_WEIGHT))
    weight = recency / (1 / col("sales") + YEAR_NOISE**2)

    total_weight = F.sum(weight)
    mean_x = F.sum(weight * x) / total_weight
    mean_y = F.sum(weight * y) / total_weight
    ss_xy = F.sum(weight * x * y) - total_weight * mean_x * mean_y
    ss_xx = F.sum(weight * x * x) - total_weight * mean_x * mean_x
    slope = ss_xy / (ss_xx + 1 / TREND_SPREAD**2)
    return city_years.groupBy(*CITY_KEY, "target_year", "shares").agg(
        exp(mean_y - slope * mean_x).alias("annual_forecast"),
        F.max("year").alias("last_year"),
        max_by("sales", "year").alias("last_sales"),
        max_by("counts", "year").alias("last_counts"),
    )


def _spike_capped_sales() -> Column:
    """Return yearly sales with a single outlier quarter capped.

    Such spikes come from bulk sales or duplicate file loads and are poor predictors of next year.
    """
    counts = _quarter_columns("counts")
    shares = _quarter_columns("shares")
    run_rates = sort_array(
        array(*(n / share for n, share in zip(counts, shares))), asc=False
    )
    max_run_rate = when(run_rates[1] > 0, MAX_SPIKE * run_rates[1] + SPIKE_ALLOWANCE)
    return sum(least(n, max_run_rate * share) for n, share in zip(counts, shares))


def _compute_region_seasonality(history: DataFrame) -> DataFrame:
    """Compute each region's seasonal ``shares`` and yearly ``coverage`` by quarters with sales."""
    region_keys = ["target_year", "region_en"]
    region_years = checkpoint(_aggregate_by_year(history, region_keys))
    national_shares = _compute_seasonal_shares(
        _aggregate_by_year(region_years, ["target_year"]), ["target_year"], "national"
    )
    regional_weight = coalesce("regional_sales", lit(0))
    blended_weights = [
        coalesce(regional * regional_weight, lit(0.0))
        + coalesce(national, lit(0.25)) * SEASON_PRIOR_SALES
        for regional, national in zip(
            _quarter_columns("regional"), _quarter_columns("national")
        )
    ]
    covered_shares = [
        when(count > 0, share).otherwise(0)
        for count, share in zip(_quarter_columns("counts"), _quarter_columns("shares"))
    ]
    return (
        region_years.join(
            _compute_seasonal_shares(region_years, region_keys, "regional"),
            region_keys,
            "left",
        )
        .join(national_shares, "target_year", "left")
        .withColumn("blends", array(*blended_weights))
        .withColumn(
            "shares", transform("blends", lambda b: b / sum(_quarter_columns("blends")))
        )
        .select(*region_keys, "year", "shares", sum(covered_shares).alias("coverage"))
    )


def _aggregate_by_year(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    return history.groupBy(*keys, "year").agg(
        F.sum("sales").alias("sales"),
        array(*map(F.sum, _quarter_columns("counts"))).alias("counts"),
    )


def _compute_seasonal_shares(
    yearly_sales: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Compute each quarter's median share over complete years, robust to a duplicate file load."""
    shares = [
        array_median(collect_list(n / col("sales"))) for n in _quarter_columns("counts")
    ]
    return (
        yearly_sales.filter(array_min("counts") > 0)
        .groupBy(*keys)
        .agg(
            array(*shares).alias(output_col),
            F.sum("sales").alias(f"{output_col}_sales"),
        )
    )
