"""Transaction activity by location and time period.

Window functions run over quarterly or daily aggregates, so the date range bounds partition size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    explode,
    from_json,
    get,
    inline,
    lit,
    quarter,
    struct,
    to_json,
    try_divide,
    unix_date,
    when,
    year,
)

from deedlens.functions.dates import QUARTERS
from deedlens.functions.text import all_non_empty
from deedlens.keys import CITY_KEY, DISTRICT_KEY
from deedlens.operators.joins import lookup_join
from deedlens.operators.quantiles import median, aggregate_with_quantiles
from deedlens.runtime import checkpoint
from deedlens.schemas import TEXT, build_schema

GEO_LEVELS = ("nation", "region", "city", "district")


def quarter_outperformance(staged: DataFrame) -> DataFrame:
    """Compare each quarter's sale count with its year's average, over a region's complete years."""
    date = col("date_gregorian")
    count = col("count")
    year_window = Window.partitionBy("region_en", "year")
    return (
        staged.filter(date.isNotNull())
        .groupBy("region_en", year(date).alias("year"), quarter(date).alias("quarter"))
        .count()
        .withColumns(
            {
                "quarters": F.count("*").over(year_window),
                "mean": F.sum(count).over(year_window) / len(QUARTERS),
                "best": F.max(count).over(year_window),
            }
        )
        .filter(col("quarters") == len(QUARTERS))
        .groupBy("region_en", "quarter")
        .agg(
            F.count("*").alias("years_compared"),
            count_if(count > col("mean")).alias("years_above"),
            count_if(count == col("best")).alias("years_best"),
            avg(count / col("mean")).alias("seasonal_index"),
        )
    )


def rolling_city_activity(
    staged: DataFrame, days: int = 90, lag_days: int = 365
) -> DataFrame:
    """Compare the trailing ``days`` to the same window ``lag_days`` ago, per city and sale date."""
    daily = (
        staged.dropna(subset=["city", "date_gregorian"])
        .groupBy(*CITY_KEY, col("date_gregorian").alias("sale_date"))
        .agg(F.count("*").alias("day_transactions"), F.sum("price").alias("day_value"))
    )
    city_window = Window.partitionBy(*CITY_KEY).orderBy("day")
    current_window = city_window.rangeBetween(1 - days, 0)
    prior_window = city_window.rangeBetween(1 - days - lag_days, -lag_days)
    count_col = f"transactions_{days}d"
    prior_count_col = f"prior_transactions_{days}d"
    return (
        daily.withColumn("day", unix_date("sale_date"))
        .withColumns(
            {
                count_col: F.sum("day_transactions").over(current_window),
                f"value_{days}d": F.sum("day_value").over(current_window),
                prior_count_col: coalesce(
                    F.sum("day_transactions").over(prior_window), lit(0)
                ),
            }
        )
        .withColumn("momentum", try_divide(count_col, prior_count_col))
        .drop("day", "day_value")
    )


def market_drilldown(staged: DataFrame) -> DataFrame:
    """Roll up yearly sale count, value and median unit price from district to national level.

    ``value_share`` is each row's share of its parent's total value.
    """
    keys = ["year", "depth", *DISTRICT_KEY]
    depth = col("depth")
    sales_by_level = staged.withColumn(
        "depth", explode(lit(list(range(len(GEO_LEVELS)))))
    ).withColumns(_geo_columns_at_depth(depth))
    measures = {
        "transaction_count": F.count("*"),
        "total_value": F.sum("price"),
        "median_price_per_m2": median("price_per_m2"),
    }
    rollup = checkpoint(aggregate_with_quantiles(sales_by_level, keys, measures))

    parents = rollup.filter(depth < len(DISTRICT_KEY)).select(
        "year",
        (depth + 1).alias("depth"),
        *(col(name).alias(f"parent_{name}") for name in DISTRICT_KEY),
        col("total_value").alias("parent_value"),
    )
    parent_keys = {
        f"parent_{name}": expr
        for name, expr in _geo_columns_at_depth(depth - 1).items()
    }
    children = rollup.withColumns(parent_keys)
    return lookup_join(children, parents, ["year", "depth", *parent_keys]).select(
        "year",
        get(lit(list(GEO_LEVELS)), depth).alias("geo_level"),
        *DISTRICT_KEY,
        *measures,
        (col("total_value") / col("parent_value")).alias("value_share"),
    )


def _geo_columns_at_depth(depth: Column) -> dict[str, Column]:
    return {
        name: when(depth > index, col(name)) for index, name in enumerate(DISTRICT_KEY)
    }


def approx_top_districts(
    staged: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find districts with at least ``min_share`` of a year's sales, using a frequent-items sketch.

    The count error is less than ``max_error`` of the year's sales, so districts within that margin
    below ``min_share`` may also be returned. Memory use and shuffle size are fixed, regardless of
    how many rare spellings and free-text notes the district column contains.
    """
    cutoff = min_share - max_error / 2
    # The sketch error is at most 3.5 / max_items_tracked of the total, which is below max_error / 2.
    max_items_tracked = math.ceil(8 / max_error)
    top_k = math.ceil(1 / (min_share - max_error))
    sketch = F.expr(f"approx_top_k(place, {top_k}, {max_items_tracked})")
    district_struct = from_json(
        "item", build_schema(**dict.fromkeys(DISTRICT_KEY, TEXT))
    )
    return (
        staged.filter(all_non_empty("city", "district"))
        .select("year", to_json(struct(*DISTRICT_KEY)).alias("place"))
        .groupBy("year")
        .agg(sketch.alias("frequent"), F.count("*").alias("year_transactions"))
        .select("year", "year_transactions", inline("frequent"))
        .filter(col("count") >= cutoff * col("year_transactions"))
        .withColumn("place", district_struct)
        .select(
            "year",
            "place.*",
            col("count").alias("estimated_transactions"),
            "year_transactions",
        )
    )
