"""An investment shortlist that combines the metrics of the four dashboard tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, struct

from deedlens.functions.classes import RESIDENTIAL
from deedlens.operators.quantiles import median, aggregate_with_quantiles
from deedlens.plans.cleaning.regions import UNKNOWN_REGION
from deedlens.plans.dashboard.tiles import with_city_display
from deedlens.plans.marts.growth import rank_cities, yearly_stats
from deedlens.plans.marts.seasonal import seasonal_patterns
from deedlens.plans.marts.staging import ROLLUP_COUNT_COLUMN, roll_up


def investment_shortlist(staged: DataFrame, city_names: DataFrame) -> DataFrame:
    """Return growing cities with their region's lowest-volume quarter and residential YoY ratios.

    The ratios compare the region's median price and area in the city's latest year with the
    previous year, and are null if either year has no residential sales.
    """
    totals = roll_up(staged)
    growing_cities = rank_cities(
        yearly_stats(totals, medians=(), weight=ROLLUP_COUNT_COLUMN)
    ).filter((col("transaction_cagr") > 0) & (col("region_en") != UNKNOWN_REGION))
    return (
        with_city_display(growing_cities, city_names)
        .join(_lowest_volume_quarters(totals), "region_en", "left")
        .join(_residential_yoy_ratios(staged), ["region_en", "latest_year"], "left")
        .select(
            "growth_rank",
            "city",
            "city_display",
            "region_en",
            "transaction_cagr",
            "quietest_quarter",
            "price_ratio",
            "area_ratio",
        )
    )


def _lowest_volume_quarters(totals: DataFrame) -> DataFrame:
    return (
        seasonal_patterns(
            totals.filter(col("quarter").isNotNull()),
            medians=(),
            weight=ROLLUP_COUNT_COLUMN,
        )
        .groupBy("region_en", "quarter")
        .agg(avg("transaction_count").alias("mean"))
        .groupBy("region_en")
        .agg(F.min(struct("mean", "quarter"))["quarter"].alias("quietest_quarter"))
    )


def _residential_yoy_ratios(staged: DataFrame) -> DataFrame:
    residential_sales = staged.filter(col("classification_en") == RESIDENTIAL)
    medians = {name: median(name) for name in ("price", "area")}
    prev_year_window = (
        Window.partitionBy("region_en").orderBy("year").rangeBetween(-1, -1)
    )
    return aggregate_with_quantiles(
        residential_sales, ["region_en", "year"], medians
    ).select(
        "region_en",
        col("year").alias("latest_year"),
        *(
            (col(name) / F.max(name).over(prev_year_window)).alias(f"{name}_ratio")
            for name in medians
        ),
    )
