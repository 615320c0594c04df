"""Headline KPIs and the four tiles. ``selected_regions`` comes from ``resolve_selected_regions``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from deedlens.functions.dates import QUARTERS, period_label
from deedlens.functions.numbers import clamp
from deedlens.operators.columns import union_by_name
from deedlens.operators.quantiles import median, aggregate_with_quantiles
from deedlens.plans.dashboard.selection import (
    DEFAULT_TOP_N,
    MAX_TOP_N,
    MIN_TOP_N,
    Selection,
    join_selections,
    localized_column,
    resolve_selected_regions,
    is_year_selected,
)
from deedlens.runtime import checkpoint


def with_city_display(df: DataFrame, city_names: DataFrame) -> DataFrame:
    """Add ``city_display`` (the Latin name, falling back to ``city``) and ``has_latin_name``."""
    display_columns = {
        "city_display": coalesce("city_en", "city"),
        "has_latin_name": col("city_en").isNotNull(),
    }
    return (
        df.join(city_names, "city", "left").withColumns(display_columns).drop("city_en")
    )


def city_directory(staged: DataFrame, city_names: DataFrame) -> DataFrame:
    """Return each distinct city name with its display name and transaction count."""
    counts = staged.filter(col("city").isNotNull()).groupBy("city").count()
    return with_city_display(counts, city_names).select(
        "city",
        "city_display",
        "has_latin_name",
        col("count").alias("transaction_count"),
    )


def headline_kpis(
    seasonal: DataFrame, growth: DataFrame, deal_size: DataFrame
) -> DataFrame:
    """Return one row with total sales, value in billions, and region and ranked city name counts.

    The value is summed from the deal-size mart, so it excludes sales of class ``Other``.
    """
    combined = union_by_name(
        [
            seasonal.select("transaction_count", "region_en"),
            growth.select("city"),
            deal_size.select("total_value"),
        ]
    )
    return combined.agg(
        F.sum("transaction_count").alias("total_transactions"),
        (F.sum("total_value") / 1e9).alias("total_value_billions"),
        count_distinct("region_en").alias("region_count"),
        count_distinct("city").alias("city_count"),
    ).fillna(0)


def seasonal_heatmap(seasonal: DataFrame, selected_regions: DataFrame) -> DataFrame:
    """Average the transaction count per region and quarter over the selected years.

    Each mean is returned both exact and truncated for display. Years with no sales in a quarter
    are excluded from its mean; a quarter with no sales in any selected year yields 0.
    """
    means = {
        f"q{quarter}": coalesce(
            avg(when(col("quarter") == quarter, col("transaction_count"))), lit(0.0)
        )
        for quarter in QUARTERS
    }
    return (
        join_selections(seasonal, selected_regions)
        .withColumn("region_label", localized_column("region_ar", "region_en"))
        .filter(is_year_selected() & col("region_label").isNotNull())
        .groupBy("selection_id", "region_label")
        .agg(
            *(mean.alias(name) for name, mean in means.items()),
            *(mean.cast("long").alias(f"{name}_shown") for name, mean in means.items()),
        )
    )


def growth_leaderboard(
    growth: DataFrame, selected_regions: DataFrame, city_names: DataFrame
) -> DataFrame:
    """Return the ``top_n`` fastest-growing cities per selection, keeping their nationwide ranks.

    ``top_n`` is capped at ``MAX_TOP_N``, so each region is limited to that many cities before the
    join with the selections.
    """

    def row_number_within(partition_column: str) -> Column:
        return row_number().over(
            Window.partitionBy(partition_column).orderBy("growth_rank")
        )

    candidates = growth.withColumn("_in_region", row_number_within("region_en")).filter(
        col("_in_region") <= MAX_TOP_N
    )
    top_n = clamp(coalesce("top_n", lit(DEFAULT_TOP_N)), MIN_TOP_N, MAX_TOP_N)
    return (
        join_selections(with_city_display(candidates, city_names), selected_regions)
        .withColumn("list_position", row_number_within("selection_id"))
        .filter(col("list_position") <= top_n)
        .select(
            "selection_id",
            "list_position",
            "growth_rank",
            "city",
            localized_column("city", "city_display").alias("city_display"),
            localized_column("region_ar", "region_en").alias("region_label"),
            (col("transaction_cagr") * 100).alias("cagr_pct"),
        )
    )


def aggregate_across_regions(
    deal_size: DataFrame, selected_regions: DataFrame, *medians: str
) -> DataFrame:
    """Aggregate the deal-size mart by selection, quarter and class, with the given median columns.

    Each median is the unweighted median of the regions' rounded medians, which is not the median
    of the pooled sales: regional medians of 1 and 101 give 51, regardless of their counts.
    """
    labels = {
        "period_label": period_label(col("year"), col("quarter")),
        "class_label": localized_column("classification_ar", "classification_en"),
    }
    joined = join_selections(
        deal_size.filter(col("quarter").isNotNull()), selected_regions
    )
    return aggregate_with_quantiles(
        joined.withColumns(labels),
        ["selection_id", "year", "quarter", *labels, "classification_en"],
        {
            "transaction_count": F.sum("transaction_count"),
            "total_value": F.sum("total_value"),
            **{name: median(name) for name in medians},
        },
        largest_group=deal_size.count(),
    )


def price_trend(deal_size: DataFrame, selected_regions: DataFrame) -> DataFrame:
    """Return a quarterly time series of median prices per selection and class."""
    return aggregate_across_regions(deal_size, selected_regions, "median_price").drop(
        "classification_en"
    )


def area_trend(deal_size: DataFrame, selected_regions: DataFrame) -> DataFrame:
    """Return a quarterly time series of median areas per selection and class."""
    series = aggregate_across_regions(deal_size, selected_regions, "median_area")
    return series.drop("classification_en", "total_value")


def dashboard_metrics(
    seasonal: DataFrame,
    growth: DataFrame,
    deal_size: DataFrame,
    city_names: DataFrame,
    selection: Selection,
) -> DataFrame:
    """Return a selection's metrics as ``tile``, ``row_label``, ``column_label`` and ``figure``."""
    selected_regions = checkpoint(
        resolve_selected_regions(selection.as_table(seasonal.sparkSession), seasonal)
    )

    def metric_struct(
        tile: str, row_label: Column, column_label: Column, value_column: str
    ) -> Column:
        return struct(
            lit(tile).alias("tile"),
            row_label.cast("string").alias("row_label"),
            column_label.alias("column_label"),
            col(value_column).cast("double").alias("figure"),
        )

    kpis = headline_kpis(seasonal, growth, deal_size)
    region = col("region_label")
    period = col("period_label")
    class_label = col("class_label")
    tiles = [
        (
            kpis,
            [
                metric_struct("kpi", lit("all"), lit(name), name)
                for name in kpis.columns
            ],
        ),
        (
            seasonal_heatmap(seasonal, selected_regions),
            [metric_struct("heatmap", region, lit(f"Q{q}"), f"q{q}") for q in QUARTERS],
        ),
        (
            growth_leaderboard(growth, selected_regions, city_names),
            [
                metric_struct(
                    "leaderboard", col("growth_rank"), col("city_display"), "cagr_pct"
                )
            ],
        ),
        (
            aggregate_across_regions(
                deal_size, selected_regions, "median_price", "median_area"
            ),
            [
                metric_struct(tile, period, class_label, f"median_{tile}")
                for tile in ("price", "area")
            ],
        ),
    ]
    return union_by_name(df.select(inline(array(*metrics))) for df, metrics in tiles)
