"""Dashboard queries, evaluated for every row of a data directory's selections table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deedlens.plans.dashboard import pooled, selection, shortlist, tiles
from deedlens.plans.marts import growth
from deedlens.plans.marts.deal_size import aggregate_deal_sizes
from deedlens.plans.marts.definitions import (
    DEAL_SIZE_MART,
    GROWTH_MART,
    SEASONAL_MART,
    build_marts_without_medians,
)
from deedlens.plans.marts.queries import staged_sales
from deedlens.plans.marts.seasonal import seasonal_patterns
from deedlens.plans.marts.staging import filter_known_classes, roll_up
from deedlens.runtime import checkpoint, new_work_dir
from deedlens.sources.tables import read_table


def _load_selected_regions(
    spark: SparkSession, data_dir: str, regions: DataFrame
) -> DataFrame:
    return selection.resolve_selected_regions(
        read_table(spark, data_dir, "report_selections"), regions
    )


def _seasonal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonal_patterns(staged_sales(spark, data_dir), medians=())


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total sales, total value in billions, and the region and ranked city counts."""
    marts = build_marts_without_medians(roll_up(staged_sales(spark, data_dir)))
    return tiles.headline_kpis(
        *(marts[mart.name] for mart in (SEASONAL_MART, GROWTH_MART, DEAL_SIZE_MART))
    )


def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available region and year filter options, in display order."""
    return selection.filter_options(_seasonal_totals(spark, data_dir))


def translate_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each selection to its regions and count the matching sales in each."""
    seasonal_df = checkpoint(_seasonal_totals(spark, data_dir))
    return selection.selection_totals(
        seasonal_df, _load_selected_regions(spark, data_dir, seasonal_df)
    )


def seasonal_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sales per region and quarter for each selection."""
    seasonal_df = checkpoint(_seasonal_totals(spark, data_dir))
    return tiles.seasonal_heatmap(
        seasonal_df, _load_selected_regions(spark, data_dir, seasonal_df)
    )


def growth_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fastest-growing cities for each selection, with localized names."""
    staged_df = staged_sales(spark, data_dir)
    yearly_df = checkpoint(growth.yearly_stats(staged_df, medians=()))
    return tiles.growth_leaderboard(
        growth.rank_cities(yearly_df),
        _load_selected_regions(spark, data_dir, yearly_df),
        read_table(spark, data_dir, "city_names"),
    )


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly median prices per class for each selection."""
    all_classes_df = checkpoint(
        aggregate_deal_sizes(staged_sales(spark, data_dir), medians=["price"])
    )
    selected_df = _load_selected_regions(spark, data_dir, all_classes_df)
    return tiles.price_trend(filter_known_classes(all_classes_df), selected_df)


def area_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly median areas per class for each selection."""
    all_classes_df = checkpoint(
        aggregate_deal_sizes(staged_sales(spark, data_dir), medians=["area"])
    )
    selected_df = _load_selected_regions(spark, data_dir, all_classes_df)
    return tiles.area_trend(filter_known_classes(all_classes_df), selected_df)


def transliterate_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's display name, showing which cities still lack a Latin transliteration."""
    city_names_df = read_table(spark, data_dir, "city_names")
    return tiles.city_directory(staged_sales(spark, data_dir), city_names_df)


def investment_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return growing cities with their region's least active quarter and residential price trend."""
    city_names_df = read_table(spark, data_dir, "city_names")
    return shortlist.investment_shortlist(staged_sales(spark, data_dir), city_names_df)


def pooled_median_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact medians over each selection's sales, alongside the tiles' medians of medians."""
    selections_df = read_table(spark, data_dir, "report_selections")
    return pooled.pooled_median_trend(staged_sales(spark, data_dir), selections_df)


def merged_price_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quartiles per selection and class by merging persisted sketches."""
    sketches = pooled.PriceSketches(spark, new_work_dir(spark, "price_summaries"))
    sketches.rebuild(staged_sales(spark, data_dir))
    return sketches.quartiles(read_table(spark, data_dir, "report_selections"))
