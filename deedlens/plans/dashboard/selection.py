"""Dashboard filter selections and their resolution to regions.

Selections are rows of a table, so a single job can process any number of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    explode,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from deedlens.operators.columns import union_by_name
from deedlens.operators.joins import null_safe_join
from deedlens.operators.ranking import asc_nulls_last, with_row_number
from deedlens.schemas import REPORT_SELECTIONS

ENGLISH, ARABIC = "en", "ar"
DEFAULT_TOP_N, MIN_TOP_N, MAX_TOP_N = 15, 5, 30

# Wildcard for the language and name join keys of a selection without a region list.
_ALL_REGIONS = "*"


@dataclass(frozen=True)
class Selection:
    """Filters for one dashboard view. ``None`` selects everything; an empty list selects nothing."""

    lang: str = ENGLISH
    regions: Sequence[str] | None = None
    years: Sequence[int] | None = None
    top_n: int = DEFAULT_TOP_N

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return this selection as a single-row selections table."""
        filter_lists = [
            None if items is None else list(items)
            for items in (self.regions, self.years)
        ]
        field_values = zip(REPORT_SELECTIONS, [1, self.lang, *filter_lists, self.top_n])
        columns = [
            lit(value).cast(field.dataType).alias(field.name)
            for field, value in field_values
        ]
        return spark.range(1, numPartitions=1).select(*columns)


def localized_column(arabic: str | Column, english: str | Column) -> Column:
    """Return the Arabic or English column, depending on the row's ``lang``."""
    arabic, english = (col(c) if isinstance(c, str) else c for c in (arabic, english))
    return when(col("lang") == ARABIC, arabic).otherwise(english)


def is_year_selected() -> Column:
    """True if the row's ``year`` is in its ``year_list``, or if the list is null."""
    return col("year_list").isNull() | array_contains("year_list", col("year"))


def resolve_selected_regions(
    selections_df: DataFrame, regions_df: DataFrame
) -> DataFrame:
    """Return one row per selection and selected ``region_en``, with the selection's settings.

    ``regions_df`` is any table with the available ``region_en`` and ``region_ar`` values. Names
    must match exactly; unknown and duplicate names are ignored.
    """
    setting_cols = ["selection_id", "lang", "year_list", "top_n"]
    language = localized_column(lit(ARABIC), lit(ENGLISH))
    requested_df = selections_df.select(
        *setting_cols,
        when(col("region_list").isNull(), _ALL_REGIONS)
        .otherwise(language)
        .alias("_language"),
        explode(coalesce("region_list", lit([_ALL_REGIONS]))).alias("_name"),
    )
    matched_df = requested_df.join(
        _build_region_name_lookup(regions_df), ["_language", "_name"]
    )
    return matched_df.select(*setting_cols, "region_en").distinct()


def join_selections(mart_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Join each mart row to every selection that includes its region."""
    return null_safe_join(mart_df, selected_df, ["region_en"], "inner")


def _build_region_name_lookup(regions_df: DataFrame) -> DataFrame:
    """Build a lookup table from language and region name to ``region_en``.

    An Arabic selection may also use English names, but an identical Arabic name takes precedence.
    """
    english = col("region_en")
    arabic = col("region_ar")
    empty = lit("")

    def build_entry(
        language: str, name: Column, precedence: int = 0, group_key: Column = empty
    ) -> Column:
        return struct(
            lit(language).alias("_language"),
            name.alias("_name"),
            lit(precedence).alias("_precedence"),
            group_key.alias("_apart"),
        )

    entries = array(
        build_entry(ENGLISH, english),
        build_entry(ARABIC, english),
        build_entry(ARABIC, arabic, precedence=1),
        build_entry(_ALL_REGIONS, lit(_ALL_REGIONS), group_key=english),
    )
    return (
        distinct_region_pairs(regions_df)
        .select(english, inline(entries))
        .groupBy("_language", "_name", "_apart")
        .agg(F.max(struct("_precedence", english))["region_en"].alias("region_en"))
    )


def distinct_region_pairs(regions_df: DataFrame) -> DataFrame:
    """Return the distinct pairs of English and Arabic region names."""
    return regions_df.select("region_en", "region_ar").distinct()


def selection_totals(seasonal_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Count the matching sales per selection and region; the count may be 0."""
    selected_count = when(is_year_selected(), col("transaction_count")).otherwise(0)
    return (
        join_selections(seasonal_df, selected_df)
        .groupBy("selection_id", "region_en")
        .agg(F.sum(selected_count).alias("transaction_count"))
    )


def filter_options(seasonal_df: DataFrame) -> DataFrame:
    """Return the available region and year filter options, numbered in display order."""

    def build_option(
        name: str, value: Column, arabic: Column, sort_key: Column
    ) -> Column:
        return struct(
            lit(name).alias("filter_name"),
            value.cast("string").alias("option_value"),
            arabic.alias("option_ar"),
            sort_key.alias("_number"),
        )

    option_structs = array(
        build_option("region", col("region_en"), col("region_ar"), lit(None)),
        build_option("year", col("year"), lit(None), col("year")),
    )
    options_df = seasonal_df.select(inline(option_structs)).distinct()
    sort_order = asc_nulls_last("_number", "option_value", "option_ar")
    return with_row_number(
        options_df, sort_order, "list_position", within=["filter_name"]
    ).select(
        "filter_name", col("list_position").cast("int"), "option_value", "option_ar"
    )


def localized_filter_options(
    seasonal_df: DataFrame, line_col: str, languages: Sequence[str]
) -> DataFrame:
    """Return each region and year option once per language, labelled and numbered in display order.

    A region with several Arabic names uses the one whose first occurrence by ``line_col`` is latest.
    """
    names_df = seasonal_df.groupBy("region_en", "region_ar").agg(
        F.min(line_col).alias(line_col)
    )
    regions_df = names_df.groupBy(col("region_en").alias("option_value")).agg(
        lit("region").alias("filter_name"),
        max_by("region_ar", line_col).alias("arabic"),
    )
    year = col("year").cast("string")
    years_df = seasonal_df.select(
        lit("year").alias("filter_name"),
        "year",
        year.alias("option_value"),
        year.alias("arabic"),
    )
    options_df = union_by_name([regions_df, years_df.distinct()]).dropna(
        subset="option_value"
    )
    sort_order = asc_nulls_last("year", "option_value")
    return (
        with_row_number(options_df, sort_order, "list_position", within=["filter_name"])
        .withColumn("lang", explode(lit(list(languages))))
        .select(
            "lang",
            "filter_name",
            col("list_position").cast("int"),
            "option_value",
            localized_column("arabic", "option_value").alias("option_label"),
        )
    )
