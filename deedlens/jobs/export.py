"""Export the marts as CSV and compute dashboard metrics from the exported files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from deedlens.operators.columns import union_by_name
from deedlens.operators.ranking import asc_nulls_last, with_row_number
from deedlens.plans.dashboard.selection import Selection, localized_filter_options
from deedlens.plans.dashboard.tiles import dashboard_metrics
from deedlens.plans.marts.definitions import (
    DEAL_SIZE_MART,
    GROWTH_MART,
    GROWTH_METRIC_RENAMES,
    MARTS,
    SEASONAL_MART,
    Mart,
)
from deedlens.plans.marts.together import build_together
from deedlens.runtime import run_concurrently
from deedlens.sources.catalog import open_published_table
from deedlens.sources.csv_exports import read_export, with_file_position, write_export

LINE_COLUMNS = (
    "region_en",
    "region_ar",
    "city",
    "year",
    "quarter",
    "classification_ar",
    "transaction_count",
    "total_value",
    "median_price",
)
_GROWTH_TO_LINE_COLUMNS = {"latest_year": "year", **GROWTH_METRIC_RENAMES}


def export_tables(
    spark: SparkSession, marts: Mapping[str, DataFrame], export_dir: str
) -> None:
    """Overwrite the export of each mart in ``marts``, which is keyed by mart name."""

    def export_mart(mart: Mart) -> None:
        mart_df = marts[mart.name].select(mart.schema.names)
        write_export(mart_df, f"{export_dir}/{mart.name}", mart.order)

    run_concurrently(
        spark, [partial(export_mart, mart) for mart in MARTS if mart.name in marts]
    )


def export_published_marts(spark: SparkSession, schema: str, export_dir: str) -> None:
    """Overwrite the three exports with the marts published in ``schema``."""
    marts = {
        mart.name: open_published_table(spark, f"{schema}.{mart.name}")
        for mart in MARTS
    }
    export_tables(spark, marts, export_dir)


def export_marts(staged_df: DataFrame, export_dir: str) -> None:
    """Overwrite the three exports with marts built directly from staged sales."""
    export_tables(staged_df.sparkSession, build_together(staged_df).marts, export_dir)


def read_exported_mart(spark: SparkSession, export_dir: str, mart: Mart) -> DataFrame:
    """Read a mart's CSV export using its declared schema."""
    return read_export(spark, f"{export_dir}/{mart.name}", mart.schema)


def read_exported_lines(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return every data row of the three exports with its ``line_no`` and main metrics.

    Growth mart rows report the metrics for the city's latest year.
    """
    lines_df = union_by_name(
        with_file_position(read_exported_mart(spark, export_dir, mart))
        .withColumnsRenamed(_GROWTH_TO_LINE_COLUMNS)
        .withColumn("mart_name", lit(mart.name))
        for mart in MARTS
    ).select("mart_name", "file_position", *LINE_COLUMNS)
    numbered_df = with_row_number(
        lines_df, asc_nulls_last("file_position"), "line_no", within=["mart_name"]
    )
    return numbered_df.select("mart_name", "line_no", *LINE_COLUMNS)


def dashboard(
    spark: SparkSession,
    export_dir: str,
    city_names: DataFrame,
    selection: Selection | None = None,
) -> DataFrame:
    """Compute all dashboard metrics for the selected language, regions, years and top N cities.

    Reads only the exports. Returns the default view if no selection is given.
    """
    marts = [
        read_exported_mart(spark, export_dir, mart)
        for mart in (SEASONAL_MART, GROWTH_MART, DEAL_SIZE_MART)
    ]
    return dashboard_metrics(*marts, city_names, selection or Selection())


def get_dashboard_filter_options(
    spark: SparkSession, export_dir: str, languages: Sequence[str]
) -> DataFrame:
    """Return the region and year filter options for each language, reading only the exports."""
    seasonal_df = with_file_position(
        read_exported_mart(spark, export_dir, SEASONAL_MART)
    )
    return localized_filter_options(seasonal_df, "file_position", languages)
