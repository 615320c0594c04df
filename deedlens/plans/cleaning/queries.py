"""Cleaning queries over the extract tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deedlens.plans.cleaning import date_repair, records, regions, spellings
from deedlens.plans.cleaning.inputs import read_records, read_regions
from deedlens.sources.layouts import STANDARD
from deedlens.sources.tables import read_table


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse records of both layouts into typed sales, dropping any with an invalid price or area."""
    return records.clean_sales(
        read_records(spark, data_dir), read_regions(spark, data_dir)
    )


def clean_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's price, area and property count as numbers."""
    parsed_df = records.with_numeric_columns(read_records(spark, data_dir))
    return parsed_df.select("layout", "row_id", "price", "area", "property_count")


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's date and calendar keys, or nulls if its date string is unparsable."""
    parsed_df = records.with_date_columns(read_records(spark, data_dir))
    return parsed_df.select(
        "layout", "row_id", "date_gregorian", "year", "quarter", "year_quarter"
    )


def split_city_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's trimmed city and district."""
    parsed_df = records.with_location_columns(read_records(spark, data_dir))
    return parsed_df.select("layout", "row_id", "city", "district")


def canonicalize_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record's region to its canonical Arabic and English names."""
    canonical_df = read_regions(spark, data_dir).canonicalize(
        read_records(spark, data_dir)
    )
    return canonical_df.select("layout", "row_id", "region_ar", "region_en")


def suggest_region_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a likely region for each spelling missing from the alias table."""
    aliases_df = read_table(spark, data_dir, "region_aliases")
    return regions.suggest_aliases(read_records(spark, data_dir), aliases_df)


def recover_missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a date for each undated record from dated records with the same lunar date."""
    return date_repair.recover_from_lunar_dates(read_records(spark, data_dir, STANDARD))


def infer_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer dates that match no supported format, using the date order of their source file."""
    return date_repair.infer_dates_from_file_order(read_records(spark, data_dir))


def district_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster district spellings linked by single edits and map each to the most frequent one."""
    sales_df = read_table(spark, data_dir, "warehouse_deeds")
    return spellings.cluster_district_spellings(sales_df)


def suggest_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match rare city spellings to frequent city names in the same region."""
    return spellings.suggest_city_names(read_table(spark, data_dir, "warehouse_deeds"))
