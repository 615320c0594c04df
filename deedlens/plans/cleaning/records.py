"""Clean raw extract records. Every step is row-level, so it also supports streaming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from deedlens.functions.dates import calendar_keys, parse_date
from deedlens.functions.numbers import parse_amount, parse_property_count
from deedlens.functions.text import split_city_district, strip_text
from deedlens.operators.columns import conform_to_schema, with_columns_evaluated_once
from deedlens.plans.cleaning.regions import RegionLookup
from deedlens.schemas import LONG, SALES, TEXT, build_schema
from deedlens.sources.layouts import ALTERNATE, RECORD_COLUMNS

RECORDS_SCHEMA = build_schema(
    row_id=LONG, source_file=TEXT, **dict.fromkeys(RECORD_COLUMNS, TEXT)
)
REJECTED_RECORDS_SCHEMA = build_schema(RECORDS_SCHEMA, layout=TEXT, reason=TEXT)


def conform_to_records(extracts_df: DataFrame, layout: str) -> DataFrame:
    """Conform one layout's table to the schema of file records, so layouts can be unioned."""
    return conform_to_schema(extracts_df, RECORDS_SCHEMA).withColumns(
        {
            "layout": lit(layout),
            "has_city_district": lit("city_district" in extracts_df.columns),
            "has_district": lit("district" in extracts_df.columns),
        }
    )


def parse_sale_columns() -> dict[str, Column]:
    """Return expressions that parse ``date_gregorian``, ``price`` and ``area``; null if invalid."""
    return {
        "date_gregorian": parse_date(col("date_gregorian")),
        "price": parse_amount(col("price")),
        "area": parse_amount(col("area")),
    }


def with_numeric_columns(records_df: DataFrame) -> DataFrame:
    """Parse ``price``, ``area`` and ``property_count`` as numbers."""
    amounts = {name: parse_amount(col(name)) for name in ("price", "area")}
    return with_columns_evaluated_once(records_df, amounts).withColumn(
        "property_count", parse_property_count(col("property_count"))
    )


def with_date_columns(records_df: DataFrame) -> DataFrame:
    """Parse ``date_gregorian`` as a date and add its calendar keys."""
    date = col("date_gregorian")
    parsed_df = with_columns_evaluated_once(
        records_df, {"date_gregorian": parse_date(date)}
    )
    return parsed_df.withColumns(calendar_keys(date))


def with_location_columns(records_df: DataFrame) -> DataFrame:
    """Derive ``city`` and ``district`` from the columns available in the record's source file.

    The city is left untrimmed for standard files without the combined column. The district is an
    empty string if the file has no column for it.
    """
    city_part, district_part = split_city_district(col("city_district"))
    is_combined = col("has_city_district")
    city = (
        when(is_combined, city_part)
        .when(col("layout") == ALTERNATE, strip_text(col("city_raw")))
        .otherwise(col("city_raw"))
    )
    district = (
        when(is_combined, district_part)
        .when(col("has_district"), strip_text(col("district")))
        .otherwise("")
    )
    return records_df.withColumns({"city": city, "district": district})


def is_sale() -> Column:
    """True if a parsed record has a positive price and area; never null."""
    return coalesce((col("price") > 0) & (col("area") > 0), lit(False))


def parse_records(records_df: DataFrame, region_lookup: RegionLookup) -> DataFrame:
    """Parse the typed sale columns of every record, without dropping rows or other columns."""
    return region_lookup.canonicalize(
        with_location_columns(with_date_columns(with_numeric_columns(records_df)))
    )


def clean_sales(
    records_df: DataFrame, region_lookup: RegionLookup, *extra_cols: str | Column
) -> DataFrame:
    """Return the valid sales, with the 14 sales columns followed by any ``extra_cols``.

    Duplicate and undated sales are retained.
    """
    return (
        parse_records(records_df, region_lookup)
        .filter(is_sale())
        .select(*SALES.names, *extra_cols)
    )


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the raw records excluded from all marts, each with the first applicable ``reason``."""
    parsed_cols = {f"_{name}": column for name, column in parse_sale_columns().items()}
    amount_errors = [
        when(col(name).isNull(), f"{name}_missing")
        .when(col(f"_{name}").isNull(), f"{name}_unparsable")
        .when(col(f"_{name}") <= 0, f"{name}_not_positive")
        for name in ("price", "area")
    ]
    reason = coalesce(*amount_errors, when(col("_date_gregorian").isNull(), "undated"))
    return (
        with_columns_evaluated_once(records_df, parsed_cols)
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .select(REJECTED_RECORDS_SCHEMA.names)
    )
