"""Schema definitions for the input tables and the marts."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


SALES = build_schema(
    region_ar=TEXT,
    region_en=TEXT,
    city=TEXT,
    district=TEXT,
    date_gregorian=DATE,
    year=INT,
    quarter=INT,
    year_quarter=INT,
    property_classification=TEXT,
    property_type=TEXT,
    property_count=LONG,
    area=DOUBLE,
    price=DOUBLE,
    source_file=TEXT,
)

STANDARD_EXTRACTS = build_schema(
    row_id=LONG,
    source_file=TEXT,
    region_ar=TEXT,
    city_raw=TEXT,
    city_district=TEXT,
    transaction_ref=TEXT,
    date_gregorian=TEXT,
    date_hijri=TEXT,
    property_classification=TEXT,
    property_count=TEXT,
    price=TEXT,
    area=TEXT,
    property_type=TEXT,
)

ALTERNATE_EXTRACTS = build_schema(
    row_id=LONG,
    source_file=TEXT,
    transaction_ref=TEXT,
    region_ar=TEXT,
    city_raw=TEXT,
    district=TEXT,
    plat=TEXT,
    parcel=TEXT,
    date_gregorian=TEXT,
    property_classification=TEXT,
    property_type=TEXT,
    property_count=TEXT,
    price=TEXT,
    area=TEXT,
    price_per_m2_original=TEXT,
)

EXTRACT_LINES = build_schema(file_name=TEXT, line_no=LONG, line_text=TEXT)

ALIAS_FILE = build_schema(canonical_ar=TEXT, canonical_en=TEXT, variant=TEXT)

REGION_ALIASES = build_schema(build_schema(alias_id=LONG), ALIAS_FILE)

CITY_NAMES = build_schema(city=TEXT, city_en=TEXT)

REPORT_SELECTIONS = build_schema(
    selection_id=LONG,
    lang=TEXT,
    region_list=ArrayType(TEXT),
    year_list=ArrayType(INT),
    top_n=INT,
)

SEASONAL_PATTERNS = build_schema(
    year=INT,
    quarter=INT,
    region_en=TEXT,
    region_ar=TEXT,
    transaction_count=LONG,
    total_value=DOUBLE,
    median_price=DOUBLE,
    median_price_per_m2=DOUBLE,
    avg_deal_value=DOUBLE,
)

YEARLY_CITY_STATS = build_schema(
    city=TEXT,
    region_en=TEXT,
    region_ar=TEXT,
    year=INT,
    annual_transactions=LONG,
    annual_value=DOUBLE,
    median_price=DOUBLE,
    median_price_per_m2=DOUBLE,
)

EMERGING_CITIES = build_schema(
    city=TEXT,
    region_en=TEXT,
    region_ar=TEXT,
    base_year=INT,
    latest_year=INT,
    year_span=INT,
    base_transactions=LONG,
    latest_transactions=LONG,
    base_value=DOUBLE,
    latest_value=DOUBLE,
    latest_median_price=DOUBLE,
    latest_median_price_per_m2=DOUBLE,
    transaction_cagr=DOUBLE,
    value_cagr=DOUBLE,
    growth_rank=LONG,
)

DEAL_SIZE_TRENDS = build_schema(
    year_quarter=INT,
    year=INT,
    quarter=INT,
    region_en=TEXT,
    region_ar=TEXT,
    classification_ar=TEXT,
    classification_en=TEXT,
    transaction_count=LONG,
    median_price=DOUBLE,
    median_area=DOUBLE,
    median_price_per_m2=DOUBLE,
    avg_price=DOUBLE,
    avg_area=DOUBLE,
    total_value=DOUBLE,
)
