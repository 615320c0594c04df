"""The registry's CSV layouts and the mapping from a file's header line to column names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    arrays_overlap,
    col,
    concat,
    lit,
    map_from_arrays,
    map_values,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    transform,
    when,
)

from deedlens.functions.text import strip_text

STANDARD, ALTERNATE = "standard", "alternate"

EXTRACT_PATTERN = "Deed-Sales-*.csv"
ALTERNATE_FILENAME_MARKER = "2023-Q1"
BYTE_ORDER_MARK = "\ufeff"

# Mappings from the registry's headers to column names, one per layout.
STANDARD_HEADERS = {
    "المنطقة": "region_ar",
    "المدينة": "city_raw",
    "المدينة / الحي": "city_district",
    "الرقم المرجعي للصفقة": "transaction_ref",
    "تاريخ الصفقة ميلادي": "date_gregorian",
    "تاريخ الصفقة هجري": "date_hijri",
    "تصنيف العقار": "property_classification",
    "نوع العقار": "property_type",
    "عدد العقارات": "property_count",
    "السعر": "price",
    "المساحة": "area",
}
ALTERNATE_HEADERS = {
    "المنطقة": "region_ar",
    "المدينة": "city_raw",
    "الحي": "district",
    "المخطط": "plat",
    "رقم القطعة": "parcel",
    "رقم مرجعي": "transaction_ref",
    "التاريخ": "date_gregorian",
    "تصنيف العقار": "property_classification",
    "نوع العقار": "property_type",
    "عدد العقارات": "property_count",
    "السعر بالريال السعودي": "price",
    "المساحة": "area",
    "سعر المتر المربع": "price_per_m2_original",
}

RECORD_COLUMNS = (
    "region_ar",
    "city_raw",
    "city_district",
    "district",
    "plat",
    "parcel",
    "transaction_ref",
    "date_gregorian",
    "date_hijri",
    "property_classification",
    "property_type",
    "property_count",
    "price",
    "area",
    "price_per_m2_original",
)
REQUIRED_COLUMNS = ("price", "area", "date_gregorian")

_CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'
_GLOB_TO_LIKE = str.maketrans({"*": "%", "?": "_", "%": r"\%", "_": r"\_"})


def is_extract_file(file_name: Column, pattern: str = EXTRACT_PATTERN) -> Column:
    """Return whether the name matches a case-sensitive pattern with ``*`` and ``?`` wildcards."""
    return file_name.like(pattern.translate(_GLOB_TO_LIKE))


def describe_headers(files: DataFrame) -> DataFrame:
    """Parse each file's ``header_line``, using ``file_name`` to determine its layout.

    Adds ``layout``, the cleaned ``headers``, the ``columns`` they map to (null for an unknown
    header), the layout's ``missing`` columns, and whether the file is ``loadable``.
    """
    is_alternate = col("file_name").contains(ALTERNATE_FILENAME_MARKER)
    header_map = when(is_alternate, _to_map_column(ALTERNATE_HEADERS)).otherwise(
        _to_map_column(STANDARD_HEADERS)
    )
    return (
        files.withColumn("layout", when(is_alternate, ALTERNATE).otherwise(STANDARD))
        .withColumn("headers", _parse_header_names(col("header_line")))
        .withColumn("columns", transform("headers", lambda header: header_map[header]))
        .withColumn(
            "missing", sort_array(array_except(map_values(header_map), "columns"))
        )
        .withColumn("loadable", ~arrays_overlap("missing", lit(list(REQUIRED_COLUMNS))))
    )


def _to_map_column(headers: Mapping[str, str]) -> Column:
    return map_from_arrays(lit(list(headers)), lit(list(headers.values())))


def _parse_header_names(line: Column) -> Column:
    def clean_field(field: Column) -> Column:
        unquoted = regexp_replace(field, r'(?s)^"(.*)"\z', "$1")
        return strip_text(replace(unquoted, lit('""'), lit('"')))

    prefixed_line = concat(lit(","), replace(line, lit(BYTE_ORDER_MARK), lit("")))
    return transform(
        regexp_extract_all(prefixed_line, lit(_CSV_FIELD_PATTERN), 1), clean_field
    )
