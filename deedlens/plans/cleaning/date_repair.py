"""Infer dates for records that cleaning leaves undated, using the other records as reference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat_ws,
    date_add,
    datediff,
    get,
    greatest,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    translate,
    try_divide,
    when,
)

from deedlens.functions.dates import hijri_to_gregorian, parse_date
from deedlens.functions.text import strip_to_null
from deedlens.operators.columns import with_columns_evaluated_once
from deedlens.operators.joins import lookup_join

YEAR_FIRST = "Y/M/D"
MONTH_FIRST = "M/D/Y"
DAY_FIRST = "D/M/Y"
DATE_ORDERS = (YEAR_FIRST, MONTH_FIRST, DAY_FIRST)
FIRST_LUNAR_YEAR, LAST_LUNAR_YEAR = 1300, 1600
MAX_LUNAR_SHIFT_DAYS = 2
# Two-digit years are interpreted as 20xx.
CENTURY = 2000

_ARABIC_DIGITS = "٠١٢٣٤٥٦٧٨٩"
_ASCII_DIGITS = "0123456789"
# Matches three numbers with a consistent separator, plus an optional era marker and time of day.
_DATE_PATTERN = (
    r"(?U)^[\s\p{Cf}]*([0-9]{1,4} ?([-/.\\ ]) ?[0-9]{1,2} ?\2 ?(?:[0-9]{4}|[0-9]{1,2}))"
    r"(?: ?(?:هـ|ه|م))?(?:[ T][0-9]{1,2}:[0-9]{2}[0-9:.+Z-]*(?: ?[AaPp][Mm])?)?[\s\p{Cf}]*$"
)


def recover_from_lunar_dates(records_df: DataFrame) -> DataFrame:
    """Give each undated record the most frequent date of records with the same lunar date string."""
    lunar_date = strip_to_null(col("date_hijri")).alias("lunar_date")
    date_pairs_df = (
        _count_date_string_pairs(records_df)
        .select(lunar_date, "date", "count")
        .dropna()
    )
    date_counts_df = date_pairs_df.groupBy("lunar_date", "date").agg(
        F.sum("count").alias("count")
    )
    date_lookup_df = date_counts_df.groupBy("lunar_date").agg(
        F.min(struct(-col("count"), "date"))["date"].alias("recovered_date"),
        F.sum("count").alias("witness_rows"),
        F.max("count").alias("agreeing_rows"),
    )
    undated_df = _filter_undated(records_df).select("row_id", lunar_date)
    return lookup_join(undated_df, date_lookup_df, ["lunar_date"]).fillna(0)


def infer_file_date_orders(records_df: DataFrame) -> DataFrame:
    """Infer each file's date order from its dated records with an unambiguous field order.

    ``file_convention`` is the most frequent order and ``convention_share`` its share of them.
    ``day_before_month`` disambiguates year-last strings, and is null if the data is inconclusive.
    ``lunar_shift`` is how many days the file's lunar dates usually lag the tabular calendar.
    """
    first, second, _ = _unpack_date_parts("fields")
    date_order = (
        when(first > 31, YEAR_FIRST)
        .when(second > 12, MONTH_FIRST)
        .when(first > 12, DAY_FIRST)
    )
    date_pairs_df = _with_date_parts(
        _count_date_string_pairs(records_df, "source_file")
    ).withColumns(
        {
            "order": date_order,
            "shift": datediff("date", _parse_lunar_date(*_unpack_date_parts("lunar"))),
        }
    )

    def sum_counts_if(condition: Column, weight: Column | int = 1) -> Column:
        return F.sum(when(condition, col("count") * weight).otherwise(0))

    order_counts = {name: sum_counts_if(col("order") == name) for name in DATE_ORDERS}
    max_count = nullif(greatest(*order_counts.values()), lit(0))
    is_within_tolerance = F.abs("shift") <= MAX_LUNAR_SHIFT_DAYS
    mean_shift = try_divide(
        sum_counts_if(is_within_tolerance, col("shift")),
        sum_counts_if(is_within_tolerance),
    )
    return date_pairs_df.groupBy("source_file").agg(
        coalesce(
            *(when(order_counts[name] == max_count, name) for name in order_counts)
        ).alias("file_convention"),
        try_divide(max_count, sum(order_counts.values())).alias("convention_share"),
        (nullif(order_counts[DAY_FIRST] - order_counts[MONTH_FIRST], lit(0)) > 0).alias(
            "day_before_month"
        ),
        F.round(mean_shift).cast("int").alias("lunar_shift"),
    )


def infer_dates_from_file_order(records_df: DataFrame) -> DataFrame:
    """Return one row per record whose date matches no supported format, with an ``inferred_date``.

    ``method`` records how it was inferred. ``field_order``: the string has nonstandard separators
    or digits or a short year, and was parsed in the order that its lunar date confirms, falling
    back to its file's order. ``lunar_text``: the string is a lunar date. ``lunar_column``: the
    string is unparsable, but the record has a lunar date. ``unresolved``: none of these apply, so
    the date is null.
    """
    undated_df = _with_date_parts(_filter_undated(records_df))
    shift = coalesce("lunar_shift", lit(0))
    parsed_df = lookup_join(
        undated_df, infer_file_date_orders(records_df), ["source_file"]
    ).withColumns(
        {
            "reading": _apply_file_date_order(*_unpack_date_parts("fields")),
            "lunar_column": date_add(
                _parse_lunar_date(*_unpack_date_parts("lunar")), shift
            ),
        }
    )
    confirmed_dates = F.filter(
        transform(
            _date_order_candidates(*_unpack_date_parts("fields")), _parse_gregorian_date
        ),
        lambda date: F.abs(datediff(date, "lunar_column")) <= MAX_LUNAR_SHIFT_DAYS,
    )
    dates_by_method = {
        "field_order": coalesce(
            get(confirmed_dates, 0), _parse_gregorian_date(col("reading"))
        ),
        "lunar_text": date_add(
            _parse_lunar_date(*_unpack_date_parts("reading")), shift
        ),
        "lunar_column": col("lunar_column"),
    }
    methods = [when(col(method).isNotNull(), method) for method in dates_by_method]
    return parsed_df.withColumns(dates_by_method).select(
        "layout",
        "row_id",
        "source_file",
        col("date_gregorian").alias("raw_date"),
        "file_convention",
        "convention_share",
        coalesce(*dates_by_method).alias("inferred_date"),
        coalesce(*methods, lit("unresolved")).alias("method"),
    )


def _filter_undated(records_df: DataFrame) -> DataFrame:
    return records_df.filter(parse_date(col("date_gregorian")).isNull())


def _count_date_string_pairs(records_df: DataFrame, *keys: str) -> DataFrame:
    """Count dated records per pair of date strings, aggregating first to parse each pair once."""
    pair_counts_df = records_df.groupBy(*keys, "date_gregorian", "date_hijri").count()
    parsed_df = with_columns_evaluated_once(
        pair_counts_df, {"date": parse_date(col("date_gregorian"))}
    )
    return parsed_df.filter(col("date").isNotNull())


def _with_date_parts(df: DataFrame) -> DataFrame:
    date_parts = {
        "fields": _extract_date_parts("date_gregorian"),
        "lunar": _extract_date_parts("date_hijri"),
    }
    return with_columns_evaluated_once(df, date_parts)


def _extract_date_parts(col_name: str) -> Column:
    """Extract the three numbers of a date-like string; eight digits are read as ``yyyyMMdd``."""
    normalized = translate(col_name, _ARABIC_DIGITS, _ASCII_DIGITS)
    delimited = regexp_replace(normalized, r"^\s*(\d{4})(\d\d)(\d\d)(?!\d)", "$1/$2/$3")
    date_str = regexp_extract(delimited, _DATE_PATTERN, 1)
    return regexp_extract_all(date_str, lit(r"\d+"), 0).cast("array<int>")


def _unpack_date_parts(col_name: str) -> list[Column]:
    return [get(col_name, index) for index in range(3)]


def _date_order_candidates(first: Column, second: Column, third: Column) -> Column:
    """Return one ``[year, month, day]`` candidate for each of the ``DATE_ORDERS``."""
    leading_year, trailing_year = (
        when(n > 99, n).otherwise(CENTURY + n) for n in (first, third)
    )
    candidates = [
        (leading_year, second, third),
        (trailing_year, first, second),
        (trailing_year, second, first),
    ]
    return array(*(array(*candidate) for candidate in candidates))


def _apply_file_date_order(first: Column, second: Column, third: Column) -> Column:
    """Reorder three date parts as ``[year, month, day]``; null if their order is ambiguous."""
    is_day_first_by_file = col("day_before_month") & (second <= 12)
    is_day_first = (first > 12) | (first == second) | is_day_first_by_file
    date_order = (
        when(first > 99, YEAR_FIRST)
        .when(
            third > 99, when(is_day_first, DAY_FIRST).when(~is_day_first, MONTH_FIRST)
        )
        .otherwise(col("file_convention"))
    )
    index = array_position(lit(list(DATE_ORDERS)), date_order).cast("int") - 1
    return get(_date_order_candidates(first, second, third), index)


def _parse_gregorian_date(year_month_day: Column) -> Column:
    return parse_date(concat_ws("-", year_month_day.cast("array<string>")))


def _parse_lunar_date(year: Column, month: Column, day: Column) -> Column:
    return when(
        year.between(FIRST_LUNAR_YEAR, LAST_LUNAR_YEAR),
        hijri_to_gregorian(year, month, day),
    )
