"""Date parsing and quarter arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    concat,
    date_from_unix_date,
    date_sub,
    dayofweek,
    floor,
    lit,
    pmod,
    regexp_replace,
    regexp_substr,
    replace,
    when,
)

from deedlens.functions.text import extract_full_match

QUARTERS = (1, 2, 3, 4)

# The first day of the Islamic calendar, in days since 1970-01-01.
_HIJRI_EPOCH = -492148

# Matches the years 1678 to 2261. Anything outside that range is a Hijri year or a typo.
_YEAR = "(?:167[89]|16[89][0-9]|1[7-9][0-9]{2}|2[01][0-9]{2}|22[0-5][0-9]|226[01])"
_DAY_OR_MONTH = "[0-9]{1,2}"
_HOUR = "(?:[01]?[0-9]|2[0-3])"
_MINUTE_OR_SECOND = "[0-5]?[0-9]"
_YEAR_FIRST = (
    f"{_YEAR}(?:/{_DAY_OR_MONTH}/{_DAY_OR_MONTH}(?: {_HOUR}:{_MINUTE_OR_SECOND})?"
    f"|-{_DAY_OR_MONTH}-{_DAY_OR_MONTH}(?: {_HOUR}:{_MINUTE_OR_SECOND}:{_MINUTE_OR_SECOND})?)"
)
_YEAR_LAST = f"({_DAY_OR_MONTH})/({_DAY_OR_MONTH})/({_YEAR})"
_QUARTER_IN_NAME = "[0-9]{4}-Q[1-4]"


def parse_date(text: Column) -> Column:
    """Parse a string using the first format that yields a valid date, or return null.

    The formats are ``Y/M/D``, ``M/D/Y``, ``Y-M-D``, ``Y-M-D h:m:s``, ``Y/M/D h:m`` and
    ``D/M/Y``, so ``1/5/2023`` is January 5 and ``13/5/2023`` is May 13. Times are dropped.
    """
    year_first = extract_full_match(text, _YEAR_FIRST)
    year_last = extract_full_match(text, _YEAR_LAST)
    iso_candidates = [
        replace(year_first, lit("/"), lit("-")),
        regexp_replace(year_last, _YEAR_LAST, "$3-$1-$2"),
        regexp_replace(year_last, _YEAR_LAST, "$3-$2-$1"),
    ]
    return coalesce(*(candidate.try_cast("date") for candidate in iso_candidates))


def hijri_to_gregorian(year: Column, month: Column, day: Column) -> Column:
    """Convert a tabular Hijri date to Gregorian, or return null if month or day is out of range.

    Calendars based on moon sighting can differ from the tabular calendar by a day or two.
    """
    days = (
        (year - 1) * 354
        + floor((11 * year + 3) / 30)
        + ceil(29.5 * (month - 1))
        + day
        - 1
    )
    date = date_from_unix_date((days + _HIJRI_EPOCH).cast("int"))
    return when(month.between(1, 12) & day.between(1, 30), date)


def year_quarter(date: Column) -> Column:
    """Encode a date's quarter as ``year * 100 + quarter``, e.g. 202004 for Q4 2020."""
    return F.year(date) * 100 + F.quarter(date)


def calendar_keys(date: Column) -> dict[str, Column]:
    """Derive the ``year``, ``quarter`` and ``year_quarter`` columns from a date."""
    return {
        "year": F.year(date),
        "quarter": F.quarter(date),
        "year_quarter": year_quarter(date),
    }


def quarter_index(period: Column) -> Column:
    """Convert ``year * 100 + quarter`` to a sequential index that increases by one per quarter."""
    return (floor(period / 100) * 4 + pmod(period, 100) - 1).cast("int")


def quarter_from_index(index: Column) -> Column:
    """Convert a :func:`quarter_index` value back to ``year * 100 + quarter``."""
    return (floor(index / 4) * 100 + pmod(index, 4) + 1).cast("int")


def month_index(date: Column) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(date) * 12 + F.month(date) - 1


def week_start(date: Column) -> Column:
    """Return the Sunday on or before the date."""
    return date_sub(date, dayofweek(date) - 1)


def claimed_quarter(file_name: Column) -> Column:
    """Extract the first ``YYYY-Qn`` in a file name as ``year * 100 + quarter``, or return null."""
    label = regexp_substr(file_name, lit(_QUARTER_IN_NAME))
    return replace(label, lit("-Q"), lit("0")).cast("int")


def period_label(year: Column, quarter: Column) -> Column:
    """Format a year and quarter as a label such as ``2020-Q1``."""
    return concat(year.cast("string"), lit("-Q"), quarter.cast("string"))
