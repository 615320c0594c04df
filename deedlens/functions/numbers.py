"""Number parsing, rounding and growth rates."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    least,
    lit,
    log,
    nanvl,
    nullif,
    replace,
    try_divide,
    when,
)

from deedlens.functions.text import extract_full_match

# Stricter than Spark's cast, which also accepts 'NaN', '12d' and hexadecimal.
DECIMAL_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, or return null."""
    value = extract_full_match(text, DECIMAL_NUMBER).cast("double")
    # An overflowing exponent parses as infinity, and infinity times zero is NaN.
    return nanvl(value + value * 0.0, lit(None))


def parse_amount(text: Column) -> Column:
    """Parse a price or area with optional comma thousands separators, or return null."""
    return parse_number(replace(text, lit(","), lit("")))


def parse_property_count(text: Column) -> Column:
    """Parse a count, truncating toward zero; default to 1 if missing, invalid or beyond 64 bits."""
    # At exactly 2^63, the cast would saturate instead of returning null.
    number = nullif(parse_number(text), lit(2.0**63))
    return when(text == "1", 1).otherwise(coalesce(number.try_cast("long"), lit(1)))


def round_half_away(value: Column, places: int = 0) -> Column:
    """Round half away from zero after floating-point scaling, so 1.005 to two places is 1.0."""
    scale = 10.0**places
    return F.round(value * scale) / scale


def compound_growth(base: Column, latest: Column, years: Column) -> Column:
    """Return the compound annual growth rate (CAGR), or null if ``base`` or ``years`` is zero."""
    return F.pow(try_divide(latest, base), try_divide(lit(1.0), years)) - 1


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to the range ``[low, high]``."""
    return least(greatest(value, lit(low)), lit(high))


def finite_log(value: Column) -> Column:
    """Return the natural log of a ratio, kept finite even if it overflowed or underflowed."""
    return when(
        value.isNotNull(), log(clamp(value, sys.float_info.min, sys.float_info.max))
    )
