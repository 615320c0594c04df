"""String trimming and splitting for registry fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    col,
    length,
    lit,
    nullif,
    regexp_extract,
    substr,
    substring_index,
    when,
)

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Delimiters between city and district.
SLASH, FULL_WIDTH_SLASH = "/", "／"


def strip_text(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def strip_to_null(text: Column) -> Column:
    """Trim an identifier, returning null if it is blank."""
    return empty_to_null(strip_text(text))


def all_non_empty(*columns: str) -> Column:
    """Return true where none of the given columns is null or empty."""
    condition = lit(True)
    for column in columns:
        condition &= col(column).isNotNull() & (col(column) != "")
    return condition


def extract_full_match(text: Column, pattern: str) -> Column:
    """Return the trimmed string if it fully matches ``pattern``, else null, in one regex pass."""
    padding = r"\p{IsWhite_Space}*+"
    return empty_to_null(regexp_extract(text, rf"^{padding}({pattern}){padding}\z", 1))


def split_city_district(text: Column) -> tuple[Column, Column]:
    """Split ``city / district`` at the first slash. Without a slash the district is null."""
    city = substring_index(substring_index(text, SLASH, 1), FULL_WIDTH_SLASH, 1)
    district = when(city != text, substr(text, length(city) + 2))
    return strip_text(city), strip_text(district)
