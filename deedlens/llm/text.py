"""Column expressions for working with the words and lines of a text."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sequence,
    split,
    translate,
    when,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
SPACE_CLASS = r" \t\n\x0B\f\r"


def null_to_empty(col_name: str) -> Column:
    """Return the column with nulls replaced by the empty string."""
    return coalesce(col(col_name), lit(""))


def split_words(text: Column, separators: str = SPACE_CLASS) -> Column:
    """Split into non-empty tokens on ``separators``, the body of a regex character class."""
    return array_remove(split(text, f"[{separators}]+"), "")


def split_lines(text: Column) -> Column:
    """Split on line feeds. An empty string yields one empty line."""
    return split(text, "\n")


def lower_ascii(text: Column) -> Column:
    """Lowercase only A to Z. Pure ASCII text uses Spark's much faster ``lower``."""
    is_ascii = octet_length(text) == F.length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def count_characters(text: Column, char_class: str) -> Column:
    """Count the code points that match ``char_class``, the body of a regex character class."""
    return F.length(regexp_replace(text, f"[^{char_class}]+", "")).cast("long")


def index_array(length: Column) -> Column:
    """Return the array ``[0, ..., length - 1]``, or an empty array if ``length`` is not positive."""
    return when(length > 0, sequence(lit(0), length - 1)).otherwise(array())
