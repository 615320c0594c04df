"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = """row row_hash found_id words lines key line kept count node digest seed position match
    parts start end spans score trains n_words dropped host classes tokens segment
    carried""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "\n",
    "one",
    "É\u00a0é \U0001f600 \x00 ▁ İ\u2028x",
]


def prose(seed: int, words: int = 80) -> str:
    """Generate deterministic random words that are unlikely to recur with another seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(4, 7)))
        for _ in range(words)
    )


def replace_words(text: str, positions: Iterable[int], prefix: str = "other") -> str:
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def table(spark: SparkSession, schema: pa.Schema, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from null-padded rows, adding columns that expose name collisions."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    extra_columns = [
        lit("extra").alias(name) for name in [*INTERNAL_COLUMN_NAMES, "a.b"]
    ]
    return spark.createDataFrame(arrow_table).select("*", *extra_columns)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, DOCUMENT_SCHEMA, rows)


def make_rows_with_edge_cases(texts: Iterable[str | None]) -> list[tuple]:
    """Build (id, text) rows plus edge-case texts, a duplicate row, a duplicate id and two null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (1, prose(901)), (None, rows[0][1]), (None, prose(902))]


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )
