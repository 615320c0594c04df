"""Infer each host's page template from equivalence classes of tokens.

Based on Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (SIGMOD 2003). A token
is a tag or a text block together with its role, and its occurrence vector holds its count on each
page of the host. Tokens generated by the same part of a template have equal vectors. Such a class
is valid if it is frequent, has the same order on all pages, and is properly nested in the markup.

A vector is represented by the XOR of one hash per page. XOR supports partial aggregation, like a
sum, so a host may have any number of pages. Only a host's frequent tokens are collected in a single
task, and their number is bounded by the token count of ``1 / min_share`` average pages.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from deedlens.llm.batches import slice_batches
from deedlens.llm.html_blocks import parse_page, hash_token
from deedlens.operators.joins import Lookup, lookup_join
from deedlens.runtime import store

_ID, _IDS = pa.int64(), pa.list_(pa.int64())
_TOKEN_TYPE = pa.struct(
    {
        "token": _ID,
        "parent": _ID,
        "is_text": pa.bool_(),
        "place": pa.int32(),
        "times": pa.int32(),
    }
)
_CLASS_TYPE = pa.struct(
    {
        "anchor": _ID,
        "nested_in": _ID,
        "repeats": pa.bool_(),
        "elements": _IDS,
        "texts": _IDS,
    }
)
_TOKENISED_SCHEMA = pa.schema({"host": pa.string(), "tokens": pa.list_(_TOKEN_TYPE)})
_TEMPLATE_SCHEMA = pa.schema({"host": pa.string(), "classes": pa.list_(_CLASS_TYPE)})


@dataclass(frozen=True)
class SupportThreshold:
    """Minimum number and share of a host's distinct pages on which a class must occur."""

    min_pages: int = 4
    min_share: float = 0.02


def extract_host(url: Column) -> Column:
    """Return the URL's lowercased host, or null if it has none."""
    host = regexp_extract(url, r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return nullif(lower(host), lit(""))


def infer_templates(
    pages_df: DataFrame, support: SupportThreshold = SupportThreshold()
) -> DataFrame:
    """Return one row per ``host`` with enough pages, listing its template's valid ``classes``.

    A class holds the tokens of its ``elements`` and static ``texts``, and is identified by its
    outermost element, the ``anchor``. ``nested_in`` is the enclosing class, and ``repeats`` is true
    if the class occurs more than once on a page. Pages are deduplicated by their tokens, so copies
    of an article do not count as evidence of a template.
    """
    tokenised_df = store(
        _tokenise_pages(pages_df).dropDuplicates(["host", "page"]), "page_tokens"
    )
    occurrences_df = tokenised_df.select("host", "page", inline("tokens"))
    token_stats_df = occurrences_df.groupBy("host", "token", "parent", "is_text").agg(
        bit_xor(xxhash64("page", "times")).alias("vector"),
        F.count("*").alias("pages"),
        F.sum("times").alias("total"),
    )
    min_support_df = tokenised_df.groupBy("host").agg(
        (F.count("*") * support.min_share).alias("needed")
    )
    candidates_df = lookup_join(
        token_stats_df.where(col("pages") >= support.min_pages),
        min_support_df,
        ["host"],
    )
    frequent_lookup = Lookup(
        candidates_df.where(col("pages") >= col("needed")), ["host", "token"]
    )

    sibling_keys = ["host", "vector", "parent"]
    token_sequence = sort_array(collect_list(struct("place", "token")))["token"]
    ordering_df = (
        frequent_lookup.join(
            occurrences_df.select("host", "page", "token", "place"), "inner"
        )
        .groupBy(*sibling_keys, "page")
        .agg(xxhash64(token_sequence).alias("order"))
        .groupBy(*sibling_keys)
        .agg((F.min("order") == F.max("order")).alias("is_ordered"))
    )
    grouped_by_host = frequent_lookup.table.join(ordering_df, sibling_keys).groupBy(
        "host"
    )
    return grouped_by_host.applyInArrow(
        _build_template, from_arrow_schema(_TEMPLATE_SCHEMA)
    )


def _tokenise_pages(pages_df: DataFrame) -> DataFrame:
    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            tokens = [_extract_tokens(html) for html in batch["html"].to_pylist()]
            yield pa.record_batch(
                {"host": batch["host"], "tokens": tokens}, _TOKENISED_SCHEMA
            )

    with_host_df = pages_df.select(
        extract_host(col("url")).alias("host"), "html"
    ).dropna()
    tokenised_df = with_host_df.mapInArrow(
        tokenise_batches, from_arrow_schema(_TOKENISED_SCHEMA)
    )
    return tokenised_df.withColumn("page", xxhash64("tokens"))


def _extract_tokens(html: str) -> list[tuple]:
    """Return a page's distinct tokens with their counts, in order of first occurrence."""
    elements, blocks = parse_page(html)
    occurrences = [
        (i + 0.5, (e.role, elements[e.parent].role, False))
        for i, e in enumerate(elements)
    ]
    for block in blocks:
        role = elements[block.element].role
        occurrences.append((block.place, (hash_token(block.text, role), role, True)))
    token_counts = Counter(
        token for _, token in sorted(occurrences, key=lambda entry: entry[0])
    )
    return [
        (*token, position, count)
        for position, (token, count) in enumerate(token_counts.items())
    ]


def _build_template(frequent: pa.Table) -> pa.Table:
    """Build one host's template by traversing its frequent tokens top-down.

    Each token is assigned to the class of the outermost enclosing element with the same vector.
    Tokens that share a vector but have no such element, like the paragraphs of a reposted article,
    do not form a class.
    """
    rows_by_token = {row["token"]: row for row in frequent.to_pylist()}
    children = defaultdict(list)
    for token, row in rows_by_token.items():
        if token != row["parent"]:
            children[row["parent"]].append(token)

    class_members = defaultdict(list)
    ancestor_anchors = {}
    stack = [(0, {})]
    while stack:
        token, anchor_by_vector = stack.pop()
        row = rows_by_token[token]
        if row["vector"] not in anchor_by_vector:
            ancestor_anchors[token] = list(anchor_by_vector.values())
            anchor_by_vector = anchor_by_vector | {row["vector"]: token}
        if row["is_ordered"]:
            class_members[anchor_by_vector[row["vector"]]].append(row)
        stack += [(child, anchor_by_vector) for child in children[token]]

    valid_classes = {
        anchor: rows for anchor, rows in class_members.items() if len(rows) > 1
    }
    classes = [
        {
            "anchor": anchor,
            "nested_in": next(
                (
                    outer
                    for outer in reversed(ancestor_anchors[anchor])
                    if outer in valid_classes
                ),
                None,
            ),
            "repeats": rows_by_token[anchor]["total"] > rows_by_token[anchor]["pages"],
            "elements": [row["token"] for row in rows if not row["is_text"]],
            "texts": [row["token"] for row in rows if row["is_text"]],
        }
        for anchor, rows in valid_classes.items()
    ]
    return pa.table(
        {"host": frequent["host"][:1], "classes": [classes]}, _TEMPLATE_SCHEMA
    )
