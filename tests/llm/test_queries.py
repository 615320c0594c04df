"""End-to-end tests for the corpus queries and pipeline."""

import html
import re
from hashlib import sha256
from zlib import crc32

import duckdb
import pytest

import corpus_pipeline
from deedlens.llm import queries
from deedlens.llm.segmentation import decode
from deedlens.sources.tables import get_table_path
from deedlens.statements import SqlStatementRegistry
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    make_documents_df,
    prose,
    replace_words,
)


@pytest.mark.parametrize("query", [queries.deduplicated_lines, queries.near_duplicates])
def test_query_matches_reference_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(get_table_path(data_dir, "documents")).create_view(
            "documents"
        )
        expected = connection.sql(
            SqlStatementRegistry().get(query.__name__)
        ).to_arrow_table()
    assert_same_rows(query(spark, data_dir), expected)


def test_page_texts_match_article_content(spark, data_dir):
    texts = dict(
        queries.page_texts(spark, data_dir).select("page_id", "text").collect()
    )
    for page in queries.read(spark, data_dir, "pages").collect():
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        blocks = [" ".join(html.unescape(part).split()) for part in parts]
        assert texts[page.page_id] == "\n".join(filter(None, blocks))


def test_quality_verdicts_match_labels(spark, data_dir):
    verdicts_df = queries.quality_verdicts(spark, data_dir).filter("NOT base_failed")
    labels_df = queries.read(spark, data_dir, "labels")
    counts = collect_row_counts(
        verdicts_df.join(labels_df, "doc_id"), "quality", "kept"
    )
    assert counts[1, False] <= 0.01 * counts[1, True]
    assert counts[0, True] <= 0.05 * counts[0, False]


def test_pii_span_digests_and_holdout_split(spark, tmp_path):
    # The address and the key are synthetic test data.
    text = "10.0.0.1 \U0001f600 a@b.co password=00aa11bb22cc33dd"
    rows = [(doc_id, None if doc_id else text) for doc_id in range(-2, 12)]
    make_documents_df(spark, rows).write.parquet(
        get_table_path(str(tmp_path), "documents")
    )

    spans_by_doc = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, str(tmp_path)).collect()
    }
    verified_spans = "email:11:17,ip:0:8"
    digest = sha256(verified_spans.encode()).hexdigest()
    assert spans_by_doc[0] == (0, 1, 1, 0, 0, digest, f"{verified_spans},secret:27:43")
    assert spans_by_doc[1] == (1, 0, 0, 0, 0, sha256().hexdigest(), "")

    held_out = {doc_id: crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows}
    train_tokens = sum(
        1 if doc_id else 5 for doc_id in held_out if not held_out[doc_id]
    )
    scores_df = queries.text_likelihoods(spark, str(tmp_path))
    expected = {(*assignment, train_tokens): 1 for assignment in held_out.items()}
    assert (
        collect_row_counts(scores_df, "doc_id", "held_out", "train_tokens") == expected
    )


def run_pipeline(spark, data_path, rows, benchmark_text):
    make_documents_df(spark, rows).write.parquet(
        get_table_path(str(data_path), "documents")
    )
    benchmark_df = spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    )
    benchmark_df.write.parquet(get_table_path(str(data_path), "benchmark"))
    return corpus_pipeline.run(spark, str(data_path))


def test_pipeline_applies_every_stage(spark, tmp_path, vocabulary):
    clean_texts = {doc_id: prose(doc_id, 120) for doc_id in range(20)}
    benchmark_text = prose(50, 20)
    rows = [
        *clean_texts.items(),
        (0, clean_texts[0]),
        (20, prose(20).replace(" ", "### ")),
        (21, f"{clean_texts[1]}\n{prose(21)}"),
        (22, replace_words(clean_texts[2], [60])),
        (23, f"{prose(23)} {replace_words(benchmark_text, [9])}"),
        (24, clean_texts[3]),
        (None, prose(25)),
        *enumerate(EDGE_CASE_TEXTS, 30),
    ]
    expected = clean_texts | {21: prose(21), 24: "", None: prose(25)}
    encoded_df = run_pipeline(spark, tmp_path, rows, benchmark_text)
    assert collect_row_counts(decode(encoded_df, vocabulary)) == dict.fromkeys(
        expected.items(), 1
    )


def test_pipeline_handles_empty_table(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], prose(1)).collect() == []
