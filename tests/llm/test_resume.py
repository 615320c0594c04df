"""Test that an interrupted pipeline resumes without reusing partial or stale checkpoints."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, lit

import corpus_pipeline
from deedlens.llm.resume import fingerprint_inputs, load_or_compute
from deedlens.sources.tables import get_table_path
from tests.llm.corpus import collect_row_counts, make_documents_df


def test_completed_stages_are_skipped_until_input_changes(spark, tmp_path, monkeypatch):
    data_dir = str(tmp_path)
    work_dir = str(tmp_path / "work [1]")
    started_stages = []

    def append_document(table, doc_id):
        make_documents_df(spark, [(doc_id, "text")]).write.parquet(
            get_table_path(data_dir, table), "append"
        )

    def first_stage(spark, docs_df, data_dir):
        started_stages.append("first")
        return docs_df

    def second_stage(spark, docs_df, data_dir):
        started_stages.append("second")
        return docs_df.filter(assert_true(lit(len(started_stages) > 2)).isNull())

    def run_pipeline():
        return collect_row_counts(
            corpus_pipeline.run(spark, data_dir, work_dir), "doc_id"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    append_document("documents", 1)
    append_document("benchmark", 1)
    with pytest.raises((PySparkException, Py4JJavaError)):
        run_pipeline()
    assert run_pipeline() == run_pipeline() == {(1,): 1}
    assert started_stages == ["first", "second", "second"]

    for table in ("documents", "benchmark"):
        append_document(table, 2)
        assert run_pipeline() == {(1,): 1, (2,): 1}
    assert started_stages[3:] == ["first", "second"] * 2


def test_partial_checkpoint_is_ignored_and_not_deleted(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "stopped"))
    assert load_or_compute(spark, str(tmp_path), lambda: spark.range(3)).count() == 3
    assert (tmp_path / "stopped").exists()


def test_fingerprint_handles_empty_tables_and_metadata_column_collision(
    spark, tmp_path
):
    def append_and_fingerprint(num_rows):
        spark.range(num_rows).toDF("_metadata").write.parquet(str(tmp_path), "append")
        return fingerprint_inputs([spark.read.parquet(str(tmp_path))])

    assert append_and_fingerprint(0) == "input-empty"
    assert (
        append_and_fingerprint(2)
        == append_and_fingerprint(0)
        != append_and_fingerprint(2)
    )
