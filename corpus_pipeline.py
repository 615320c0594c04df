"""Five-stage pipeline from raw documents to token ids, persisting the output of each stage."""

from __future__ import annotations

import argparse
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from deedlens.llm.decontamination import drop_contaminated
from deedlens.llm.line_dedup import drop_repeated_lines
from deedlens.llm.near_dedup import drop_near_duplicates
from deedlens.llm.quality import filter_by_quality
from deedlens.llm.queries import read, load_default_vocabulary
from deedlens.llm.resume import fingerprint_inputs, load_or_compute
from deedlens.llm.segmentation import encode
from deedlens.runtime import new_work_dir
from deedlens.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return filter_by_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines already seen in an earlier document and recompute ``n_chars``."""
    deduped_df = drop_repeated_lines(docs)
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and verify that they decode to the same text."""
    return encode(docs, load_default_vocabulary())


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    With a shared ``work_dir``, an interrupted run resumes after its last completed stage, unless
    the document or benchmark files have changed. Use a new ``work_dir`` after modifying a stage.

    Null and empty texts fail the quality rules. A document whose lines are all removed is kept,
    with empty text and no tokens. Every stage but the last preserves all columns, including extra
    ones. See each operator for how it handles null ids, duplicate rows and empty input.
    """
    docs = read(spark, sf_dir)
    if work_dir is None:
        run_dir = new_work_dir(spark, "pipeline")
    else:
        run_dir = (
            f"{work_dir}/{fingerprint_inputs([docs, read(spark, sf_dir, 'benchmark')])}"
        )
    for name, stage in STAGES:
        docs = load_or_compute(
            spark, f"{run_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs


def main() -> None:
    """Run or resume the pipeline from the command line, logging each stage's output path."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("work_dir", help="shared folder for the results of the stages")
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("deedlens").setLevel(logging.INFO)
    run(build_session(), args.data_dir, args.work_dir)


if __name__ == "__main__":
    main()
