"""Queries that apply the corpus operators to the full tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from deedlens.llm.decontamination import flag_contamination
from deedlens.llm.html_extraction import extract_main_text
from deedlens.llm.language_id import identify_languages, train_filters
from deedlens.llm.likelihood import score_texts
from deedlens.llm.line_dedup import dedup_lines
from deedlens.llm.minhash import SimilarityConfig
from deedlens.llm.near_dedup import near_duplicate_groups
from deedlens.llm.personal_data import find_personal_data
from deedlens.llm.quality import evaluate_quality
from deedlens.llm.segmentation import encode
from deedlens.llm.vocabulary import Vocabulary, load_vocabulary
from deedlens.sources.tables import get_table_path

PIECE_MODEL = "piece_bpe_32k.model"
NEAR_DUPLICATE_CONFIG = SimilarityConfig(percent=85)


def read(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``benchmark``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def load_default_vocabulary(model_dir: str | None = None) -> Vocabulary:
    """Load the SentencePiece model from ``model_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return load_vocabulary(
        os.path.join(model_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes its language and source thresholds."""
    return evaluate_quality(read(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, with counts of matched items and words."""
    return flag_contamination(read(spark, data_dir), read(spark, data_dir, "benchmark"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using filters trained on three quarters of the documents."""
    docs = read(spark, data_dir)
    held_out = _is_held_out(folds=4)
    predictions_df = identify_languages(docs, train_filters(docs.filter(~held_out)))
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spans as ``kind:start:end``, with counts and a hash of the proven ones."""
    proven_spans = F.filter("spans", lambda span: span["proven"])

    def count_proven(kind: str) -> Column:
        return size(F.filter(proven_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return concat_ws(",", formatted)

    return find_personal_data(read(spark, data_dir)).select(
        "doc_id",
        *(
            count_proven(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(format_spans(proven_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on six sevenths of the corpus."""
    held_out = _is_held_out(folds=7)
    scores_df = score_texts(read(spark, data_dir), load_default_vocabulary(), ~held_out)
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), *scores_df.columns[1:]
    )


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's N-best SentencePiece segmentations and whether its text round-trips."""
    return encode(read(spark, data_dir), load_default_vocabulary())


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, with a hash of its deduplicated text."""
    text_hash = sha2("text", 256).alias("kept_sha256")
    return dedup_lines(read(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", text_hash
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (85% shingle similarity) and whether it is kept."""
    return near_duplicate_groups(read(spark, data_dir), NEAR_DUPLICATE_CONFIG)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read(spark, data_dir, "pages"))


def _is_held_out(folds: int) -> Column:
    """Check whether a document is in the one fold out of ``folds`` that is held out from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % folds == 2, lit(False))
