"""Test n-best segmentation against brute force and SentencePiece, plus lossless round trips."""

import os
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql.functions import array, array_compact

from deedlens.llm.queries import PIECE_MODEL
from deedlens.llm.segmentation import decode, encode, nth_best
from deedlens.llm.vocabulary import load_vocabulary
from tests.llm.corpus import (
    collect_row_counts,
    make_documents_df,
    prose,
    make_rows_with_edge_cases,
)
from tests.llm.segmentations import enumerate_segmentations

N_BEST = 6


def best_paths(spark, texts, vocabulary):
    encoded_df = encode(make_documents_df(spark, enumerate(texts)), vocabulary, N_BEST)
    paths = array_compact(array(*map(nth_best, range(N_BEST))))
    return [
        row[1:]
        for row in sorted(encoded_df.select("doc_id", "nbest.score", paths).collect())
    ]


def test_n_best_matches_brute_force(spark, vocabulary):
    texts = [
        "tokenize",
        "the  cat",
        "a b c d e f g h",
        "né\n\U0001f9ff",
        "to to to to",
        "x",
        "",
    ]
    for text, (scores, paths) in zip(texts, best_paths(spark, texts, vocabulary)):
        scores_by_path = enumerate_segmentations(vocabulary, text)
        assert scores == pytest.approx(
            sorted(scores_by_path.values(), reverse=True)[:N_BEST]
        )
        assert scores == pytest.approx([scores_by_path[tuple(path)] for path in paths])
        assert len(set(map(tuple, paths))) == len(paths)


def test_unigram_scores_match_sentencepiece(spark, unigram_file):
    vocabulary = load_vocabulary(unigram_file)
    model = sentencepiece.SentencePieceProcessor(model_file=unigram_file)
    texts = [
        "".join(random.Random(seed).choices("aabbcé ", k=60)) for seed in range(30)
    ]
    for text, (scores, _) in zip(texts, best_paths(spark, texts, vocabulary)):
        paths = model.nbest_encode(text, nbest_size=N_BEST)
        expected_scores = [sum(map(model.get_score, ids)) for ids in paths]
        assert scores == pytest.approx(expected_scores, abs=1e-3)


def test_encode_decode_round_trip_is_lossless(spark, vocabulary):
    texts = ["  two  spaces ", "<s> </s> <unk> <0x41>", "ﬁ 梦\r\n", prose(1, 100_000)]
    texts += ["ab" * 30_000, "梦\n7" * 100_000]
    rows = make_rows_with_edge_cases(texts)
    encoded_df = encode(make_documents_df(spark, rows), vocabulary).cache()
    assert collect_row_counts(decode(encoded_df, vocabulary)) == Counter(rows)
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    sentencepiece_rows = [
        (r.doc_id, model.decode(r.piece_ids))
        for r in encoded_df.filter("round_trip").collect()
    ]
    assert Counter(sentencepiece_rows) == Counter(
        row for row in rows if row[1] is not None
    )
    encoded_df.unpersist()


def test_unknown_character_fails_round_trip_without_byte_fallback(spark, unigram_file):
    docs_df = make_documents_df(spark, [(1, "ab"), (2, "az")])
    encoded_df = encode(docs_df, load_vocabulary(unigram_file), n_best=1)
    assert collect_row_counts(encoded_df, "doc_id", "round_trip") == {
        (1, True): 1,
        (2, False): 1,
    }


def test_decode_handles_invalid_piece_ids(spark, vocabulary):
    letter_id, lead_byte_id = (
        int(vocabulary.byte_pieces[byte]) for byte in (0x41, 0xC3)
    )
    rows = [(1, [1, letter_id, None, -5, 10**6, 2]), (2, [lead_byte_id])]
    decoded_df = decode(
        spark.createDataFrame(rows, "doc_id int, piece_ids array<int>"), vocabulary
    )
    assert collect_row_counts(decoded_df) == {
        (1, "A"): 1,
        (2, "\N{REPLACEMENT CHARACTER}"): 1,
    }


def test_empty_table(spark, vocabulary):
    assert (
        decode(encode(make_documents_df(spark, []), vocabulary), vocabulary).collect()
        == []
    )
