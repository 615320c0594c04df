"""Test near-duplicate detection against all-pairs comparison, plus LSH and tiling guarantees."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from deedlens.llm.group_links import link_within_groups
from deedlens.llm.minhash import SimilarityConfig, generate_lsh_keys
from deedlens.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from deedlens.settings import MAX_BROADCAST_BYTES_KEY, session_settings
from tests.llm.corpus import (
    collect_row_counts,
    make_documents_df,
    lower_ascii,
    prose,
    replace_words,
    make_rows_with_edge_cases,
    split_words,
)

SIMILARITY = SimilarityConfig(percent=85)


def compute_expected_groups(rows):
    tokenized_texts = [split_words(lower_ascii(text)) for _, text in rows]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for w in tokenized_texts
    ]
    groups = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 85 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            for index in merged:
                groups[index] = merged
    component_ids = [
        min({rows[index][0] for index in group} - {None}, default=None)
        for group in groups
    ]
    return Counter(
        (i, len(s), component_id, i == component_id)
        for (i, _), s, component_id in zip(rows, shingle_sets, component_ids)
    )


@pytest.mark.parametrize("block_members", [6, 1024])
def test_matches_all_pairs_comparison(spark, block_members):
    rng, variants = random.Random(0), [prose(0, 150)]
    for variant_id in range(60):
        positions = rng.sample(range(150), rng.randint(1, 3))
        variants.append(
            replace_words(rng.choice(variants), positions, f"copy{variant_id}")
        )
    threshold_texts = [prose(1, 104), prose(1, 89), prose(2, 104), prose(2, 88)]
    short_texts = [
        "A b  c",
        "a B\nc",
        "a b",
        "a b c d e",
        "É",
        "é",
        "x " * 9,
        "x " * 5,
        "x " * 4,
    ]
    long_text = prose(3, 60_000)
    rows = make_rows_with_edge_cases(
        [
            *variants,
            *threshold_texts,
            *short_texts,
            long_text,
            replace_words(long_text, [0]),
        ]
    )
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows), SIMILARITY, block_members
    )
    assert collect_row_counts(groups_df) == compute_expected_groups(rows)


def test_keeps_one_row_per_duplicate_group(spark):
    text = prose(1, 200)
    expected_rows = [(1, text), (4, prose(4)), (5, None), (6, None), (None, prose(7))]
    docs_df = make_documents_df(
        spark, [*expected_rows, (1, text), (2, replace_words(text, [9])), (None, text)]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_row_counts(deduped_df, "doc_id", "text") == Counter(expected_rows)


def test_signatures_share_lsh_key_exactly_up_to_max_distance(spark):
    def make_signature(seed, distance):
        """Build a worst-case signature, with differences spread evenly across the chunks."""
        rng = random.Random(seed)
        positions = [
            6 * chunk + i for chunk in range(20) for i in rng.sample(range(6), 2)
        ]
        changed_positions = rng.sample(positions, distance)
        return bytes(position in changed_positions for position in range(120))

    max_distance = SIMILARITY.max_distance
    rows = [
        (0, bytes(120)),
        *((i, make_signature(i, max_distance + (i > 50))) for i in range(1, 60)),
    ]
    keys_df = generate_lsh_keys(
        spark.createDataFrame(rows, "node long, signature binary"), SIMILARITY
    )
    collisions = keys_df.join(keys_df.filter("node = 0"), "key", "left_semi").collect()
    assert {row.node for row in collisions} == set(range(51))


def test_linking_large_near_duplicate_group_scales_linearly(spark):
    nodes_df = spark.range(3000).select(col("id").alias("node"))
    members_df = nodes_df.withColumns({"group": lit(0).cast("long"), "weight": lit(1)})
    payloads_loaded = spark.sparkContext.accumulator(0)

    def make_match_all(payloads):
        if len(payloads) > 200:
            raise MemoryError("A tile is far larger than a block.")
        payloads_loaded.add(len(payloads))
        return lambda member, others, roots: others

    edges_df = link_within_groups(
        members_df, nodes_df.withColumn("payload", lit(b"")), make_match_all, 100
    )
    assert collect_row_counts(edges_df) == Counter((node, 0) for node in range(1, 3000))
    assert payloads_loaded.value < 3100


def test_large_exact_duplicate_group_is_labelled_across_partitions(spark):
    docs_df = spark.range(600, numPartitions=6).select(
        col("id").alias("doc_id"), lit(prose(1)).alias("text")
    )
    no_broadcast_settings = {
        MAX_BROADCAST_BYTES_KEY: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, no_broadcast_settings):
        groups_df = near_duplicate_groups(docs_df).withColumn(
            "task", spark_partition_id()
        )
        rows_per_task = collect_row_counts(groups_df, "component_id", "task")
    assert {component for component, _ in rows_per_task} == {
        0
    } and rows_per_task.total() == 600
    assert len(rows_per_task) > 1


def test_empty_table(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []
