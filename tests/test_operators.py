"""Test join, ranking, graph, fuzzy matching and check operators against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, collect_list, desc, lit, spark_partition_id

from deedlens.operators.checks import (
    AcceptedValues,
    NotNull,
    get_failing_values,
    run_checks,
)
from deedlens.operators.columns import conform_to_schema, union_by_name
from deedlens.operators.components import connected_components
from deedlens.operators.joins import lookup_join
from deedlens.operators.ranking import asc_nulls_last, with_row_number
from deedlens.operators.spelling import (
    BLOCK_LENGTH,
    fuzzy_join,
    build_single_edit_edges,
)
from deedlens.schemas import LONG, TEXT, build_schema
from tests.brute_force import find_connected_components, edit_distance
from tests.builders import values
from tests.physical_plans import get_plan_text


def collect_components(labels_df) -> set[frozenset]:
    components_df = labels_df.groupBy("component").agg(collect_list("node"))
    return {frozenset(nodes) for _, nodes in components_df.collect()}


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("left", {("a", 1): 40, (None, 2): 2, ("b", None): 1}),
        ("inner", {("a", 1): 40, (None, 2): 2}),
        ("left_semi", {"a": 40, None: 2}),
        ("left_anti", {"b": 1}),
    ],
)
def test_lookup_join_is_null_safe_and_preserves_duplicates(
    spark, at_both_sizes, how, expected
):
    df = spark.createDataFrame([("a",)] * 40 + [(None,), (None,), ("b",)], "key string")
    lookup_df = spark.createDataFrame(
        [("a", 1), (None, 2), ("c", 3)], "key string, label int"
    )
    assert values(lookup_join(df, lookup_df, ["key"], how)) == expected


def test_large_lookup_join_avoids_broadcast_and_spreads_skewed_keys(spark, as_if_huge):
    df = spark.range(0, 6400, 1, 64).select((col("id") * 0).alias("key"))
    joined_df = lookup_join(
        df, spark.range(100).toDF("key").withColumn("label", lit(1)), ["key"]
    )
    rows_per_task = values(joined_df.select(spark_partition_id()))
    assert "Broadcast" not in get_plan_text(joined_df)
    assert rows_per_task.total() == 6400 and max(rows_per_task.values()) < 6400 / 3


def test_row_numbers_follow_sort_order_across_partitions(spark, at_both_sizes):
    rng = random.Random(2)
    data = [
        (rng.choice(["a", "a", "b", None]), value)
        for value in rng.sample(range(9999), 400)
    ]
    df = spark.createDataFrame(data, "part string, value int")

    global_df = with_row_number(df, [desc("value")], "number")
    per_group_df = with_row_number(
        df, asc_nulls_last("value"), "number", within=["part"]
    )

    assert values(global_df) == Counter(
        (p, v, sum(w >= v for _, w in data)) for p, v in data
    )
    assert values(per_group_df) == Counter(
        (p, v, sum(q == p and w <= v for q, w in data)) for p, v in data
    )


def test_connected_components_on_chain_star_and_random_graphs(spark, at_both_sizes):
    rng = random.Random(3)
    edges = [(node, node + 1) for node in range(300)]
    edges += [(leaf, 1000) for leaf in range(1001, 1200)]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(120)] * 2
    labels_df = connected_components(
        spark.createDataFrame([*edges, (7, 7)], "left long, right long")
    )
    assert collect_components(labels_df) == find_connected_components(edges)


def test_single_edit_edges_connect_all_typos_in_short_and_long_strings(spark):
    rng = random.Random(4)
    alphabet = "aب\N{HOUSE BUILDING}"
    texts = {"".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(60)}
    for length in (
        BLOCK_LENGTH - 1,
        BLOCK_LENGTH,
        BLOCK_LENGTH + 1,
        2 * BLOCK_LENGTH + 1,
    ):
        for position in (
            0,
            BLOCK_LENGTH - 2,
            BLOCK_LENGTH - 1,
            BLOCK_LENGTH,
            length - 1,
            length,
        ):
            for inserted, num_deleted in (("z", 1), ("z", 0), ("", 1), ("zz", 1)):
                text = "".join(rng.choices(alphabet, k=length))
                texts |= {
                    text,
                    text[:position] + inserted + text[position + num_deleted :],
                }
    data = [(node, "x", text) for node, text in enumerate(sorted(texts))]
    data += [(-1, "y", "a"), (-2, None, "a"), (-3, None, "aa")]
    spellings_df = spark.createDataFrame(data, "node long, city string, text string")

    edges = build_single_edit_edges(spellings_df, "text", ["city"]).collect()

    single_edit_pairs = {
        frozenset((a[0], b[0]))
        for a, b in combinations(data, 2)
        if a[1] == b[1] and edit_distance(a[2], b[2], limit=1) == 1
    }
    assert set(map(frozenset, edges)) <= single_edit_pairs
    assert find_connected_components(edges) == find_connected_components(
        single_edit_pairs
    )


@pytest.mark.parametrize("max_edits", [1, 2])
def test_fuzzy_join_matches_brute_force(spark, max_edits):
    rng = random.Random(5)
    queries, entries = (
        sorted(
            {"".join(rng.choices("abcة", k=rng.randint(1, 9))) for _ in range(count)}
        )
        for count in (300, 40)
    )
    matches_df = fuzzy_join(
        spark.createDataFrame(zip(queries), "query string"),
        "query",
        spark.createDataFrame(zip(entries), "entry string"),
        "entry",
        max_edits,
    )
    best_matches = [
        (q, *min((edit_distance(q, e, max_edits), e) for e in entries)) for q in queries
    ]
    assert values(matches_df) == Counter(
        row for row in best_matches if row[1] <= max_edits
    )


def test_checks_report_violations(spark):
    quarters_df = spark.createDataFrame([(1,), (5,), (5,), (None,)], "quarter int")
    checks = [NotNull("quarter"), AcceptedValues("quarter", (1, 2, 3, 4))]
    assert run_checks(quarters_df, checks).collect() == [
        ("quarter", "not_null", 4, 1, False),
        ("quarter", "accepted_values", 4, 2, False),
    ]
    assert values(get_failing_values(quarters_df, checks), "bad_value") == {
        "5": 2,
        None: 1,
    }
    assert values(run_checks(quarters_df.limit(0), checks), "passed") == {True: 2}


def test_union_and_conform_to_schema_resolve_columns_by_name(spark):
    first_df = spark.createDataFrame([(1, "x")] * 2, "id long, extra string")
    second_df = spark.createDataFrame([("y", 2)], "name string, id long")
    conformed_df = conform_to_schema(
        union_by_name([first_df, second_df]),
        build_schema(name=TEXT, absent=LONG, id=LONG),
    )
    assert values(conformed_df) == {(None, None, 1): 2, ("y", None, 2): 1}
