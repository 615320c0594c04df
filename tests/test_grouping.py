"""Grouping by high-cardinality keys must not make a task buffer its entire input split."""

import pytest
from pyspark.sql.functions import count, least, lit

from deedlens.operators.grouping import aggregate_high_cardinality
from deedlens.plans.quality.deliveries import duplicate_sales_impact
from deedlens.settings import MAX_GROUP_ROWS_KEY, session_settings
from tests.builders import sale, make_staged_sales, values
from tests.physical_plans import find_leaf_shuffles, count_shuffled_rows


def test_duplicate_sales_are_repartitioned_before_aggregation(spark):
    rows = [sale(price=float(price)) for price in range(1, 501)] * 2
    with session_settings(spark, {MAX_GROUP_ROWS_KEY: "50"}):
        impact_df = duplicate_sales_impact(make_staged_sales(spark, rows))
    assert impact_df.collect() == [
        ("North", 2020, 1, 1000, 500, 250500.0, 125250.0, 1.0)
    ]
    [shuffle] = find_leaf_shuffles(impact_df)
    assert "Aggregate" not in shuffle.toString()
    assert shuffle.numPartitions() == 20


def test_skewed_key_is_partially_aggregated_before_shuffle(spark):
    df = spark.range(100_000, numPartitions=4).select(
        least("id", lit(300)).alias("key")
    )
    with session_settings(spark, {MAX_GROUP_ROWS_KEY: "10000"}):
        counts_df = aggregate_high_cardinality(df, ["key"], count("*"))
    assert sorted(counts_df.collect()) == [
        *((key, 1) for key in range(300)),
        (300, 99_700),
    ]
    assert count_shuffled_rows(counts_df) == 304


@pytest.mark.parametrize("limit", ["1", "100"])
def test_null_nan_and_signed_zero_keys_follow_group_by_semantics(spark, limit):
    keys = [(None, 0.0), (None, -0.0), (0.0, None), (None, None)] + [
        (float("nan"), 1.0)
    ] * 3
    df = spark.createDataFrame(keys, "a double, b double")
    with session_settings(spark, {MAX_GROUP_ROWS_KEY: limit}):
        counts_df = aggregate_high_cardinality(
            df, ["a", "b"], count("*").alias("copies")
        )
    assert values(counts_df, "copies") == {1: 2, 2: 1, 3: 1}
