"""Test exact order statistics against NumPy, for groups below and above the size limit."""

import math
import random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from deedlens.operators.quantiles import (
    OrderStatistic,
    median,
    quantile,
    aggregate_with_quantiles,
)
from deedlens.settings import MAX_GROUP_ROWS_KEY, session_settings
from tests.physical_plans import count_shuffled_rows

PROBABILITIES = (0.0, 0.1, 0.5, 0.75, 1.0)


def generate_distributions() -> dict:
    rng = random.Random(1)
    return {
        "long tail": [rng.lognormvariate(10, 3) for _ in range(3001)],
        "around zero": [rng.gauss(0, 1) for _ in range(2000)] + [0.0, -0.0] * 20,
        "all equal": [5.0] * 500,
        "two values": [1.0] * 250 + [9.0] * 250,
        "tie in the middle": [rng.random() for _ in range(300)] + [0.5] * 400,
        "tight cluster": [1 + index * 2**-52 for index in range(900)] + [1e-300, 1e300],
        "four": [1.0, 2.0, 3.0, 10.0],
        "one": [7.0],
        None: [float(index) for index in range(50)],
    }


def test_quantiles_and_aggregates_match_numpy(spark, at_both_sizes):
    groups = generate_distributions()
    data = [
        (name, value, -value) for name, values in groups.items() for value in values
    ]
    data += [(name, None, None) for name in [*groups, "only nulls"] for _ in range(10)]
    df = spark.createDataFrame(data, "name string, x double, y double")
    measures = {"rows": F.count("*"), "largest": F.max("x"), "y": median("y")}
    measures |= {
        f"at_{index}": quantile("x", probability)
        for index, probability in enumerate(PROBABILITIES)
    }

    actual = {
        name: stats
        for name, *stats in aggregate_with_quantiles(df, ["name"], measures).collect()
    }

    assert actual.pop("only nulls") == [10] + [None] * 7
    assert actual.keys() == groups.keys()
    for name, values in groups.items():
        expected = [
            len(values) + 10,
            max(values),
            -np.median(values),
            *np.quantile(values, PROBABILITIES),
        ]
        assert actual[name] == pytest.approx(expected, rel=1e-15, abs=0)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(values=st.lists(st.floats(allow_nan=False), min_size=5, max_size=60))
@example(
    values=[
        -math.inf,
        -1.7e308,
        0.0,
        5e-324,
        1.6e308,
        1.65e308,
        1.7e308,
        math.inf,
        math.inf,
    ]
)
def test_order_statistic_search_handles_arbitrary_doubles(spark, values):
    df = spark.createDataFrame([(0, value) for value in values], "key int, x double")
    measures = {
        "second": OrderStatistic("x", lambda count: lit(1)),
        "middle": OrderStatistic("x", lambda count: floor(count / 2)),
    }
    with session_settings(spark, {MAX_GROUP_ROWS_KEY: "1"}):
        [row] = aggregate_with_quantiles(df, ["key"], measures).collect()
    assert (row.second, row.middle) == (
        sorted(values)[1],
        sorted(values)[len(values) // 2],
    )


def test_hot_key_rows_are_not_shuffled(spark):
    df = spark.range(1_000_001).select(lit("hot").alias("key"), col("id").alias("x"))
    summary_df = aggregate_with_quantiles(df, ["key"], {"x": median("x")})
    assert summary_df.collect() == [("hot", 500_000.0)]
    assert count_shuffled_rows(summary_df) < 1000


def test_quantile_rejects_out_of_range_probability():
    with pytest.raises(ValueError, match="between 0 and 1"):
        quantile("x", 50)
