"""Test how many times the sales data is scanned across all Spark jobs of an operation."""

import random
import statistics

import pytest
from pyspark.sql.functions import lit

from deedlens.operators.pooled_medians import PooledMedians
from deedlens.plans.marts.definitions import MARTS, run_model_checks
from deedlens.plans.marts.seasonal import seasonal_patterns
from deedlens.plans.marts.together import build_together
from deedlens.settings import MAX_GROUP_ROWS_KEY, session_settings
from tests.builders import COMMERCIAL, RESIDENTIAL, sale, make_staged_sales, values
from tests.comparison import assert_same_rows


def with_row_counter(df):
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@pytest.mark.parametrize(("group_limit", "scans"), [("100000", 2), ("20", 3)])
def test_marts_and_checks_share_scans(spark, group_limit, scans):
    rng = random.Random(1)
    rows = [
        sale(
            f"{rng.choice([2020, 2021, 2023])}-02-01",
            city=rng.choice(["Aston", "Bray", None]),
            property_classification=rng.choice([RESIDENTIAL, COMMERCIAL, None]),
            price=rng.lognormvariate(12, 1),
            area=rng.uniform(50, 900),
        )
        for _ in range(600)
    ]
    counted_df, rows_read = with_row_counter(make_staged_sales(spark, rows))
    with session_settings(spark, {MAX_GROUP_ROWS_KEY: group_limit}):
        result = build_together(counted_df)
    assert run_model_checks(result.totals, result.marts).filter("passed").count() == 13
    for mart in MARTS:
        assert_same_rows(
            result.marts[mart.name], mart.build(make_staged_sales(spark, rows))
        )
    assert rows_read.value == scans * len(rows)


def test_input_columns_are_not_mistaken_for_row_weights(spark):
    staged_df = make_staged_sales(spark, [sale()]).withColumns(
        {"sales": lit(5), "row_count": lit(5)}
    )
    assert values(seasonal_patterns(staged_df, medians=()), "transaction_count") == {
        1: 1
    }


@pytest.mark.parametrize("group_limit", ["100000", "7"])
def test_pooled_medians_use_two_scans_regardless_of_pool_count(spark, group_limit):
    rng = random.Random(2)
    cells = {
        cell: [1 + rng.random() * 10**-cell for _ in range(40 + cell)]
        for cell in range(6)
    }
    cells |= {6: [0.0, 0.0, 5.0], None: [float("inf")] * 2}
    pools = {pool: rng.sample(list(cells), 1 + pool % 4) for pool in range(60)}
    rows = [
        (cell, value) for cell, cell_values in cells.items() for value in cell_values
    ]
    counted_df, rows_read = with_row_counter(
        spark.createDataFrame(rows, "cell int, x double")
    )
    memberships = [
        (cell, pool) for pool, pool_cells in pools.items() for cell in pool_cells
    ]

    with session_settings(spark, {MAX_GROUP_ROWS_KEY: group_limit}):
        medians = PooledMedians(counted_df, ["cell"], ["x"])
        result_df = medians.of(spark.createDataFrame(memberships, "cell int, pool int"))

    pool_values = {
        pool: [x for cell in pool_cells for x in cells[cell]]
        for pool, pool_cells in pools.items()
    }
    assert set(values(result_df)) == {
        (p, len(xs), statistics.median(xs)) for p, xs in pool_values.items()
    }
    assert rows_read.value == 2 * len(rows)
