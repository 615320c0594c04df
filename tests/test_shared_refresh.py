"""Test that a refresh shares scans of the sales data across all stored marts."""

import random
from unittest.mock import patch

from pyspark.sql.functions import col

from deedlens.jobs import incremental
from deedlens.operators.quantiles import median, aggregate_with_quantiles
from deedlens.plans.marts.definitions import MARTS
from deedlens.plans.marts.staging import stage_sales
from deedlens.settings import MAX_GROUP_ROWS_KEY, session_settings
from deedlens.sources.parquet_table import ParquetTable
from tests.builders import sale, sales, make_staged_sales
from tests.comparison import assert_same_rows
from tests.physical_plans import count_shuffled_rows
from tests.test_shared_scans import with_row_counter


def test_marts_share_scans_and_rebuild_only_affected_groups(spark, tmp_path):
    rng, accumulators = random.Random(3), []
    dates = ["2020-02-01", "2023-02-01", "2023-08-01"] * 40
    rows = [sale(date, price=rng.lognormvariate(12, 1)) for date in dates]

    def stage_and_count(sales_df):
        counted_df, rows_read = with_row_counter(stage_sales(sales_df))
        accumulators.append(rows_read)
        return counted_df

    store = incremental.MartStore(spark, str(tmp_path))
    with (
        session_settings(spark, {MAX_GROUP_ROWS_KEY: "20"}),
        patch.object(incremental, "stage_sales", stage_and_count),
    ):
        store.add_delivery(sales(spark, rows), "old")
    assert sum(rows_read.value for rows_read in accumulators) == 4 * len(rows)
    for mart in MARTS:
        assert_same_rows(store.read(mart), mart.build(make_staged_sales(spark, rows)))

    with patch.object(ParquetTable, "upsert") as mock_upsert:
        store.add_delivery(sales(spark, [sale("2023-02-01")]), "late")
    assert [call.args[0].count() for call in mock_upsert.call_args_list] == [1, 1, 1]


def test_quantile_search_also_avoids_shuffling_medium_sized_groups(spark):
    df = spark.range(200_002).select(
        (col("id") > 50_000).alias("key"), col("id").alias("x")
    )
    summary_df = aggregate_with_quantiles(df, ["key"], {"x": median("x")})
    assert sorted(summary_df.collect()) == [(False, 25_000.0), (True, 125_001.0)]
    assert count_shuffled_rows(summary_df) < 1000
