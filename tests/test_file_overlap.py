"""Collecting the source files per sale must not sort entire input splits, which would spill."""

from unittest.mock import patch

from deedlens.plans.quality import files
from deedlens.settings import MAX_GROUP_ROWS_KEY, session_settings
from tests.builders import sale, sales
from tests.physical_plans import find_leaf_shuffles


def test_sales_are_repartitioned_before_collecting_source_files(spark):
    prices_by_file = {"a": range(600), "b": range(500, 900)}
    rows = [
        sale(price=float(price), source_file=name)
        for name in prices_by_file
        for price in prices_by_file[name]
    ]
    with (
        session_settings(spark, {MAX_GROUP_ROWS_KEY: "50"}),
        patch.object(files, "checkpoint", wraps=files.checkpoint) as checkpoint_spy,
    ):
        pairs_df = files.find_overlapping_files(sales(spark, rows))
    assert pairs_df.collect() == [("a", "b", 100, 600, 400, 0.25)]
    [shuffle] = find_leaf_shuffles(checkpoint_spy.call_args.args[0])
    assert "Aggregate" not in shuffle.toString()
    assert shuffle.numPartitions() == 20
