"""Test that publishing reuses intermediate results within a run and matches a full rebuild.

The malformed records are synthetic test data.
"""

from unittest.mock import patch

from pyspark.sql import functions as F

from deedlens.jobs import publish
from deedlens.jobs.publish import PublishedStore
from deedlens.plans.marts import staging
from deedlens.plans.marts.definitions import DEAL_SIZE_MART, SEASONAL_MART
from deedlens.runtime import checkpoint
from tests.builders import record, records, regions, sale, sales, values
from tests.comparison import assert_same_rows
from tests.physical_plans import get_plan_text


def test_publish_aggregates_each_sale_once_and_computes_each_mart_once(spark, tmp_path):
    store = PublishedStore(spark, str(tmp_path / "store"))
    aggregated_counts = []
    delivery_df = records(spark, [record(source_file="resent", price="7")] * 2)

    def count_and_checkpoint(totals_df):
        if totals_df.inputFiles():
            aggregated_counts.append(
                totals_df.agg(F.sum(staging.ROLLUP_COUNT_COLUMN)).first()[0]
            )
        return checkpoint(totals_df)

    with (
        patch.object(staging, "checkpoint", count_and_checkpoint),
        patch.object(
            publish, "changed_figures", wraps=publish.changed_figures
        ) as diff_spy,
    ):
        store.load(
            sales(spark, [sale(source_file="kept")] * 5 + [sale(source_file="resent")])
        )
        store.publish(delivery_df, regions(spark), "first", str(tmp_path / "exports"))

    assert aggregated_counts == [6, 2]
    assert [
        ("Join" in get_plan_text(call.args[2])) for call in diff_spy.call_args_list
    ] == [False] * 3
    metrics = values(
        store.read(SEASONAL_MART), "transaction_count", "total_value", "median_price"
    )
    assert metrics == {(7, 5014.0, 1000.0): 1}


def test_marts_match_full_rebuild_after_edge_case_files_and_external_writes(
    spark, tmp_path
):
    store_dir = str(tmp_path / "store")
    export_dir = str(tmp_path / "exports")
    regions_df = regions(spark)
    store = PublishedStore(spark, store_dir)
    file_names = (None, "", "rejected", "changed", "kept")
    initial_rows = [
        sale(source_file=name, price=10.0**power)
        for power, name in enumerate(file_names)
    ]
    edge_case_rows = [
        sale(None),
        sale(region_ar=None, city=None),
        sale("2019-01-01", source_file="rejected"),
    ]
    store.load(sales(spark, [*initial_rows, *edge_case_rows] * 2))
    external_update_df = records(spark, [record(source_file="changed", price="3")])
    PublishedStore(spark, store_dir).sales.reload(external_update_df, regions_df)

    deliveries = {
        "rejected": [record(source_file="rejected", area="0")],
        "unnamed": [record(source_file=None, price="5")] * 3,
        "empty": [],
    }
    for name, delivery in deliveries.items():
        publication = store.publish(
            records(spark, delivery), regions_df, name, export_dir
        )
        for mart in (SEASONAL_MART, DEAL_SIZE_MART):
            assert_same_rows(
                store.read(mart), mart.build(staging.stage_sales(store.sales.read()))
            )
    assert publication.changes.isEmpty()
    assert values(store.read(SEASONAL_MART), "year", "transaction_count") == {
        (2020, 8): 1,
        (2020, 2): 1,
    }
