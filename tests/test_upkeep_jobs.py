"""Tests for data quality checks, the data catalog, compaction and delivery publishing."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from deedlens.jobs import publish
from deedlens.jobs.compact import compact
from deedlens.jobs.export import read_exported_mart
from deedlens.jobs.publish import PublishedStore
from deedlens.jobs.queries import describe_published_tables, publish_delivery
from deedlens.plans.marts.comparison import matches_source
from deedlens.plans.marts.definitions import GROWTH_METRIC_RENAMES, MARTS, SEASONAL_MART
from deedlens.schemas import SALES
from deedlens.sources.lake import open_sales_lake
from deedlens.sources.parquet_table import ParquetTable
from deedlens.statements import SqlStatementRegistry
from tests.builders import (
    make_arrow_table,
    record,
    records,
    regions,
    sale,
    sales,
    table,
    values,
)
from tests.comparison import run_sql
from tests.stops import SimulatedCrash, crash_before


def test_source_check_compares_sums_with_abs_and_rel_tolerance_and_counts_exactly(
    spark,
):
    def make_mart_df(rows):
        columns = ("year", "transaction_count", "total_value")
        return table(
            spark, [dict(zip(columns, row)) for row in rows], SEASONAL_MART.schema
        )

    published = [
        (None, 1, 10.0),
        (1, 1, 1e9),
        (2, 1, 1e9),
        (3, 1, 10.0),
        (4, 1, 1.0),
        (5, 1, 1.0),
    ]
    expected = [
        (None, 1, 11.0),
        (1, 1, 1e9 + 999),
        (2, 1, 1e9 + 1001),
        (3, 1, 11.5),
        (4, 2, 1.0),
    ]
    result_df = matches_source(
        SEASONAL_MART, make_mart_df(published), make_mart_df([*expected, (6, 1, 1.0)])
    )
    assert result_df.collect() == [
        (SEASONAL_MART.name, "*", "matches_source", 7, 5, False)
    ]


def test_catalog_describes_all_columns_even_for_empty_tables(spark, empty_dir):
    entries = {
        row[:2]: row for row in describe_published_tables(spark, empty_dir).collect()
    }
    assert len(entries) == 69 and all(
        row.column_description for row in entries.values()
    )
    assert len({row.table_description for row in entries.values()} - {None}) == 5
    quarter_entry = entries[SEASONAL_MART.name, "quarter"]
    assert (quarter_entry.data_type, quarter_entry.declared_checks) == (
        "INT",
        "accepted_values,not_null",
    )


def test_publish_retry_after_crash_reports_same_changes(spark, tmp_path):
    store = PublishedStore(spark, str(tmp_path / "store"))
    export_dir = str(tmp_path / "exports")
    superseded_sales = [
        sale(sale_date, source_file="resent")
        for sale_date in ("2019-01-01", "2020-01-01")
    ]
    store.load(sales(spark, [*superseded_sales, sale("2021-01-01")]))
    new_record = record(source_file="new", date_gregorian="2022/1/1")
    raw_df = records(spark, [record(source_file="resent", price="7"), new_record])
    publish_args = (raw_df, regions(spark), "first/part", export_dir)

    with crash_before(publish, "export_tables"), pytest.raises(SimulatedCrash):
        store.publish(*publish_args)
    publication = store.publish(*publish_args)

    columns = ("year", "change_kind", "old_total_value", "new_median_price")
    assert values(publication.changes, *columns) == {
        (2019, "removed", 1000.0, None): 2,
        (2020, "restated", 1000.0, 7.0): 2,
        (2022, "added", None, 1000.0): 2,
    }
    assert set(
        values(read_exported_mart(spark, export_dir, SEASONAL_MART), "year")
    ) == {2020, 2021, 2022}


def test_reported_changes_match_diff_of_sql_marts(spark, data_dir):
    def query_metrics_by_key(mart, **source_overrides):
        rows = run_sql(
            SqlStatementRegistry().get(mart.name, **source_overrides), data_dir
        ).to_pylist()
        rows = [
            {GROWTH_METRIC_RENAMES.get(column, column): row[column] for column in row}
            for row in rows
        ]
        metric_columns = (
            "total_value",
            "transaction_count",
            "median_price",
            "growth_rank",
        )
        return {
            tuple(map(row.get, mart.key)): tuple(map(row.get, metric_columns))
            for row in rows
        }

    expected = Counter()
    for mart in MARTS:
        old = query_metrics_by_key(mart)
        new = query_metrics_by_key(mart, loaded_sales="reload_delivered_files")
        expected[mart.name, "added"] = len(new.keys() - old.keys())
        expected[mart.name, "removed"] = len(old.keys() - new.keys())
        for key in old.keys() & new.keys():
            exceeds_tolerance = abs(old[key][0] - new[key][0]) > max(
                1, 1e-6 * old[key][0]
            )
            expected[mart.name, "restated"] += (
                exceeds_tolerance or old[key][1:] != new[key][1:]
            )
    assert (
        values(publish_delivery(spark, data_dir), "mart_name", "change_kind")
        == +expected
    )


def test_failed_quality_check_blocks_export(spark, tmp_path):
    store = PublishedStore(spark, str(tmp_path / "store"))
    store.sales.load(sales(spark, [sale(quarter=5, source_file="old")]))
    export_dir = tmp_path / "exports"
    assert store.publish(
        records(spark, [record()]), regions(spark), "d", str(export_dir)
    ).failures
    assert not export_dir.exists()


def test_compaction_preserves_rows_skips_compacted_partitions_and_recovers_from_crash(
    spark, tmp_path
):
    rows_by_partition = {"202001": [sale(city="")] * 4, "202101": [sale("2021-01-01")]}
    rows_by_partition["__HIVE_DEFAULT_PARTITION__"] = [sale(None, city=None)] * 2
    for quarter, rows in rows_by_partition.items():
        (tmp_path / f"year_quarter={quarter}").mkdir()
        for file_index, row in enumerate(rows):
            file = tmp_path / f"year_quarter={quarter}" / f"part-{file_index}.parquet"
            pq.write_table(
                make_arrow_table([row] * 9, SALES).drop_columns("year_quarter"), file
            )
    lake = open_sales_lake(spark, str(tmp_path))
    rows_before = values(lake.read())
    file_stat = (tmp_path / "year_quarter=202001/part-0.parquet").stat()

    report = {
        row.year_quarter: row for row in compact(lake, 3 * file_stat.st_size).collect()
    }
    assert report[202001].files_before == 4 and report[202001].files_after <= 2
    assert report[None].files_after == 1 and values(lake.read()) == rows_before

    late_table = make_arrow_table([sale()], SALES).drop_columns("year_quarter")
    pq.write_table(late_table, tmp_path / "year_quarter=202001/part-late.parquet")
    rows_before = values(lake.read())
    with crash_before(ParquetTable, "overwrite_partitions"), pytest.raises(
        SimulatedCrash
    ):
        compact(lake)
    assert (
        values(compact(lake), "files_after") == {1: 3}
        and values(lake.read()) == rows_before
    )
    assert (tmp_path / "year_quarter=202101/part-0.parquet").exists()
