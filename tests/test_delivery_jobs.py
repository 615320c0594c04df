"""Test that jobs that modify stored tables never lose or duplicate rows on reruns or crashes.

The malformed records are synthetic.
"""

from dataclasses import replace

import pytest

from deedlens.jobs import incremental
from deedlens.jobs.incremental import MartStore
from deedlens.jobs.quarantine import write_quarantine
from deedlens.jobs.relabel import relabel_unknown_regions
from deedlens.jobs.reload import ReloadReport, SalesByFile
from deedlens.jobs.upsert import CurrentSales
from deedlens.plans.marts.definitions import DEAL_SIZE_MART, MARTS
from deedlens.sources.lake import open_sales_lake
from deedlens.sources.layouts import ALTERNATE
from deedlens.sources.parquet_table import ParquetTable
from tests.builders import (
    COMMERCIAL,
    NORTH,
    SOUTH,
    record,
    records,
    regions,
    sale,
    sales,
    make_staged_sales,
    values,
)
from tests.comparison import assert_same_rows
from tests.stops import SimulatedCrash, crash_after, crash_before


def list_data_files(directory):
    return set(directory.rglob("*.parquet"))


def test_quarantine_preserves_raw_fields_and_overwrites_on_rerun(spark, tmp_path):
    raw_df = records(spark, [record(), record(price=" x "), record(price=" x ")])
    write_quarantine(raw_df, str(tmp_path))
    quarantined_df = write_quarantine(raw_df, str(tmp_path))
    assert values(quarantined_df, "reason", "price", "city_district") == {
        ("price_unparsable", " x ", "Aston / Mill"): 2
    }


def test_reload_replaces_file_rows_even_if_all_new_records_are_rejected(
    spark, tmp_path, at_both_sizes
):
    table = SalesByFile(spark, str(tmp_path))
    unaffected_sale = sale(source_file="KEPT", price=-1.0)
    existing_rows = [
        sale("2019-01-01", source_file="resent"),
        sale(source_file="kept"),
        unaffected_sale,
        unaffected_sale,
    ]
    table.load(sales(spark, existing_rows))
    files_before = list_data_files(tmp_path)
    delivery_df = records(
        spark,
        [record(source_file="resent"), record(source_file="kept", area="0")]
        + [record(source_file="new")] * 2,
    )

    assert table.reload(delivery_df, regions(spark)) == ReloadReport(
        rows_removed=2, rows_added=3
    )
    assert table.reload(delivery_df, regions(spark)) == ReloadReport(
        rows_removed=3, rows_added=3
    )

    assert values(table.read(), "source_file", "year") == {
        ("KEPT", 2020): 2,
        ("resent", 2020): 1,
        ("new", 2020): 2,
    }
    assert len(files_before & list_data_files(tmp_path)) == 1


@pytest.mark.parametrize("order", ["abc", "cbab"])
def test_upsert_result_is_independent_of_delivery_order(spark, tmp_path, order):
    deliveries = {
        "a": records(
            spark,
            [
                record(source_file="1", property_type="flat"),
                record(source_file="2", transaction_ref="9000000", price="5"),
                record(source_file="2", transaction_ref="9000000", price="6"),
            ],
        ),
        "b": records(
            spark,
            [
                record(source_file="2", transaction_ref=" 1 ", price="2"),
                record(source_file="3", price="rejected"),
                record(transaction_ref=" "),
                record(transaction_ref=None),
            ],
        ),
        "c": records(spark, [record(source_file="2", row_id=99, price="3")], ALTERNATE),
    }
    table = CurrentSales(spark, str(tmp_path))
    region_lookup = regions(spark)
    for name in order:
        table.upsert(deliveries[name], region_lookup, name)

    assert values(table.read(), "transaction_ref", "price", "property_type") == {
        ("1", 2.0, None): 1,
        ("9000000", 6.0, None): 1,
    }
    assert values(table.read_unreferenced(), "delivery") == {"b": 2}


def test_upsert_recovers_from_crash_and_rewrites_only_affected_buckets(spark, tmp_path):
    table = CurrentSales(spark, str(tmp_path))
    region_lookup = regions(spark)
    initial_records = [
        record(transaction_ref=reference) for reference in ("1", "2", "9000000")
    ]
    table.upsert(records(spark, initial_records), region_lookup, "first")
    files_before = list_data_files(tmp_path / "current")
    correction_df = records(spark, [record(price="7")])

    with crash_before(ParquetTable, "overwrite_partitions"), pytest.raises(
        SimulatedCrash
    ):
        table.upsert(correction_df.replace(1, 5, "row_id"), region_lookup, "second")
    table.upsert(correction_df.replace(1, 5, "row_id"), region_lookup, "second")

    current_rows = values(table.read(), "transaction_ref", "price")
    assert current_rows == {("1", 7.0): 1, ("2", 1000.0): 1, ("9000000", 1000.0): 1}
    assert len(files_before & list_data_files(tmp_path / "current")) == 1

    files_before = list_data_files(tmp_path / "current")
    table.upsert(records(spark, initial_records), region_lookup, "first")
    assert list_data_files(tmp_path / "current") == files_before


def test_reload_does_not_read_partitions_of_other_source_files(spark, tmp_path):
    table = SalesByFile(spark, str(tmp_path))
    table.load(sales(spark, [sale(source_file=name) for name in "abc"]))
    for file in list_data_files(tmp_path):
        file.write_bytes(b"deliberately unreadable")
    delivery_df = records(spark, [record(source_file="d")])
    assert table.reload(delivery_df, regions(spark)) == ReloadReport(0, 1)
    assert table.reload(delivery_df, regions(spark)) == ReloadReport(1, 1)


def test_late_arriving_sale_recomputes_only_its_group(spark, tmp_path):
    recomputed_row_counts = []

    def count_and_build(affected_df):
        recomputed_row_counts.append(affected_df.count())
        return DEAL_SIZE_MART.build(affected_df)

    mart = replace(DEAL_SIZE_MART, build=count_and_build)
    store = MartStore(spark, str(tmp_path), [mart])
    other_group_rows = [
        sale(region_en="South"),
        sale(property_classification=COMMERCIAL),
        sale("2021-01-01"),
    ]
    existing_rows = [sale(), sale(), *other_group_rows * 5]
    late_rows = [sale(price=1.0)]
    store.add_delivery(sales(spark, existing_rows), "old")
    store.add_delivery(sales(spark, late_rows), "late: 100% [sic]/2")
    assert recomputed_row_counts == [17, 3]
    assert_same_rows(
        store.read(mart),
        DEAL_SIZE_MART.build(make_staged_sales(spark, existing_rows + late_rows)),
    )


def test_incremental_refresh_matches_full_rebuild(spark, tmp_path):
    existing_rows = [
        sale(f"{year}-02-01", city=city, price=100.0 + index)
        for city, latest_year_count in (("Aston", 12), ("Bray", 14))
        for year, count in ((2020, 10), (2021, 3), (2023, latest_year_count))
        for index in range(count)
    ]
    existing_rows += [
        sale("2023-02-01", year_quarter=None),
        sale("2023-02-01", quarter=None),
        sale(None),
    ]
    new_rows = [sale("2023-03-01", price=7.0)] * 9 + [sale("2021-08-01"), sale(None)]
    store = MartStore(spark, str(tmp_path))
    store.add_delivery(sales(spark, existing_rows), "old")
    unaffected_files = list_data_files(tmp_path / "seasonal_patterns" / "year=2021")

    with crash_after(incremental, "append_delivery"), pytest.raises(SimulatedCrash):
        store.add_delivery(sales(spark, new_rows), "new")
    affected_periods = store.add_delivery(sales(spark, new_rows), "new")

    assert {(period["year"], period["quarter"]) for period in affected_periods} == {
        (2021, 3),
        (2023, 1),
    }
    assert unaffected_files < list_data_files(
        tmp_path / "seasonal_patterns" / "year=2021"
    )
    for mart in MARTS:
        assert_same_rows(
            store.read(mart),
            mart.build(make_staged_sales(spark, existing_rows + new_rows)),
        )


def test_relabel_rewrites_only_changed_partitions_and_recovers_from_crash(
    spark, tmp_path
):
    unknown_region_rows = [
        sale(region_en="Unknown", region_ar=name) for name in (" الجنوب", " ? ", None)
    ]
    other_quarter_rows = [
        sale("2021-01-01", region_ar="الجنوب"),
        sale("2021-01-01", region_en="Unknown", region_ar=None),
    ]
    lake = open_sales_lake(spark, str(tmp_path))
    lake.overwrite(
        sales(
            spark,
            [
                sale(),
                sale(None, region_en="Unknown"),
                *unknown_region_rows,
                *other_quarter_rows,
            ],
        )
    )
    unaffected_files = list_data_files(tmp_path / "year_quarter=202101")

    with crash_before(ParquetTable, "rewrite_partitions"), pytest.raises(
        SimulatedCrash
    ):
        relabel_unknown_regions(lake, regions(spark))

    assert set(values(relabel_unknown_regions(lake, regions(spark)))) == {
        (NORTH, "North", 2, 1),
        (SOUTH, "South", 1, 1),
        ("الجنوب", "North", 1, 0),
        (" ? ", "Unknown", 1, 0),
        (None, "Unknown", 2, 0),
    }
    assert list_data_files(tmp_path / "year_quarter=202101") == unaffected_files
    assert values(relabel_unknown_regions(lake, regions(spark)), "relabelled_rows") == {
        0: 5
    }
