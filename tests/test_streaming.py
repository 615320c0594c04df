"""Tests that streaming results match batch results across restarts, late data and replays.

The malformed records are synthetic test data.
"""

import os
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from deedlens.jobs.incremental import MartStore
from deedlens.plans.cleaning.records import conform_to_records
from deedlens.plans.marts.definitions import MARTS
from deedlens.schemas import SALES, STANDARD_EXTRACTS
from deedlens.sources.filesystem import StorageError
from deedlens.sources.lake import open_delivery_lake
from deedlens.sources.layouts import STANDARD
from deedlens.streaming import totals
from deedlens.streaming.distinct import write_distinct_versions
from deedlens.streaming.ingest import ingest_arriving_files
from deedlens.streaming.marts import maintain_marts
from deedlens.streaming.streams import read_parquet_stream
from tests import builders
from tests.builders import (
    NORTH,
    record,
    regions,
    sale,
    make_staged_sales,
    values,
    write_extract,
)
from tests.comparison import assert_same_rows


def delete_last_commit(checkpoint_dir):
    """Delete the latest commit to simulate a crash between writing and committing a batch."""
    last_batch_id = max(
        int(file.name) for file in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for file in (checkpoint_dir / "commits").glob(f"*{last_batch_id}*"):
        file.unlink()


class StreamHarness:
    """Feed batches to a Parquet file stream, restarting the query and replaying each batch."""

    def __init__(self, spark, base_dir, schema):
        self.spark, self.schema = spark, schema
        self.arrivals = base_dir / "arrivals"
        self.progress = base_dir / "progress"
        self.output = str(base_dir / "output")
        self.arrivals.mkdir()
        self.stream = read_parquet_stream(spark, str(self.arrivals), schema)

    def deliver(self, rows, start_query):
        batch_df = builders.table(self.spark, rows, self.schema)
        batch_df.write.parquet(str(self.arrivals), mode="append")
        start_query(str(self.progress)).awaitTermination()
        delete_last_commit(self.progress)
        start_query(str(self.progress)).awaitTermination()


@pytest.fixture
def raw(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, STANDARD_EXTRACTS)
    harness.stream = conform_to_records(harness.stream, STANDARD)
    return harness


@pytest.fixture
def loaded(spark, tmp_path):
    return StreamHarness(spark, tmp_path, SALES)


def test_files_are_ingested_exactly_once_regardless_of_header_or_mtime(spark, tmp_path):
    landing_dir = tmp_path / "drop"
    checkpoint_dir = tmp_path / "progress"
    lake = open_delivery_lake(spark, str(tmp_path / "lake"))
    alias_file = builders.write_alias_file(tmp_path)

    def run_ingestion():
        ingest_arriving_files(
            str(landing_dir), alias_file, lake, str(checkpoint_dir)
        ).awaitTermination()
        return values(lake.read(), "price", "year")

    write_extract(landing_dir, "Draft.csv", [record()])
    assert run_ingestion() == {}
    write_extract(
        landing_dir, "Deed-Sales-1.csv", [record(), record(), record(area="0")]
    )
    assert run_ingestion() == {(1000.0, 2020): 2}

    write_extract(
        landing_dir,
        "Deed-Sales-2023-Q1 [2].csv",
        [record(price="2", date_gregorian="?")],
    )
    old_file = write_extract(
        landing_dir, "Deed-Sales-3.csv", [record(price="3")], ["area", "date_gregorian"]
    )
    os.utime(old_file, (1e9, 1e9))
    with pytest.raises(StreamingQueryException, match="Deed-Sales-3.csv lacks price"):
        run_ingestion()
    write_extract(
        landing_dir,
        "Deed-Sales-3.csv",
        [record(price="3")],
        ["area", "date_gregorian", "price"],
    )

    expected = {(1000.0, 2020): 2, (2.0, None): 1, (3.0, 2020): 1}
    assert run_ingestion() == expected
    delete_last_commit(checkpoint_dir)
    assert run_ingestion() == run_ingestion() == expected


def test_empty_file_fails_stream_and_is_ingested_once_populated(spark, tmp_path):
    landing_dir = tmp_path / "drop"
    lake = open_delivery_lake(spark, str(tmp_path / "lake"))
    ingest_args = (
        str(landing_dir),
        builders.write_alias_file(tmp_path),
        lake,
        str(tmp_path / "progress"),
    )
    builders.write_lines(landing_dir / "Deed-Sales-1 100%.csv", [])
    with pytest.raises(StreamingQueryException, match="Deed-Sales-1 100%.csv lacks"):
        ingest_arriving_files(*ingest_args).awaitTermination()
    write_extract(landing_dir, "Deed-Sales-1 100%.csv", [record()] * 5)
    ingest_arriving_files(*ingest_args).awaitTermination()
    assert lake.read().count() == 5


def test_rejects_glob_characters_in_file_names_to_prevent_duplicate_reads(
    spark, loaded
):
    for file_name in ("a.parquet", "b[1].parquet"):
        pq.write_table(
            builders.make_arrow_table([sale()], SALES), loaded.arrivals / file_name
        )
    running_totals = totals.build_city_window_totals(loaded.stream, loaded.output)
    with pytest.raises(StreamingQueryException, match="glob character"):
        running_totals.start(str(loaded.progress)).awaitTermination()
    assert running_totals.read().isEmpty()
    with pytest.raises(StorageError, match="glob character"):
        read_parquet_stream(spark, str(loaded.arrivals), SALES)


def test_seasonal_totals_include_late_and_duplicate_sales(spark, raw):
    running_totals = totals.build_seasonal_totals(
        raw.stream, regions(spark), raw.output
    )
    raw.deliver(
        [record(), record(date_gregorian="2025/12/31"), record(price="x")],
        running_totals.start,
    )
    assert values(running_totals.read(), "year", "transaction_count") == {
        (2020, 1): 1,
        (2025, 1): 1,
    }
    files_before = set(Path(raw.output, "period=2025").iterdir())

    raw.deliver(
        [record(), record(price="4000"), record(date_gregorian=None)],
        running_totals.start,
    )
    assert values(running_totals.read()) == {
        (2020, 1, "North", NORTH, 3, 6000.0, 2000.0): 1,
        (2025, 4, "North", NORTH, 1, 1000.0, 1000.0): 1,
    }
    assert set(Path(raw.output, "period=2025").iterdir()) == files_before


def test_load_monitor_aggregates_source_file_across_batches(spark, raw):
    monitor = totals.build_load_monitor(raw.stream, regions(spark), raw.output)
    invalid_fields = {
        "date_gregorian": None,
        "region_ar": "?",
        "property_classification": None,
    }
    raw.deliver(
        [record(source_file="f"), record(source_file="f", **invalid_fields)],
        monitor.start,
    )
    raw.deliver(
        [record(source_file="f", price=None, **invalid_fields)] * 2, monitor.start
    )
    assert monitor.read().collect() == [("f", 4, 2, 1, 1, 1, 0.5)]


def test_each_sale_falls_in_four_sliding_windows_starting_on_sunday(loaded):
    running_totals = totals.build_city_window_totals(loaded.stream, loaded.output)
    loaded.deliver(
        [sale("2024-03-10", price=5.0), sale(city=None), sale(None)],
        running_totals.start,
    )
    loaded.deliver([sale("2024-03-09", price=2.0)], running_totals.start)

    assert running_totals.read().orderBy("window_start").drop(
        "region_en", "city"
    ).collect() == [
        (date(2024, 2, 11), date(2024, 3, 10), 1, 2.0, 2.0),
        (date(2024, 2, 18), date(2024, 3, 17), 2, 7.0, 5.0),
        (date(2024, 2, 25), date(2024, 3, 24), 2, 7.0, 5.0),
        (date(2024, 3, 3), date(2024, 3, 31), 2, 7.0, 5.0),
        (date(2024, 3, 10), date(2024, 4, 7), 1, 5.0, 5.0),
    ]


def test_streaming_marts_match_batch_marts_after_each_micro_batch(spark, loaded):
    store = MartStore(spark, loaded.output)
    delivered_rows = []
    batches = [
        [sale(price=1.0)] * 7 + [sale("2023-01-01")],
        [sale(price=101.0)] * 3 + [sale(None)],
    ]
    for batch in batches:
        loaded.deliver(
            batch,
            lambda checkpoint_dir: maintain_marts(loaded.stream, store, checkpoint_dir),
        )
        delivered_rows += batch
        for mart in MARTS:
            assert_same_rows(
                store.read(mart), mart.build(make_staged_sales(spark, delivered_rows))
            )


def test_deduplicates_sale_versions_across_batches(spark, raw):
    def start_query(checkpoint_dir):
        return write_distinct_versions(raw.stream, raw.output, checkpoint_dir)

    blank_ref_record = record(transaction_ref=" ")
    invalid_date_record = record(date_gregorian="?")
    raw.deliver(
        [record()] * 50 + [blank_ref_record, invalid_date_record, record(area="0")],
        start_query,
    )
    duplicate = record(transaction_ref=" 1", price="1000", date_gregorian="1/15/2020")
    raw.deliver(
        [duplicate, record(price="9"), blank_ref_record, record(date_gregorian=None)],
        start_query,
    )

    sale_date = date(2020, 1, 15)
    assert values(spark.read.parquet(raw.output)) == {
        ("1", sale_date, 1000.0, 100.0): 1,
        ("1", sale_date, 9.0, 100.0): 1,
        ("1", None, 1000.0, 100.0): 1,
        (None, sale_date, 1000.0, 100.0): 2,
    }
