"""Test file readers and writers. The malformed files are synthetic test data."""

import gzip
import zlib
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, raise_error, spark_partition_id

from deedlens.operators.ranking import asc_nulls_last, with_row_number
from deedlens.schemas import DOUBLE, INT, LONG, TEXT, build_schema
from deedlens.settings import SCAN_FOR_HEADERS_KEY, session_settings
from deedlens.sources.csv_exports import read_export, with_file_position, write_export
from deedlens.sources.extract_files import NULL_MARKERS, ExtractError, open_extracts
from deedlens.sources.filesystem import literal_path
from deedlens.sources.lake import read_quarters, open_sales_lake
from deedlens.sources.layouts import BYTE_ORDER_MARK
from deedlens.sources.lookup_files import read_alias_file
from deedlens.sources.parquet_table import ParquetTable, build_partition_filter
from tests import builders
from tests.builders import (
    extract_lines,
    record,
    sale,
    values,
    write_extract,
    write_lines,
)
from tests.physical_plans import sum_plan_metric, count_shuffled_rows
from tests.stops import SimulatedCrash, crash_before

DEAL_COLUMNS = ["price", "area", "date_gregorian"]


@pytest.fixture(
    params=["opened in tasks", "scan requested", "storage unknown to Arrow"]
)
def either_header_reader(spark, request, monkeypatch):
    if request.param == "storage unknown to Arrow":
        monkeypatch.setattr("deedlens.sources.extract_files.ARROW_SCHEMES", {})
    with session_settings(
        spark, {SCAN_FOR_HEADERS_KEY: str(request.param == "scan requested")}
    ):
        yield


def test_each_file_is_parsed_using_its_own_header(
    spark, tmp_path, either_header_reader
):
    write_extract(tmp_path, "Deed-Sales-a.csv", [record()], DEAL_COLUMNS)
    write_extract(
        tmp_path, "Deed-Sales-b +%20.csv", [record()], ["note", *reversed(DEAL_COLUMNS)]
    )
    write_extract(tmp_path, "Deed-Sales-2023-Q1.csv", [record(district='a, "b" ')])
    write_extract(tmp_path, "Deed-Sales-only-header.csv", [])
    header, line = extract_lines("", [record()], DEAL_COLUMNS)
    padded_header = BYTE_ORDER_MARK + ",".join(
        f'" {name} "' for name in header.split(",")
    )
    write_lines(
        tmp_path / "Deed-Sales-c.csv", [padded_header, "", line, "7"], line_end="\r\n"
    )
    for ignored_name in (
        "deed-sales-a.csv",
        "Deed-Sales-a.csv.bak",
        "Draft-Deed-Sales-a.csv",
    ):
        write_extract(tmp_path, ignored_name, [record()])

    extracts = open_extracts(spark, str(tmp_path))

    assert extracts.file_count == 5
    assert values(
        extracts.records(), "source_file", "layout", "price", "area", "district"
    ) == {
        ("Deed-Sales-a.csv", "standard", "1,000", "100", None): 1,
        ("Deed-Sales-b +%20.csv", "standard", "1,000", "100", None): 1,
        ("Deed-Sales-c.csv", "standard", "1,000", "100", None): 1,
        ("Deed-Sales-c.csv", "standard", "7", None, None): 1,
        ("Deed-Sales-2023-Q1.csv", "alternate", "1,000", "100", 'a, "b" '): 1,
    }


def test_quoted_and_unquoted_null_markers_are_read_as_null(spark, tmp_path):
    lines = [f'{marker},"{marker}", {marker}' for marker in NULL_MARKERS]
    write_lines(
        tmp_path / "Deed-Sales-a.csv", [*extract_lines("", [], DEAL_COLUMNS), *lines]
    )
    actual = values(open_extracts(spark, str(tmp_path)).records(), *DEAL_COLUMNS)
    assert actual == Counter((None, None, f" {marker}") for marker in NULL_MARKERS)


def test_empty_first_line_is_treated_as_header(spark, tmp_path, either_header_reader):
    write_lines(tmp_path / "Deed-Sales-a %41.csv", ["", "a", "", "b", "c"])
    write_lines(tmp_path / "Deed-Sales-b.csv", ["", ""])
    records_df = open_extracts(spark, str(tmp_path)).records(numbered=True)
    assert values(records_df, "row_id", "price") == {
        (1, None): 1,
        (2, None): 1,
        (3, None): 1,
    }


def test_large_file_is_split_across_tasks_and_preserves_row_order(
    spark, tmp_path, either_header_reader
):
    rows = [record(price=str(index)) for index in range(3000)]
    write_extract(tmp_path, "Deed-Sales-a.csv", rows)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16384"}):
        extracts = open_extracts(spark, str(tmp_path))
        numbered_df = extracts.records(numbered=True).select("row_id", "price")
        assert sorted(numbered_df.collect()) == [
            (index + 1, str(index)) for index in range(3000)
        ]
        assert count_shuffled_rows(numbered_df) == 0
        assert len(values(extracts.records().select(spark_partition_id()))) > 5


@pytest.mark.parametrize(("suffix", "codec"), [("gz", gzip), ("deflate", zlib)])
def test_reads_compressed_extracts(
    spark, tmp_path, either_header_reader, suffix, codec
):
    text = "\n".join(extract_lines("", [record()]))
    (tmp_path / f"full.csv.{suffix}").write_bytes(codec.compress(text.encode()))
    (tmp_path / f"empty.csv.{suffix}").write_bytes(codec.compress(b""))
    extracts = open_extracts(spark, str(tmp_path), f"*.{suffix}")
    assert (extracts.file_count, extracts.unloadable_count) == (2, 1)
    assert values(extracts.records(), "area") == {"100": 1}


def test_non_boolean_header_scan_setting_raises(spark, tmp_path):
    write_extract(tmp_path, "Deed-Sales-a.csv", [])
    with session_settings(spark, {SCAN_FOR_HEADERS_KEY: "1"}), pytest.raises(
        ValueError, match="true"
    ):
        open_extracts(spark, str(tmp_path))


def test_listed_files_with_glob_characters_are_read_once(spark, tmp_path):
    names = ["Deed-Sales-1.csv", "Deed-Sales-[1].csv", "Deed-Sales-{a,b}*.csv"]
    paths = [literal_path(write_extract(tmp_path, name, [record()])) for name in names]
    assert values(open_extracts(spark, paths).records(), "source_file") == Counter(
        names
    )


def test_missing_files_or_required_columns_raise_descriptive_errors(spark, tmp_path):
    write_extract(tmp_path, "Index.csv", [])
    for extract_dir in (tmp_path, tmp_path / "absent"):
        with pytest.raises(ExtractError, match="No file matches"):
            open_extracts(spark, str(extract_dir))
    write_extract(tmp_path, "Deed-Sales-a.csv", [record()], ["area", "city_raw"])
    with pytest.raises(
        ExtractError, match="Deed-Sales-a.csv lacks price, date_gregorian"
    ):
        open_extracts(spark, str(tmp_path)).require_loadable()


def test_read_alias_file_preserves_order_and_whitespace(spark, tmp_path):
    lines = [("a", "NA", f" {index} ") for index in range(500)] + [("", "x,y", None)]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "512"}):
        aliases_df = read_alias_file(spark, builders.write_alias_file(tmp_path, lines))
        actual = aliases_df.orderBy("alias_id").drop("alias_id").collect()
    assert actual == [*lines[:-1], (None, "x,y", None)]


def test_export_round_trip_preserves_values_and_order(spark, tmp_path, at_both_sizes):
    texts = [
        " padded\t",
        'a, "b"',
        "two\nlines",
        "cr\r\nlf\r",
        "back\\",
        "#1",
        "null",
        "نص",
        None,
    ]
    rows = [(text, index, 0.1 * index + 1e15) for index, text in enumerate(texts * 20)]
    schema = build_schema(text=TEXT, place=LONG, value=DOUBLE)
    write_export(spark.createDataFrame(rows[::-1], schema), str(tmp_path), ["place"])

    lines_df = with_file_position(read_export(spark, str(tmp_path), schema))
    numbered_df = with_row_number(
        lines_df, asc_nulls_last("file_position"), "line"
    ).drop("file_position")
    assert values(numbered_df) == Counter((*row, row[1] + 1) for row in rows)


def test_empty_export_writes_header_and_overwrites_previous_export(spark, tmp_path):
    write_export(spark.range(5), str(tmp_path), ["id"])
    write_export(spark.range(0), str(tmp_path), ["id"])
    assert [file.read_text() for file in tmp_path.glob("*.csv")] == ["id\n"]


def test_read_quarters_prunes_partitions(spark, tmp_path):
    rows = [
        sale(f"{year}-{month:02}-01")
        for year in (2021, 2022)
        for month in (1, 4, 7, 10)
    ]
    rows += [sale(None, city=""), sale(None, city=None)] * 2
    lake = open_sales_lake(spark, str(tmp_path / "lake"))
    lake.overwrite(builders.sales(spark, rows))

    period_df = read_quarters(lake, 202104, 202202)

    assert sorted(row.year_quarter for row in period_df.collect()) == [
        202104,
        202201,
        202202,
    ]
    assert sum_plan_metric(period_df, "Scan", "numFiles") == 3
    assert values(lake.read()) == values(builders.sales(spark, rows))


@pytest.fixture
def counters(spark, tmp_path):
    table = ParquetTable(
        spark, str(tmp_path / "table"), build_schema(part=INT, n=INT), ["part"]
    )
    table.overwrite(spark.createDataFrame([(1, 0), (2, 0), (None, 0)], table.schema))
    return table


def test_partition_filter_with_thousands_of_values_still_prunes(counters):
    filtered_df = counters.read().filter(
        build_partition_filter([{"part": part} for part in range(2, 2000)])
    )
    assert filtered_df.collect() == [(2, 0)]
    assert sum_plan_metric(filtered_df, "Scan", "numFiles") == 1


def increment_partitions(table, *partition_values):
    table.recover()
    affected_df = table.read().filter(
        build_partition_filter([{"part": part} for part in partition_values])
    )
    table.rewrite_partitions(affected_df.withColumn("n", col("n") + 1))


def test_rewrite_changes_only_affected_partitions_and_cleans_up_staging(
    counters, tmp_path
):
    unaffected_files = set((tmp_path / "table" / "part=2").iterdir())
    increment_partitions(counters, 1, None)
    assert set(values(counters.read())) == {(1, 1), (2, 0), (None, 1)}
    assert set((tmp_path / "table" / "part=2").iterdir()) == unaffected_files
    assert not any((tmp_path / "table" / "_changes").iterdir())


def test_rewrite_interrupted_during_overwrite_is_recovered_exactly_once(
    counters, tmp_path
):
    with crash_before(ParquetTable, "overwrite_partitions"), pytest.raises(
        SimulatedCrash
    ):
        increment_partitions(counters, 1)
    for file in (tmp_path / "table" / "part=1").iterdir():
        file.unlink()

    increment_partitions(counters, 1)
    increment_partitions(counters, 2)

    assert values(counters.read()) == {(1, 2): 1, (2, 1): 1, (None, 0): 1}


def test_rewrite_failure_during_computation_leaves_table_unchanged(counters):
    with pytest.raises(SparkRuntimeException):
        counters.rewrite_partitions(
            counters.read().withColumn("n", raise_error("x").cast("int"))
        )
    counters.recover()
    assert values(counters.read(), "n") == {0: 3}
