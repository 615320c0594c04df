"""Test that SalesByFile shuffles on write only when the input is not clustered by source file.

The malformed records are synthetic test data.
"""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from deedlens.jobs.reload import ReloadReport, SalesByFile
from deedlens.operators.columns import union_by_name
from deedlens.runtime import store
from deedlens.sources.parquet_table import ParquetTable
from tests.builders import record, records, regions, sale, sales, values
from tests.physical_plans import get_plan_text

MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
AS_READ = (False, False)
SHUFFLED_AND_SORTED = (True, True)
MANY_FILE_NAMES = [str(number) for number in range(40)]


@contextmanager
def watched_writes():
    """Record whether each write shuffles by partition column and whether its tasks sort rows."""
    writes, original_writer = [], ParquetTable._writer

    def writer_spy(table, df):
        writes.append(
            (
                "REBALANCE" in get_plan_text(df),
                table.spark.conf.get(MAX_WRITERS_KEY) == "0",
            )
        )
        return original_writer(table, df)

    with patch.object(ParquetTable, "_writer", writer_spy):
        yield writes


def make_partitioned_df(spark, make_df, make_row, files_per_task):
    """Build a materialized DataFrame with one partition per list of file names and one row per name."""
    dfs = [
        make_df(spark, [make_row(source_file=name) for name in names])
        for names in files_per_task
    ]
    return union_by_name(store(df.coalesce(1), "part") for df in dfs)


@pytest.mark.parametrize(
    ("tasks", "expected"),
    [
        (["abab", "ccd", "e"], AS_READ),
        (["abcd"] * 3, SHUFFLED_AND_SORTED),
        ([MANY_FILE_NAMES], SHUFFLED_AND_SORTED),
    ],
)
def test_write_shuffles_only_unclustered_input(spark, tmp_path, tasks, expected):
    table = SalesByFile(spark, str(tmp_path))
    initial_df = make_partitioned_df(spark, sales, sale, tasks)
    delivery_df = make_partitioned_df(spark, records, record, tasks)
    with watched_writes() as writes:
        table.load(initial_df)
        report = table.reload(delivery_df, regions(spark))
    assert writes == [expected] * 2
    assert report == ReloadReport(initial_df.count(), delivery_df.count())
    assert values(table.read()) == values(initial_df)
    assert spark.conf.get(MAX_WRITERS_KEY) == "0"


def test_large_file_is_written_in_parallel_without_shuffle(spark, tmp_path):
    duplicates_df = spark.range(60_000).crossJoin(sales(spark, [sale()])).coalesce(1)
    table = SalesByFile(spark, str(tmp_path))
    with watched_writes() as writes:
        table.load(union_by_name([store(duplicates_df, "part")] * 3))
    assert writes == [AS_READ]
    assert values(table.table.files(), "row_count") == {60_000: 3}


@pytest.mark.parametrize(
    ("names", "expected"), [("abc", AS_READ), (MANY_FILE_NAMES, SHUFFLED_AND_SORTED)]
)
def test_listed_files_are_treated_as_read_by_one_task(spark, tmp_path, names, expected):
    delivery_df = make_partitioned_df(spark, records, record, [names])
    file_list_df = delivery_df.select("source_file").repartition(4)
    with watched_writes() as writes:
        SalesByFile(spark, str(tmp_path)).reload(
            delivery_df, regions(spark), file_list_df
        )
    assert writes == [expected]


def test_reload_handles_missing_file_names_duplicates_and_empty_deliveries(
    spark, tmp_path, at_both_sizes
):
    table = SalesByFile(spark, str(tmp_path))
    regions_df = regions(spark)
    table.load(make_partitioned_df(spark, sales, sale, [[]]))
    table.load(make_partitioned_df(spark, sales, sale, [[None, "", "a", "b"] * 2]))
    resent_records = [record(source_file=name, price="7") for name in (None, None, "")]
    delivery_df = records(spark, [*resent_records, record(source_file="a", area=None)])

    assert table.reload(
        store(delivery_df.coalesce(1), "delivery"), regions_df
    ) == ReloadReport(6, 3)
    assert table.reload(
        make_partitioned_df(spark, records, record, [[]]), regions_df
    ) == ReloadReport(0, 0)
    actual = values(table.read(), "source_file", "price")
    assert actual == {(None, 7.0): 2, ("", 7.0): 1, ("b", 1000.0): 2}
