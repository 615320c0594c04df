"""Test that every query with a reference SQL statement returns the same rows as that statement."""

import pytest

from deedlens.named_queries import QUERIES
from deedlens.statements import SqlStatementRegistry
from tests.comparison import assert_same_rows, run_sql

STATEMENTS = SqlStatementRegistry()
QUERIES_WITH_SQL = [name for name in QUERIES if name in STATEMENTS]
QUERIES_WITH_FIXED_ROWS = {"approx_load_profile", "describe_published_tables"}
QUERIES_WITH_LARGE_SCALE_PATHS = [
    "clean_sales",
    "comparable_sale_values",
    "deal_size_trends",
    "emerging_districts",
    "export_marts_csv",
    "growth_rank_history",
    "market_drilldown",
    "pooled_median_trend",
    "price_distribution",
    "price_trend",
    "repeated_references",
    "unit_price_outliers",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(spark, request, name, tables):
    input_dir = request.getfixturevalue(tables)
    assert_same_rows(
        QUERIES[name](spark, input_dir), run_sql(STATEMENTS.get(name), input_dir)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_LARGE_SCALE_PATHS)
def test_large_scale_code_paths_match_reference_sql(
    spark, awkward_dir, as_if_huge, name
):
    assert_same_rows(
        QUERIES[name](spark, awkward_dir), run_sql(STATEMENTS.get(name), awkward_dir)
    )


@pytest.mark.parametrize(
    "name", sorted(set(QUERIES) - set(QUERIES_WITH_SQL) - QUERIES_WITH_FIXED_ROWS)
)
def test_queries_without_sql_return_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
