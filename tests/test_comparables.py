"""Test comparable-sales valuation for consistent results across code paths and few shuffles."""

import random
import statistics
from collections import Counter

import pytest

from deedlens.keys import LOCAL_MARKET_KEY
from deedlens.plans.analysis.comparables import estimate_values_from_comparables
from deedlens.settings import (
    MAX_BROADCAST_BYTES_KEY,
    MAX_GROUP_ROWS_KEY,
    session_settings,
)
from tests.builders import COMMERCIAL, sale, make_staged_sales, values
from tests.physical_plans import count_shuffled_rows


def make_monthly_sales(count, **overrides):
    rng = random.Random(count)
    dates = [
        "2020-10-31",
        "2020-11-01",
        "2020-12-15",
        "2021-01-01",
        "2021-02-28",
        "2021-05-01",
    ]
    return [
        sale(dates[index % len(dates)], price=100.0 * rng.randint(1, 30), area=7.0)
        | overrides
        for index in range(count)
    ]


def compute_expected_valuations(rows):
    def market_key(row):
        return tuple(row[name] for name in LOCAL_MARKET_KEY)

    def month_index(row):
        return row.date_gregorian.year * 12 + row.date_gregorian.month

    eligible_rows = [
        row for row in rows if row.city and row.district and row.date_gregorian
    ]
    for row in rows:
        market_rows = (
            [o for o in eligible_rows if market_key(o) == market_key(row)]
            if row in eligible_rows
            else []
        )
        prices = [
            other.price_per_m2
            for other in market_rows
            if 1 <= month_index(row) - month_index(other) <= 3
        ]
        estimate = row.area * statistics.median(prices) if len(prices) >= 3 else None
        yield (
            *market_key(row),
            row.date_gregorian,
            row.area,
            row.price,
            len(prices),
            estimate,
        )


@pytest.mark.parametrize("group_limit", ["100000", "40", "20"])
def test_edge_case_valuations_match_brute_force_for_small_and_large_markets(
    spark, group_limit
):
    edge_cases = [
        {"region_en": None},
        {"city": None},
        {"district": ""},
        {"date_gregorian": None},
        {"property_classification": None},
        {"property_classification": COMMERCIAL, "price": 1e308, "area": 1e-9},
    ]
    rows = [
        row
        for count, location in ((60, "Aston"), (9, "Bray"))
        for overrides in ({}, *edge_cases)
        for row in make_monthly_sales(
            count, **{"city": location, "district": location, **overrides}
        )
    ]
    sales_df = make_staged_sales(
        spark, [*rows, *make_monthly_sales(7, city="Cray") * 2, sale(None)]
    )
    with session_settings(spark, {MAX_GROUP_ROWS_KEY: group_limit}):
        assert values(estimate_values_from_comparables(sales_df)) == Counter(
            compute_expected_valuations(sales_df.collect())
        )


def test_empty_input_returns_no_valuations(spark):
    assert estimate_values_from_comparables(make_staged_sales(spark, [])).isEmpty()


def test_small_markets_are_shuffled_once_without_rate_lookup_join(spark):
    rows = [
        row for district in "abcde" for row in make_monthly_sales(12, district=district)
    ]
    no_broadcast_conf = {
        MAX_BROADCAST_BYTES_KEY: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, no_broadcast_conf):
        valuations_df = estimate_values_from_comparables(make_staged_sales(spark, rows))
        assert (
            len(valuations_df.collect())
            == count_shuffled_rows(valuations_df)
            == len(rows)
        )


def test_skewed_market_is_not_shuffled_to_one_task_even_with_null_key(spark):
    small_market_rows = make_monthly_sales(12, city="Bray")
    rows = [
        *make_monthly_sales(60),
        *make_monthly_sales(60, district=None),
        *small_market_rows,
    ]
    with session_settings(spark, {MAX_GROUP_ROWS_KEY: "40"}):
        valuations_df = estimate_values_from_comparables(make_staged_sales(spark, rows))
    assert len(valuations_df.collect()) == len(rows)
    assert count_shuffled_rows(valuations_df) == len(small_market_rows)
