"""Test that audits and breakdowns detect patterns injected into the input data."""

from collections import Counter
from itertools import combinations

import pytest

from deedlens.plans.analysis.change import growth_confidence, value_change_breakdown
from deedlens.plans.analysis.prices import deal_size_changes, unit_price_outliers
from deedlens.plans.marts.growth import yearly_stats
from deedlens.plans.marts.queries import staged_sales
from deedlens.plans.marts.queries import staged_sales
from deedlens.plans.quality import deliveries
from deedlens.plans.quality.files import find_overlapping_files
from tests.builders import COMMERCIAL, sale, sales, make_staged_sales, values


def test_same_growth_rate_is_significant_only_with_large_base(spark):
    rows = []
    for city, base_count in (("small", 10), ("large", 400)):
        rows += [sale(city=city)] * base_count + [sale("2022-01-01", city=city)] * (
            base_count * 3 // 2
        )
    confidence_df = growth_confidence(
        yearly_stats(make_staged_sales(spark, rows), medians=())
    )
    assert set(values(confidence_df, "city", "transaction_cagr", "verdict")) == {
        ("small", 0.2247, "unclear"),
        ("large", 0.2247, "growing"),
    }


def test_breakdown_attributes_doubled_value_to_the_correct_driver(spark):
    rows_by_driver = {
        "sales": [sale("2021-01-01")] * 2,
        "mix": [sale("2021-01-01", price=2000.0, property_classification=COMMERCIAL)],
        "area": [sale("2021-01-01", price=2000.0, area=200.0)],
        "unit_price": [sale("2021-01-01", price=2000.0)],
    }
    rows = [
        row | {"region_en": driver}
        for driver, next_year_rows in rows_by_driver.items()
        for row in [sale(), *next_year_rows]
    ]
    breakdown = value_change_breakdown(make_staged_sales(spark, rows)).collect()
    assert len(breakdown) == len(rows_by_driver)
    for row in breakdown:
        effects = {driver: row[f"{driver}_effect"] for driver in rows_by_driver}
        assert effects == pytest.approx(
            {driver: float(driver == row.region_en) for driver in rows_by_driver}
        )


def test_breakdown_effects_sum_to_total_change(spark, awkward_dir):
    breakdown_pdf = value_change_breakdown(staged_sales(spark, awkward_dir)).toPandas()
    relative_change = breakdown_pdf.total_value / breakdown_pdf.previous_value - 1
    assert list(breakdown_pdf.filter(like="_effect").sum(axis=1)) == pytest.approx(
        list(relative_change)
    )


def test_file_loaded_twice_doubles_quarterly_totals(spark):
    rows = [
        sale(price=price, source_file=file)
        for price in (1.0, 2.0)
        for file in ("a", "b")
    ]
    impact_df = deliveries.duplicate_sales_impact(make_staged_sales(spark, rows))
    assert impact_df.collect() == [("North", 2020, 1, 4, 2, 6.0, 3.0, 1.0)]


def test_latest_quarter_estimate_uses_historical_late_arrival_rate(spark):
    def make_reported_sales(day, report_quarter, prices):
        return [
            sale(day, price=float(price), source_file=f"2020-Q{report_quarter}")
            for price in prices
        ]

    rows = make_reported_sales("2020-01-01", 1, range(1, 11)) + make_reported_sales(
        "2020-01-01", 2, range(1, 13)
    )
    rows += make_reported_sales("2020-04-01", 2, range(1, 31))
    rows += [sale(price=77.0, source_file="Deed-Sales-2052-Q1-001.csv")]
    assert set(
        values(deliveries.estimate_unreported_sales(make_staged_sales(spark, rows)))
    ) == {
        ("North", 202001, 12, 10, 0.0),
        ("North", 202002, 30, 30, 6.0),
    }


def test_unreported_sales_estimate_beats_zero_baseline_in_backtest(spark, data_dir):
    sales_df = staged_sales(spark, data_dir)
    join_keys = ["region_en", "year_quarter"]
    final_df = deliveries.estimate_unreported_sales(sales_df).selectExpr(
        *join_keys, "reported_sales AS final_sales"
    )
    backtest_df = deliveries.estimate_unreported_sales(
        sales_df, as_of_quarter=202402
    ).join(final_df, join_keys)
    [(estimated, actual)] = backtest_df.selectExpr(
        "sum(outstanding_sales)", "sum(final_sales - reported_sales)"
    ).collect()
    assert abs(estimated - actual) < 0.5 * actual


def test_swapped_price_and_area_are_detected_as_drift(spark):
    incoming_rows = [
        sale(source_file="good"),
        sale(source_file="swapped", price=100.0, area=1000.0),
    ]
    drift_df = deliveries.delivery_drift(
        make_staged_sales(spark, incoming_rows), make_staged_sales(spark, [sale()] * 3)
    )
    assert set(
        values(drift_df.where("drift > 0"), "source_file", "aspect", "drift")
    ) == {
        ("swapped", "price", 1.0),
        ("swapped", "area", 1.0),
    }


def test_nominal_prices_and_unit_price_overflow_or_underflow_are_outliers(spark):
    normal_rows = [sale(price=1000.0 + offset) for offset in range(20)]
    outlier_rows = [
        sale(price=1.0),
        sale(price=1e-300, area=1e300),
        sale(price=1e300, area=1e-300),
    ]
    outliers_df = unit_price_outliers(
        make_staged_sales(spark, normal_rows + outlier_rows)
    )
    assert set(values(outliers_df, "price", "side")) == {
        (1.0, "low"),
        (1e-300, "low"),
        (1e300, "high"),
    }


def test_equal_unit_prices_are_never_outliers(spark):
    rows = [sale()] * 200 + [
        sale(price=10.0 * area, area=float(area)) for area in range(1, 50)
    ]
    assert unit_price_outliers(make_staged_sales(spark, rows)).collect() == []


def test_qoq_change_is_null_when_previous_unit_price_underflows(spark):
    rows = [sale(price=1e-300, area=1e300), sale("2020-04-01")]
    assert values(
        deal_size_changes(make_staged_sales(spark, rows)), "unit_price_qoq"
    ) == {None: 2}


def test_sale_shared_by_many_files_yields_each_file_pair_once(spark):
    file_names = [f"file {index:03}" for index in range(150)]
    pairs_df = find_overlapping_files(
        sales(spark, [sale(source_file=name) for name in file_names * 2])
    )
    assert values(pairs_df) == Counter(
        (*pair, 1, 1, 1, 1.0) for pair in combinations(file_names, 2)
    )
