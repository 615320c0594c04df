"""Edge-case tests for each named query, with hand-computed expected results.

The malformed records are synthetic test data.
"""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from deedlens.named_queries import QUERIES
from deedlens.sources.tables import TABLE_SCHEMAS, get_table_path
from tests.builders import (
    ALIAS_LINES,
    COMMERCIAL,
    NORTH,
    RESIDENTIAL,
    SOUTH,
    make_alias_rows,
    make_arrow_table,
    extract_lines,
    add_row_ids,
    record,
    sale,
    values,
)

SOUTH_REGION_FIELDS = {"region_en": "South", "region_ar": SOUTH}


@pytest.fixture
def query(spark, tmp_path):
    def run_query(name, sales=(), **tables):
        input_tables = {
            "warehouse_deeds": list(sales),
            "region_aliases": make_alias_rows(ALIAS_LINES),
        } | tables
        for table_name, schema in TABLE_SCHEMAS.items():
            arrow_table = make_arrow_table(input_tables.get(table_name, []), schema)
            pq.write_table(arrow_table, get_table_path(str(tmp_path), table_name))
        return QUERIES[name](spark, str(tmp_path))

    return run_query


def rows(df, *columns):
    row_counts = values(df, *columns)
    assert set(row_counts.values()) <= {1}
    return set(row_counts)


def make_yearly_sales(counts_by_year, **overrides):
    return [
        sale(f"{year}-01-15", **overrides)
        for year, count in counts_by_year.items()
        for _ in range(count)
    ]


def make_selection(selection_id, lang="en", regions=None, years=None):
    return {
        "selection_id": selection_id,
        "lang": lang,
        "region_list": regions,
        "year_list": years,
    }


def test_filter_options_sort_nulls_last_and_years_numerically(query):
    sales = [
        sale(),
        sale(region_ar=None),
        sale("0999-01-01", region_en="Unknown", region_ar="?"),
    ]
    assert rows(query("filter_domains", sales)) == {
        ("region", 1, "North", NORTH),
        ("region", 2, "North", None),
        ("region", 3, "Unknown", "?"),
        ("year", 1, "999", None),
        ("year", 2, "2020", None),
    }


def test_selection_counts_selected_years_and_one_spelling_selects_all_unknown_regions(
    query,
):
    sales = make_yearly_sales({2020: 2, 2021: 3}) + [
        sale(region_en="Unknown", region_ar=n) for n in "xy"
    ]
    selections = [
        make_selection(1, "ar", [NORTH, NORTH, None], [2021, 2021]),
        make_selection(2, "ar", ["x"]),
        make_selection(3, "en", [NORTH, " North"]),
        make_selection(4, years=[]),
        make_selection(5, regions=[]),
    ]
    assert rows(query("translate_selection", sales, report_selections=selections)) == {
        (1, "North", 3),
        (2, "Unknown", 2),
        (4, "North", 0),
        (4, "Unknown", 0),
    }


def test_city_transliteration_requires_exact_match(query):
    sales = [
        sale(),
        sale(**SOUTH_REGION_FIELDS),
        sale(city="Aston "),
        sale(city=""),
        sale(city=None),
    ]
    city_names = [
        {"city": "Aston", "city_en": "Latin"},
        {"city": "Unsold", "city_en": "Other"},
    ]
    assert rows(query("transliterate_city", sales, city_names=city_names)) == {
        ("Aston", "Latin", True, 2),
        ("Aston ", "Aston ", False, 1),
        ("", "", False, 1),
    }


def test_shortlist_requires_growth_and_picks_earliest_low_volume_quarter(query):
    sales = make_yearly_sales({2020: 10, 2022: 40}) + make_yearly_sales(
        {2020: 10, 2022: 10}, city="Flat"
    )
    sales += [
        sale(day, price=500.0, area=200.0) for day in ("2021-08-01", "2021-11-01")
    ]
    sales += make_yearly_sales({2020: 10, 2022: 90}, region_en="Unknown")
    assert rows(query("investment_shortlist", sales)) == {
        (2, "Aston", "Aston", "North", 1.0, 3, 2.0, 0.5)
    }


def test_area_tile_uses_median_of_rounded_regional_medians(query):
    sales = [sale(area=1.04)] * 9 + [
        sale(area=2.46, **SOUTH_REGION_FIELDS),
        sale(quarter=None),
    ]
    tile_df = query(
        "area_trend", sales, report_selections=[make_selection(1, "ar", years=[1999])]
    )
    assert rows(tile_df) == {(1, 2020, 1, "2020-Q1", RESIDENTIAL, 10, 1.75)}


def test_district_ranking_requires_ten_sales_two_year_span_and_name(query):
    sales = make_yearly_sales({2020: 10, 2022: 40}, city="Bray") + make_yearly_sales(
        {2020: 9, 2022: 9}, district="Nine"
    )
    sales += make_yearly_sales({2020: 10, 2021: 10}, district="Short")
    for district in ("b", "a", "", None):
        sales += make_yearly_sales({2020: 10, 2022: 10}, district=district)
    ranked_df = query("emerging_districts", sales)
    assert rows(
        ranked_df, "district", "transaction_cagr", "growth_rank", "rank_in_city"
    ) == {
        ("Mill", 1.0, 1, 1),
        ("a", 0.0, 2, 1),
        ("b", 0.0, 3, 2),
    }


def test_previous_rank_uses_only_the_preceding_calendar_year(query):
    sales = make_yearly_sales({2020: 10, 2022: 20}, region_ar=None)
    sales += make_yearly_sales({2020: 10, 2022: 10, 2023: 80, 2025: 10}, city="Bray")
    history_df = query("growth_rank_history", sales)
    assert rows(history_df, "as_of_year", "city", "growth_rank", "previous_rank") == {
        (2022, "Aston", 1, None),
        (2022, "Bray", 2, None),
        (2023, "Aston", 2, 1),
        (2023, "Bray", 1, 2),
        (2025, "Aston", 1, None),
        (2025, "Bray", 2, None),
    }


def test_staging_checks_count_sales_and_mart_checks_count_groups(query):
    sales = [sale(region_en=None)] * 3 + [
        sale(quarter=5),
        sale(quarter=None),
        sale(price=0.0),
    ]
    report_df = query("quality_report", sales)
    assert report_df.count() == 13
    assert rows(report_df.filter("NOT passed").drop("passed")) == {
        ("staged_sales", "region_en", "not_null", 5, 3),
        ("seasonal_patterns", "region_en", "not_null", 3, 1),
        ("seasonal_patterns", "quarter", "not_null", 3, 1),
        ("seasonal_patterns", "quarter", "accepted_values", 3, 1),
    }


def test_not_null_check_accepts_empty_strings_and_nan(query):
    report_df = query(
        "check_not_null", [sale(city="", price=float("nan")), sale(district=None)]
    )
    assert rows(report_df.filter("NOT passed")) == {
        ("district", 2, 1, False),
        ("property_type", 2, 2, False),
    }


def test_accepted_values_check_flags_padded_and_unlisted_values_but_not_nulls(query):
    padded = f"{RESIDENTIAL} "
    sales = [sale(property_classification=padded, source_file=name) for name in "aab"]
    sales += [
        sale(quarter=0, region_en="Unknown"),
        sale(None, property_classification=None),
    ]
    assert rows(query("check_accepted_values", [*sales, sale(quarter=4)])) == {
        ("property_classification", padded, 3, 2),
        ("quarter", "0", 1, 1),
        ("region_en", "Unknown", 1, 1),
    }


def test_header_is_read_from_lowest_line_number(query):
    columns_by_file = {
        "Deed-Sales-a.csv": ["price", "note", "date_gregorian", "area"],
        "Deed-Sales-2023-Q1.csv": ["area"],
        "deed-sales-b.csv": ["area"],
    }
    lines = [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, columns in columns_by_file.items()
        for line_no, text in (
            (7, "x"),
            (-1, f"\N{BOM}{extract_lines(name, [], columns)[0]}"),
        )
    ]
    report_df = query("layout_drift_report", extract_lines=lines)
    assert rows(report_df.drop("file_name", "missing_columns")) == {
        ("standard", True, 4, "price,date_gregorian,area", "note", True),
        ("alternate", True, 1, "area", "", False),
        ("skipped", None, None, None, None, None),
    }


def test_reporting_lag_crosses_year_boundaries_and_can_be_negative(query):
    sale_dates = ["2020-12-31", "2020-10-01", "2021-04-01", None]
    sales = [sale(day, source_file="2021-Q5-2021-Q1-2022-Q2") for day in sale_dates]
    assert rows(query("late_sales_by_file", sales).drop("source_file")) == {
        (202101, 202004, 1, 2, 0.5),
        (202101, 202102, -1, 1, 0.25),
        (202101, None, None, 1, 0.25),
    }


def test_duplicate_references_are_compared_after_parsing(query):
    ref_prices = [
        ("1", "1,000"),
        (" 1", "1000"),
        ("2", "x"),
        ("2", "y"),
        ("3", "1"),
        ("03", "1"),
    ]
    standard_records = [
        record(transaction_ref=ref, price=price, source_file="a")
        for ref, price in ref_prices
    ]
    alternate_records = [
        record(transaction_ref=ref, source_file="B") for ref in ("3", " ", " ")
    ]
    tables = {
        "standard_extracts": add_row_ids(standard_records),
        "alternate_extracts": add_row_ids(alternate_records),
    }
    assert rows(query("repeated_references", **tables)) == {
        ("1", 2, 1, "a", "a", 1, "copy"),
        ("2", 2, 1, "a", "a", 1, "copy"),
        ("3", 2, 2, "B", "a", 2, "conflict"),
    }


def test_supplied_unit_price_mismatch_must_exceed_both_tolerances(query):
    price_pairs = [
        ("10000", "100.99"),
        ("10000", "101.01"),
        ("10", "0.109"),
        ("10", "0.111"),
    ]
    price_pairs += [("10", "?"), ("0", "5")]
    raw_records = add_row_ids(
        [
            record(price=price, price_per_m2_original=unit_price)
            for price, unit_price in price_pairs
        ]
    )
    findings_df = query("supplied_unit_price_check", alternate_extracts=raw_records)
    assert rows(findings_df, "row_id", "finding") == {
        (2, "mismatch"),
        (4, "mismatch"),
        (5, "missing"),
    }


def test_benchmark_requires_five_sales_in_a_strictly_earlier_quarter(query):
    sales = (
        [sale("2018-01-01")] * 5
        + [sale("2019-10-01", price=9.0)] * 4
        + [sale(price=7.0)] * 5
    )
    raw_records = [record(price=price) for price in ("5001", "4999", "201", "199")]
    raw_records.append(record(price="1", property_classification=COMMERCIAL))
    flagged_df = query(
        "screen_incoming_prices", sales, standard_extracts=add_row_ids(raw_records)
    )
    assert rows(
        flagged_df, "row_id", "benchmark_quarter", "benchmark_price_per_m2"
    ) == {
        (1, 201801, 10.0),
        (4, 201801, 10.0),
    }


def test_tied_quarters_all_rank_best_and_exact_25_percent_share_does_not_outperform(
    query,
):
    months_by_year = {
        2020: [1, 4, 7, 10],
        2021: [1, 1, 1, 4, 4, 4, 7, 10],
        2022: [10] * 9,
    }
    sales = [
        sale(f"{year}-{month:02}-01")
        for year, months in months_by_year.items()
        for month in months
    ]
    assert rows(query("quarter_outperformance", sales).drop("region_en")) == {
        (1, 2, 1, 2, 1.25),
        (2, 2, 1, 2, 1.25),
        (3, 2, 0, 1, 0.75),
        (4, 2, 0, 1, 0.75),
    }


def test_rolling_windows_include_day_89_and_exclude_day_90(query):
    as_of_date = date(2023, 6, 30)
    sales = [
        sale(str(as_of_date - timedelta(days)))
        for days in (0, 0, 89, 90, 364, 365, 454, 455)
    ]
    activity_df = query("rolling_city_activity", sales).filter(
        f"sale_date = '{as_of_date}'"
    )
    assert rows(activity_df) == {("North", "Aston", as_of_date, 2, 3, 3000.0, 2, 1.5)}


def test_drilldown_distinguishes_null_keys_from_subtotals(query):
    sales = [sale(price=100.0), sale(price=300.0, city=None, district=None)]
    assert rows(query("market_drilldown", sales).drop("year", "region_en")) == {
        ("nation", None, None, 2, 400.0, 2.0, None),
        ("region", None, None, 2, 400.0, 2.0, 1.0),
        ("city", "Aston", None, 1, 100.0, 1.0, 0.25),
        ("city", None, None, 1, 300.0, 3.0, 0.75),
        ("district", "Aston", "Mill", 1, 100.0, 1.0, 1.0),
        ("district", None, None, 1, 300.0, 3.0, 1.0),
    }


def test_top_decile_size_rounds_up_and_excludes_extra_ties(query):
    sales = [
        sale(price=float(price)) for price in (1, 2, 3, 4, 5, 6, 7, 12, 20, 20, 20)
    ]
    assert rows(query("price_distribution", sales)) == {
        (2020, "North", "Residential", 11, 2.0, 3.5, 6.0, 16.0, 20.0, 0.4)
    }


def test_comparables_use_three_month_lookback(query, at_both_sizes):
    prices_by_date = {
        "2020-12-31": 9e6,
        "2021-01-01": 100.0,
        "2021-02-01": 200.0,
        "2021-03-31": 600.0,
    }
    sales = [sale(day, price=price) for day, price in prices_by_date.items()]
    sales += [sale("2021-04-30", area=10.0), sale("2021-04-30", district="")]
    estimates_df = query("comparable_sale_values", sales).filter(
        "date_gregorian >= '2021-02-01'"
    )
    assert rows(estimates_df, "comparable_count", "estimated_price") == {
        (2, None),
        (3, 200.0),
        (3, 20.0),
        (0, None),
    }


def test_resales_keep_only_last_record_per_parcel_and_day(query):
    transactions = [
        ("1/1/2023", "100", "7"),
        ("1/1/2023", "200", " 7"),
        ("1/31/2023", "500", "7"),
    ]
    transactions += [
        ("2/1/2023", "0", "7"),
        ("2/2/2023", "9", "07"),
        *[("2/3/2023", "9", " ")] * 2,
    ]
    raw_records = [
        record(date_gregorian=day, price=price, plat="A", parcel=n)
        for day, price, n in transactions
    ]
    resales_df = query("parcel_resales", alternate_extracts=add_row_ids(raw_records))
    assert rows(resales_df, "row_id", "days_held", "price_ratio") == {(3, 30, 2.5)}
