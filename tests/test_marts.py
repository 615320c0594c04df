"""Test mart and dashboard business rules against hand-computed expected results."""

import math

from deedlens.plans.dashboard import tiles
from deedlens.plans.dashboard.pooled import pooled_median_trend
from deedlens.plans.dashboard.selection import Selection, resolve_selected_regions
from deedlens.plans.marts import growth
from deedlens.plans.marts.deal_size import deal_size_trends
from deedlens.plans.marts.definitions import MARTS
from deedlens.plans.marts.seasonal import seasonal_patterns
from deedlens.plans.quality.warehouse import period_coverage, reconcile_marts
from deedlens.schemas import CITY_NAMES
from tests.builders import (
    NORTH,
    RESIDENTIAL,
    SOUTH,
    sale,
    sales,
    make_staged_sales,
    table,
    values,
)

SOUTH_REGION_FIELDS = {"region_en": "South", "region_ar": SOUTH}


def make_city_history(city, counts_by_year, **overrides):
    return [
        sale(f"{year}-06-01", city=city, **overrides)
        for year, count in counts_by_year.items()
        for _ in range(count)
    ]


def test_staging_keeps_only_valid_dated_sales(spark):
    invalid_rows = [
        sale(**{column: value})
        for column in ("price", "area")
        for value in (0, -1, math.nan, math.inf)
    ]
    valid_rows = [
        sale(property_classification=name)
        for name in (RESIDENTIAL, RESIDENTIAL + " ", None)
    ]
    staged_df = make_staged_sales(spark, [*invalid_rows, sale(None), *valid_rows])
    assert values(staged_df, "classification_en", "price_per_m2") == {
        ("Residential", 10.0): 1,
        ("Other", 10.0): 2,
    }


def test_marts_match_declared_schemas(spark):
    for mart in MARTS:
        mart_df = mart.build(make_staged_sales(spark, [sale()]))
        assert mart_df.schema.simpleString() == mart.schema.simpleString()


def test_seasonal_metrics_count_rows_not_properties(spark):
    rows = [
        sale(price=price, area=2.0, property_count=9) for price in (1.0, 2.0, 3.0, 10.0)
    ]
    mart_df = seasonal_patterns(make_staged_sales(spark, rows))
    assert mart_df.collect() == [(2020, 1, "North", NORTH, 4, 16.0, 2.5, 1.25, 4.0)]


def test_deal_sizes_are_rounded_and_exclude_other_classifications(spark):
    rows = [
        sale(price=2.0, area=0.2),
        sale(price=3.0, area=0.3),
        sale(property_classification="x"),
    ]
    [row] = deal_size_trends(make_staged_sales(spark, rows)).collect()
    assert row[-7:] == (2, 3.0, 0.3, 10.0, 3.0, 0.3, 5.0)


def test_city_ranking_eligibility(spark):
    staged_df = make_staged_sales(
        spark,
        make_city_history("gap", {2020: 10, 2022: 40})
        + make_city_history("fading", {2020: 16, 2024: 1})
        + make_city_history("brief", {2020: 50, 2021: 50})
        + make_city_history("late bloomer", {2020: 9, 2021: 100, 2023: 100})
        + make_city_history(None, {2020: 10, 2022: 10}),
    )
    assert dict(
        values(
            growth.evaluate_eligibility(growth.yearly_stats(staged_df)),
            "city",
            "status",
        ).keys()
    ) == {
        "gap": "ranked",
        "fading": "ranked",
        "brief": "short_span",
        "late bloomer": "small_base",
        None: "no_city",
    }
    ranked_df = growth.emerging_cities(staged_df)
    assert set(
        values(ranked_df, "city", "year_span", "transaction_cagr", "growth_rank")
    ) == {
        ("gap", 2, 1.0, 1),
        ("fading", 4, -0.5, 2),
    }
    assert growth.emerging_cities(staged_df, growth.GrowthRules(1, 1)).count() == 4


def test_ranking_uses_higher_precision_cagr_and_breaks_ties_by_name(spark):
    rows = (
        make_city_history("z higher", {2020: 400, 2025: 401})
        + make_city_history("a lower", {2020: 401, 2025: 402})
        + make_city_history("tie", {2020: 30, 2025: 9}, **SOUTH_REGION_FIELDS)
        + make_city_history("tie", {2020: 10, 2025: 3})
    )
    ranked_rows = (
        growth.emerging_cities(make_staged_sales(spark, rows))
        .orderBy("growth_rank")
        .collect()
    )
    assert ranked_rows[0].transaction_cagr == ranked_rows[1].transaction_cagr
    assert [(row.city, row.region_en) for row in ranked_rows] == [
        ("z higher", "North"),
        ("a lower", "North"),
        ("tie", "North"),
        ("tie", "South"),
    ]


def test_resolve_selected_regions(spark):
    sales_df = sales(
        spark,
        [sale(), sale(**SOUTH_REGION_FIELDS), sale(region_en="Unknown", region_ar="?")],
    )

    def get_selected_regions(*selection_args):
        selected_df = resolve_selected_regions(
            Selection(*selection_args).as_table(spark), sales_df
        )
        return sorted(row.region_en for row in selected_df.collect())

    assert get_selected_regions() == ["North", "South", "Unknown"]
    assert get_selected_regions("en", []) == []
    assert get_selected_regions("en", ["South", "South", "north", NORTH]) == ["South"]
    assert get_selected_regions("ar", [NORTH, "North", "?"]) == ["North", "Unknown"]


def test_heatmap_skips_missing_years_and_zero_fills_missing_quarters(spark):
    rows = (
        [sale("2020-01-01")] * 3 + [sale("2021-01-01")] * 2 + [sale("2021-05-01")] * 4
    )
    mart_df = seasonal_patterns(make_staged_sales(spark, rows))
    heatmap_df = tiles.seasonal_heatmap(
        mart_df, resolve_selected_regions(Selection("ar").as_table(spark), mart_df)
    )
    assert heatmap_df.collect() == [(1, NORTH, 2.5, 4.0, 0.0, 0.0, 2, 4, 0, 0)]


def test_leaderboard_preserves_nationwide_ranks(spark):
    rows = make_city_history("first", {2020: 10, 2022: 90})
    for index in range(7):
        rows += make_city_history(
            f"city {index}", {2020: 10, 2022: 40 - index}, **SOUTH_REGION_FIELDS
        )
    mart_df = growth.emerging_cities(make_staged_sales(spark, rows))
    selected_df = resolve_selected_regions(
        Selection(regions=["South"], top_n=1).as_table(spark), mart_df
    )
    city_names_df = table(spark, [{"city": "city 0", "city_en": "Zero"}], CITY_NAMES)

    leaderboard = (
        tiles.growth_leaderboard(mart_df, selected_df, city_names_df)
        .orderBy("list_position")
        .collect()
    )

    assert [row.growth_rank for row in leaderboard] == [2, 3, 4, 5, 6]
    assert [row.city_display for row in leaderboard[:2]] == ["Zero", "city 1"]
    assert leaderboard[0].cagr_pct == 100.0


def test_tile_median_differs_from_pooled_median(spark):
    staged_df = make_staged_sales(
        spark, [sale(price=1.0)] * 3 + [sale(price=101.0, **SOUTH_REGION_FIELDS)]
    )
    [row] = pooled_median_trend(staged_df, Selection().as_table(spark)).collect()
    assert (row.tile_median_price, row.pooled_median_price) == (51.0, 1.0)


def test_coverage_flags_missing_and_doubled_quarters(spark):
    counts_by_date = {
        "2020-07-01": 4,
        "2020-10-01": 8,
        "2021-04-01": 4,
        "2021-07-01": 1,
    }
    coverage_df = period_coverage(
        make_staged_sales(
            spark, [sale(d) for d, n in counts_by_date.items() for _ in range(n)]
        )
    )
    statuses = [row.status for row in coverage_df.orderBy("year_quarter").collect()]
    assert statuses == ["ok", "high", "missing", "ok", "low"]


def test_reconciliation_detects_stale_mart(spark):
    old_rows = [sale("2020-01-01"), sale("2021-01-01"), sale(None)]
    new_rows = [sale("2021-01-01")]
    current_df = seasonal_patterns(make_staged_sales(spark, old_rows + new_rows))
    stale_df = deal_size_trends(make_staged_sales(spark, old_rows))
    reconciliation_df = reconcile_marts(
        sales(spark, old_rows + new_rows), current_df, stale_df
    )
    assert set(values(reconciliation_df, "year", "balanced")) == {
        (2020, True),
        (2021, False),
        (None, True),
    }
