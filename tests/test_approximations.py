"""Test that sketch-based estimates stay within their error bounds of the exact results."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, length

from deedlens.plans.analysis.activity import approx_top_districts
from deedlens.plans.analysis.prices import approximate_deal_sizes
from deedlens.plans.dashboard.pooled import QUARTILES, PriceSketches
from deedlens.plans.dashboard.selection import resolve_selected_regions
from deedlens.plans.marts.queries import staged_sales
from deedlens.plans.quality.profiles import (
    APPROX_DISTINCT_COLUMNS,
    estimate_delivery_profile,
)
from deedlens.sources.tables import read_table
from tests.builders import sale, make_staged_sales, values


@pytest.fixture(scope="module")
def crowded(spark, awkward_dir):
    """Edge-case sales plus one market whose sales and districts exceed every sketch's capacity."""
    rng = random.Random(6)
    rows = [
        sale(
            price=rng.choice([5e4, *(rng.lognormvariate(11, 2) for _ in range(4))]),
            area=rng.paretovariate(1),
            district=rng.choice(
                [f"rare {index}", f"common {int(rng.expovariate(0.03))}"]
            ),
        )
        for index in range(60000)
    ]
    return (
        staged_sales(spark, awkward_dir)
        .unionByName(make_staged_sales(spark, rows))
        .checkpoint()
    )


def is_within_rank_error(estimate, exact_values, quantile, rank_error):
    sorted_values = sorted(exact_values)
    count = len(exact_values)
    min_rank = min(max(math.floor((quantile - rank_error) * count), 1), count)
    max_rank = min(math.ceil((quantile + rank_error) * count + 1), count)
    return sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approximate_medians_are_within_one_percent_rank_error(crowded):
    groups = defaultdict(list)
    for row in (
        crowded.filter(col("classification_en") != "Other").toArrow().to_pylist()
    ):
        key = (
            row["year_quarter"],
            row["region_en"],
            row["region_ar"],
            row["classification_en"],
        )
        groups[key].append(row)

    actual = {row[:4]: row for row in approximate_deal_sizes(crowded).collect()}

    assert {key: row.transaction_count for key, row in actual.items()} == {
        key: len(rows) for key, rows in groups.items()
    }
    for key, rows in groups.items():
        for name in ("price", "area", "price_per_m2"):
            assert is_within_rank_error(
                actual[key][f"median_{name}"], [r[name] for r in rows], 0.5, 0.01
            )


def test_merged_quartiles_are_within_two_percent_rank_error(
    spark, crowded, awkward_dir, tmp_path
):
    selections_df = read_table(spark, awkward_dir, "report_selections")
    prices_by_group = defaultdict(list)
    selected_sales_df = crowded.join(
        resolve_selected_regions(selections_df, crowded), "region_en"
    )
    for row in selected_sales_df.toArrow().to_pylist():
        if row["year_list"] is None or row["year"] in row["year_list"]:
            prices_by_group[row["selection_id"], row["classification_en"]].append(
                row["price"]
            )

    PriceSketches(spark, str(tmp_path)).rebuild(crowded)
    sketch_store = PriceSketches(spark, str(tmp_path))
    actual = {row[:2]: row for row in sketch_store.quartiles(selections_df).collect()}

    assert max(values(sketch_store.sketches.read().select(length("sketch")))) < 30_000
    assert actual.keys() == prices_by_group.keys()
    for key, prices in prices_by_group.items():
        assert actual[key].transaction_count == len(prices)
        assert actual[key].p25 <= actual[key].p50 <= actual[key].p75
        assert all(
            is_within_rank_error(actual[key][name], prices, quantile, 0.02)
            for name, quantile in QUARTILES.items()
        )


def test_top_districts_include_all_heavy_hitters_with_bounded_count_error(crowded):
    located_sales_df = crowded.filter((col("city") != "") & (col("district") != ""))
    exact_counts = values(located_sales_df, "year", "region_en", "city", "district")
    year_totals = values(located_sales_df, "year")

    actual = {row[:4]: row for row in approx_top_districts(crowded).collect()}

    assert {
        key
        for key, count in exact_counts.items()
        if count >= 0.005 * year_totals[key[0]]
    } <= actual.keys()
    for key, row in actual.items():
        assert row.year_transactions == year_totals[row.year]
        assert exact_counts[key] >= 0.004 * row.year_transactions
        assert (
            abs(row.estimated_transactions - exact_counts[key])
            <= 0.001 * row.year_transactions
        )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
def test_approximate_distinct_counts_are_within_five_percent(spark, request, tables):
    records_df = read_table(spark, request.getfixturevalue(tables), "standard_extracts")
    rows = records_df.toArrow().to_pylist()

    profiles = estimate_delivery_profile(records_df).collect()

    expected_files = {None, *(row["source_file"] for row in rows)}
    assert Counter(profile.source_file for profile in profiles) == Counter(
        expected_files
    )
    for profile in profiles:
        profiled_rows = [
            row for row in rows if profile.source_file in (None, row["source_file"])
        ]
        assert profile.row_count == len(profiled_rows)
        for name, column in APPROX_DISTINCT_COLUMNS.items():
            exact_count = len({row[column] for row in profiled_rows} - {None})
            assert profile[name] == pytest.approx(exact_count, rel=0.05)
