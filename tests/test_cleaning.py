"""Tests for cleaning rules and data repairs. The malformed records are synthetic."""

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql.functions import col, date_format, when, xxhash64

from deedlens.operators.columns import union_by_name
from deedlens.plans.cleaning import date_repair, queries
from deedlens.plans.cleaning.records import clean_sales, get_rejected_records
from deedlens.plans.cleaning.regions import describe_aliases, suggest_aliases
from deedlens.plans.cleaning.spellings import suggest_city_names
from deedlens.sources.layouts import ALTERNATE, STANDARD
from deedlens.sources.tables import read_table
from deedlens.statements import SqlStatementRegistry
from tests.brute_force import find_connected_components, edit_distance
from tests.builders import (
    NORTH,
    SOUTH,
    aliases,
    record,
    records,
    regions,
    sale,
    sales,
    values,
)
from tests.comparison import assert_same_rows, run_sql


def test_clean_sales_normalizes_both_layouts_and_keeps_duplicates(spark):
    raw_df = union_by_name(
        records(spark, [record()] * 2, layout) for layout in (STANDARD, ALTERNATE)
    )
    assert [row.asDict() for row in clean_sales(raw_df, regions(spark)).collect()] == [
        sale()
    ] * 4


def test_canonicalize_uses_last_alias_without_join_fanout(spark, at_both_sizes):
    alias_rows = [
        (SOUTH, "South", "n"),
        (NORTH, "Old", "n"),
        (NORTH, "North", None),
        ("", "X", "blank"),
    ]
    spellings = [" n\t", NORTH, " unlisted ", "blank", None]
    raw_df = records(spark, [record(region_ar=spelling) for spelling in spellings])
    assert values(
        regions(spark, alias_rows).canonicalize(raw_df), "region_ar", "region_en"
    ) == {
        (NORTH, "North"): 2,
        (" unlisted ", "Unknown"): 1,
        ("blank", "Unknown"): 1,
        (None, "Unknown"): 1,
    }


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_describe_aliases_matches_reference_sql(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    actual_df = describe_aliases(read_table(spark, input_dir, "region_aliases"))
    assert_same_rows(
        actual_df, run_sql(SqlStatementRegistry().get("alias_lookup"), input_dir)
    )


def test_records_are_cleaned_or_rejected_with_first_failed_rule(spark):
    records_by_reason = {
        "price_missing": record(price=None, area=None),
        "price_unparsable": record(price=""),
        "price_not_positive": record(price="0", area="x"),
        "area_missing": record(area=None),
        "area_unparsable": record(area="NAN"),
        "area_not_positive": record(area="-1", date_gregorian=None),
        "undated": record(date_gregorian="2020/02/30"),
    }
    raw_df = records(spark, [*records_by_reason.values(), record()])
    assert [
        row.reason for row in get_rejected_records(raw_df).orderBy("row_id").collect()
    ] == list(records_by_reason)
    assert values(clean_sales(raw_df, regions(spark)), "year_quarter") == {
        202001: 1,
        None: 1,
    }


def test_alias_suggestions(spark):
    alias_rows = [
        (NORTH, "North", "north"),
        (SOUTH, "South", "south"),
        (None, None, "nortj"),
    ]
    spellings = ["north", "nortk", " nortk ", "sorth", "faraway", " ", None]
    raw_df = records(spark, [record(region_ar=spelling) for spelling in spellings])
    assert set(values(suggest_aliases(raw_df, aliases(spark, alias_rows)))) == {
        ("nortk", 2, "north", 1, NORTH),
        ("sorth", 1, "north", 1, NORTH),
        ("faraway", 1, None, None, None),
    }


def test_hijri_recovery_uses_most_frequent_date_and_breaks_ties_by_earliest(spark):
    date_pairs = [
        ("2020/01/06", "a"),
        ("2020/01/05", " a"),
        ("x", "a "),
        (None, "b"),
        ("x", ""),
    ]
    raw_df = records(
        spark,
        [
            record(date_gregorian=gregorian, date_hijri=hijri)
            for gregorian, hijri in date_pairs
        ],
    )
    assert set(values(date_repair.recover_from_lunar_dates(raw_df))) == {
        (3, "a", date(2020, 1, 5), 2, 1),
        (4, "b", None, 0, 0),
        (5, None, None, 0, 0),
    }


def test_date_field_order_is_inferred_per_source_file(spark):
    sample_date_by_file = {
        "days": "25/3/2021",
        "months": "3/25/2021",
        "years": "2021/03/25",
        "none": "x",
    }
    unparsed_dates = ["04.05.2021", "04-05-21", "٢٠٢١٠٥٠٤", "2021/02/30", None]
    rows = [
        record(source_file=file, date_gregorian=text)
        for file, sample_date in sample_date_by_file.items()
        for text in (sample_date, "1/2/2021", *unparsed_dates)
    ]
    inferred_rows = date_repair.infer_dates_from_file_order(
        records(spark, rows)
    ).collect()

    dates = {
        (row.source_file, row.raw_date): row.inferred_date for row in inferred_rows
    }
    may, april = date(2021, 5, 4), date(2021, 4, 5)
    assert [dates["days", text] for text in unparsed_dates] == [
        may,
        may,
        may,
        None,
        None,
    ]
    assert [dates["months", text] for text in unparsed_dates] == [
        april,
        april,
        may,
        None,
        None,
    ]
    assert dates["years", "04-05-21"] == date(2004, 5, 21)
    assert dates["none", "04-05-21"] is None
    assert all(
        (row.method == "unresolved") == (row.inferred_date is None)
        for row in inferred_rows
    )


def test_hijri_offset_is_inferred_from_records_in_same_file(spark):
    rows = [
        record(date_gregorian="2024/03/12", date_hijri="1445/09/01"),
        record(date_gregorian="1445/09/10"),
        record(date_gregorian="unknown", date_hijri="1445/09/11"),
    ]
    inferred_df = date_repair.infer_dates_from_file_order(records(spark, rows))
    assert set(values(inferred_df, "inferred_date", "method")) == {
        (date(2024, 3, 21), "lunar_text"),
        (date(2024, 3, 22), "lunar_column"),
    }


def test_held_out_dates_are_inferred(spark, data_dir):
    dates_df = queries.normalize_dates(spark, data_dir)
    ground_truth_df = dates_df.withColumnRenamed("date_gregorian", "true_date")
    is_held_out = xxhash64("row_id") % 10 == 0
    reformatted_date = when(
        col("layout") == STANDARD, date_format("true_date", "yy.MM.dd")
    ).otherwise(date_format("true_date", "M-d-yy"))
    raw_df = queries.read_records(spark, data_dir).join(
        ground_truth_df, ["layout", "row_id"]
    )
    malformed_df = raw_df.withColumn(
        "date_gregorian",
        when(is_held_out, reformatted_date).otherwise(raw_df.date_gregorian),
    )

    inferred_df = date_repair.infer_dates_from_file_order(malformed_df).join(
        ground_truth_df, ["layout", "row_id"]
    )

    results = inferred_df.dropna(subset="true_date").collect()
    assert len(results) > 2000 and all(
        row.inferred_date == row.true_date for row in results
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_district_spelling_clusters_match_brute_force(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    counts = values(
        read_table(spark, input_dir, "warehouse_deeds"), "region_en", "city", "district"
    )
    counts_by_city = defaultdict(dict)
    for (region, city, district), count in counts.items():
        if city and district:
            counts_by_city[region, city][district] = count
    expected = Counter()
    for city, district_counts in counts_by_city.items():
        typo_pairs = [
            pair
            for pair in combinations(district_counts, 2)
            if edit_distance(*pair, limit=1) == 1
        ]
        for cluster in find_connected_components([*zip(district_counts), *typo_pairs]):
            canonical = min((-district_counts[name], name) for name in cluster)[1]
            cluster_stats = (
                canonical,
                len(cluster),
                sum(district_counts[name] for name in cluster),
            )
            expected.update(
                (*city, name, district_counts[name], *cluster_stats) for name in cluster
            )

    assert values(queries.district_spelling_groups(spark, input_dir)) == expected


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_city_suggestions_match_brute_force(spark, request, tables):
    deeds_df = read_table(spark, request.getfixturevalue(tables), "warehouse_deeds")
    typos_df = sales(
        spark, [sale(city=city) for city in ("Astonn", "ston", "Aten", "Bray!", None)]
    )
    counts = values(
        deeds_df.unionByName(typos_df).filter("city <> ''"), "region_en", "city"
    )
    expected = Counter()
    for (region, city), count in counts.items():
        candidates = [
            (distance, other_city, other_count)
            for (other_region, other_city), other_count in counts.items()
            if other_region == region and other_count >= 20 * count
            if (distance := edit_distance(city, other_city, limit=3))
            <= min(3, len(other_city) // 3)
        ]
        if candidates:
            expected[
                (
                    region,
                    city,
                    count,
                    *min(candidates, key=lambda c: (c[0], -c[2], c[1])),
                )
            ] += 1

    assert (
        expected
        and values(suggest_city_names(deeds_df.unionByName(typos_df))) == expected
    )


def test_city_suggestions_are_unaffected_by_large_unrelated_city(spark):
    city_counts = {
        "Smalton": 1,
        "Smallton": 60,
        "Metropolas": 1,
        "Metropoles": 40,
        "Metropolis": 5000,
    }
    cities_df = spark.createDataFrame(
        [*city_counts.items(), ("Unrelated", 10**6)], "city string, n int"
    )
    sales_df = cities_df.selectExpr(
        "'North' AS region_en", "city", "explode(sequence(1, n))"
    )
    assert set(values(suggest_city_names(sales_df), "city", "suggested_city")) == {
        ("Smalton", "Smallton"),
        ("Metropolas", "Metropolis"),
        ("Metropoles", "Metropolis"),
    }


def test_date_inference_avoids_false_positives_and_disambiguates_with_hijri_date(spark):
    texts = ["2021/03/25", "10:11:12", "plot 12 block 3 no 4", "1.2.3.4", "04.05.2021"]
    rows = [record(date_gregorian=text) for text in texts]
    rows += [
        record(date_gregorian="04.05.2021", date_hijri=d)
        for d in ("1442/09/22", "1442/08/23")
    ]
    inferred_df = date_repair.infer_dates_from_file_order(records(spark, rows))
    assert set(values(inferred_df, "row_id", "inferred_date", "method")) == {
        *((row_id, None, "unresolved") for row_id in (2, 3, 4, 5)),
        (6, date(2021, 5, 4), "field_order"),
        (7, date(2021, 4, 5), "field_order"),
    }
