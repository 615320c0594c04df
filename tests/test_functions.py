"""Test column expressions on hand-written cases. The malformed strings are synthetic test data."""

import math
import random
from contextlib import suppress
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import col, concat, lit, lpad, struct

from deedlens.functions import dates, numbers, text
from tests.builders import DIRECTION_MARK, NO_BREAK_SPACE


def apply(spark, expression, inputs, data_type="string"):
    df = spark.createDataFrame(list(enumerate(inputs)), f"place int, input {data_type}")
    outputs = dict(df.select("place", expression(col("input"))).collect())
    return {value: outputs[index] for index, value in enumerate(inputs)}


def test_parse_amount(spark):
    cases = {
        "1,250,000": 1250000,
        "1e3": 1000,
        ".5": 0.5,
        "5.": 5,
        "-3": -3,
        "+2E-1": 0.2,
    }
    cases |= {
        f"{NO_BREAK_SPACE}12\t\n": 12,
        "1.7976931348623157e308": 1.7976931348623157e308,
    }
    invalid_inputs = [
        None,
        "",
        "abc",
        "12d",
        "12f",
        "0x1p3",
        "NaN",
        "inf",
        "1e999",
        "-1e999",
        "1 0",
        "١٢",
        ".",
    ]
    cases |= dict.fromkeys([*invalid_inputs, "9" * 5000, f"{DIRECTION_MARK}1"])
    assert apply(spark, numbers.parse_amount, cases) == cases


def test_parse_property_count(spark):
    cases = {"3": 3, "2.7": 2, "-2.7": -2, "0": 0, " 1 ": 1, "1e18": 10**18}
    cases |= dict.fromkeys([None, "", "1,200", "1e30", "9223372036854775808", "٢"], 1)
    assert apply(spark, numbers.parse_property_count, cases) == cases


@pytest.mark.parametrize(
    ("places", "cases"),
    [
        (0, {2.5: 3, -2.5: -3, 0.49999999999999994: 0}),
        (1, {0.25: 0.3}),
        (2, {1.005: 1.0}),
    ],
)
def test_rounds_half_away_from_zero(spark, places, cases):
    assert (
        apply(spark, lambda x: numbers.round_half_away(x, places), cases, "double")
        == cases
    )


def test_compound_growth(spark):
    cases = {(10, 40, 2): 1.0, (8, 1, 3): -0.5, (0, 5, 2): None, (5, 6, 0): None}
    rates = apply(
        spark, lambda x: numbers.compound_growth(x[0], x[1], x[2]), cases, "array<int>"
    )
    assert rates == pytest.approx(cases)


def test_compound_growth_with_realistic_counts_and_values(spark):
    def rounded_cagr(args):
        return numbers.round_half_away(
            numbers.compound_growth(*(args[i] for i in range(3))), 4
        )

    cases = {
        (40, 331, 5): 0.526,
        (2244300, 15402041, 5): 0.4699,
        (323, 121, 3): -0.2791,
    }
    assert apply(spark, rounded_cagr, cases, "array<int>") == cases


def test_parse_amount_matches_python_float_on_random_strings(spark):
    def parse_with_python(raw):
        try:
            value = float(raw.replace(",", ""))
        except ValueError:
            return None
        return value if math.isfinite(value) else None

    rng = random.Random(9)
    alphabet = f"0123459..,,eE+- \t{NO_BREAK_SPACE}dx"
    inputs = {"".join(rng.choices(alphabet, k=rng.randint(0, 7))) for _ in range(20000)}
    assert apply(spark, numbers.parse_amount, inputs) == {
        raw: parse_with_python(raw) for raw in inputs
    }


def test_parse_date_matches_python_strptime_on_generated_strings(spark):
    date_formats = [
        "%Y/%m/%d",
        "%m/%d/%Y",
        "%Y-%m-%d",
        "%Y-%m-%d %H:%M:%S",
        "%Y/%m/%d %H:%M",
        "%d/%m/%Y",
    ]

    def parse_with_python(raw):
        for date_format in date_formats:
            with suppress(ValueError):
                parsed = datetime.strptime(raw, date_format).date()
                return parsed if 1678 <= parsed.year <= 2261 else None
        return None

    fields = ["0", "2", "02", "12", "13", "29", "31", "012", "1441", "1900", "2020"]
    times = ["", " 9:5", " 24:00", " 23:59:59", " 7:60:00"]
    inputs = [
        s.join(f) + time
        for f in product(fields, repeat=3)
        for s in "/-"
        for time in times
    ]
    assert apply(spark, dates.parse_date, inputs) == {
        raw: parse_with_python(raw) for raw in inputs
    }


def test_parse_date(spark):
    date_strings = [
        "2020/01/05",
        "2020/1/5",
        "1/5/2020",
        "2020-1-05",
        "2020/01/05 9:00",
    ]
    cases = dict.fromkeys(
        [*date_strings, "2020-01-05 23:59:59", " 2020/01/05\n"], date(2020, 1, 5)
    )
    cases |= {"13/5/2023": date(2023, 5, 13), "2020-03-08 02:30:00": date(2020, 3, 8)}
    cases |= dict.fromkeys(
        [None, "", "2020/02/30", "1441/05/10", "unknown", "2020", "20/1/5"]
    )
    cases |= dict.fromkeys(
        ["2020/01/05 24:00", "2020-01-05 10:00", "2020/01-05", "13/13/2020"]
    )
    assert apply(spark, dates.parse_date, cases) == cases


def test_parse_date_accepts_only_years_1678_to_2261(spark):
    year = lpad(col("id").cast("string"), 4, "0")
    for date_string in (concat(year, lit("/6/1")), concat(lit("6/1/"), year)):
        valid_df = spark.range(10000).filter(dates.parse_date(date_string).isNotNull())
        assert sorted(row.id for row in valid_df.collect()) == list(range(1678, 2262))


def test_hijri_to_gregorian(spark):
    cases = {
        (1441, 1, 1): date(2019, 9, 1),
        (1445, 9, 1): date(2024, 3, 11),
        (1445, 13, 1): None,
    }
    assert (
        apply(
            spark,
            lambda x: dates.hijri_to_gregorian(x[0], x[1], x[2]),
            cases,
            "array<int>",
        )
        == cases
    )


def test_quarter_arithmetic_crosses_year_boundaries(spark):
    cases = {202004: 202101, 202101: 202102, None: None}
    next_quarters = apply(
        spark,
        lambda q: dates.quarter_from_index(dates.quarter_index(q) + 1),
        cases,
        "int",
    )
    assert next_quarters == cases


def test_extracts_quarter_from_file_name(spark):
    cases = {
        "a-2021-Q3-2022-Q1.csv": 202103,
        "2021-Q5-12022-Q2": 202202,
        "index.csv": None,
    }
    assert apply(spark, dates.claimed_quarter, cases) == cases


def test_strip_text_and_extract_full_match_trim_the_same_whitespace(spark):
    padded = [f"{chr(code_point)}x{chr(code_point)}" for code_point in range(1, 0x3100)]
    stripped = apply(spark, text.strip_text, padded)
    matched = apply(spark, lambda value: text.extract_full_match(value, "x"), padded)
    for results in (stripped, matched):
        assert {raw[0] for raw in padded if results[raw] == "x"} == set(
            text.WHITE_SPACE
        )


def test_split_city_district(spark):
    cases = {
        "A / B": ("A", "B"),
        "A／B/C": ("A", "B/C"),
        "A/B／C": ("A", "B／C"),
        "A": ("A", None),
        "A/": ("A", ""),
        "/": ("", ""),
        " ": ("", None),
        None: (None, None),
    }
    assert (
        apply(
            spark, lambda location: struct(*text.split_city_district(location)), cases
        )
        == cases
    )
