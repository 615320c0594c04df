"""Test the models against reference implementations, held-out data and injected patterns."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import desc

from deedlens.keys import LOCAL_MARKET_KEY
from deedlens.models.anomalies import score_deals
from deedlens.models.forecast import forecast_city_sales
from deedlens.models.price_index import mix_adjusted_index
from deedlens.models.price_levels import city_price_levels
from deedlens.models.price_surface import PriceSurface
from deedlens.models.property_type import impute_property_types
from deedlens.models.segments import segment_cities
from deedlens.models.valuation import predict_latest_year_prices
from deedlens.plans.marts.queries import staged_sales
from tests.builders import COMMERCIAL, sale, make_staged_sales, values


@pytest.fixture
def market(spark, data_dir):
    return staged_sales(spark, data_dir)


@pytest.fixture
def awkward(spark, awkward_dir):
    return staged_sales(spark, awkward_dir)


def test_price_index_matches_fixed_effects_least_squares(awkward):
    sales_pdf = awkward.dropna(subset="year_quarter").toPandas()
    market_ids = (
        sales_pdf.groupby(list(LOCAL_MARKET_KEY), dropna=False).ngroup().to_numpy()
    )
    quarters, quarter_ids = np.unique(sales_pdf.year_quarter, return_inverse=True)
    design_matrix = np.hstack(
        [
            np.eye(len(quarters))[quarter_ids][:, 1:],
            np.eye(market_ids.max() + 1)[market_ids],
        ]
    )
    quarter_effects = np.linalg.lstsq(design_matrix, np.log(sales_pdf.price_per_m2))[0][
        : len(quarters) - 1
    ]

    index_pdf = mix_adjusted_index(awkward).orderBy("year_quarter").toPandas()

    assert list(index_pdf.transaction_count) == list(np.bincount(quarter_ids))
    assert list(index_pdf.price_index) == pytest.approx(
        [100, *(100 * np.exp(quarter_effects))], rel=1e-9
    )


def test_price_index_ignores_mix_shift_and_is_null_when_disconnected_from_base_quarter(
    spark,
):
    rows = [sale("2020-01-01", price=100.0), sale("2020-04-01", price=110.0)]
    rows += [
        sale("2020-04-01", price=5e3, district="Dear"),
        sale("2020-07-01", price=1e4, district="Dear"),
    ] * 9
    rows += [sale("2020-10-01", district="Apart"), sale("2021-01-01", district="Apart")]
    index_rows = (
        mix_adjusted_index(make_staged_sales(spark, rows))
        .orderBy("year_quarter")
        .collect()
    )
    assert [row.price_index for row in index_rows] == pytest.approx(
        [100, 110, 220, None, None]
    )


def test_price_levels_match_reference_median_polish(awkward, at_both_sizes):
    keys = ["region_en", "city", "year_quarter"]
    residential_pdf = awkward.where("classification_en = 'Residential'").toPandas()
    medians_pdf = residential_pdf.groupby(keys, as_index=False).price_per_m2.median()
    residuals = np.log(medians_pdf.price_per_m2)
    effects = {"city": 0, "period": 0}
    groupings = {
        "city": [medians_pdf.region_en, medians_pdf.city],
        "period": medians_pdf.year_quarter,
    }
    for _ in range(10):
        for name, groups in groupings.items():
            adjustment = residuals.groupby(groups).transform("median")
            residuals, effects[name] = (
                residuals - adjustment,
                effects[name] + adjustment,
            )

    actual_pdf = city_price_levels(awkward).orderBy(*keys).toPandas()

    assert actual_pdf[keys].values.tolist() == medians_pdf[keys].values.tolist()
    expected = [
        medians_pdf.price_per_m2,
        *np.exp([effects["city"], effects["period"], residuals]),
    ]
    np.testing.assert_allclose(actual_pdf.drop(columns=keys).T, expected, rtol=1e-9)


def test_unit_price_overflow_or_underflow_does_not_affect_other_cities(spark):
    rows = [sale(city=f"city {index}", price=1000.0 + index**3) for index in range(6)]
    rows += [
        sale(city="huge", price=1e300, area=1e-300),
        sale(city="tiny", price=1e-300, area=1e300),
    ]
    levels = (
        city_price_levels(make_staged_sales(spark, rows))
        .where("city = 'city 0'")
        .first()
    )
    assert levels.city_level == pytest.approx(1000 / 100)
    assert sorted(
        values(segment_cities(make_staged_sales(spark, rows * 20)), "segment")
    ) == [1, 2, 3, 4, 5]


def test_valuation_beats_class_median_baseline_on_held_out_year(market):
    valuation = predict_latest_year_prices(market)
    predictions_pdf = valuation.sales.toPandas()
    sales_pdf = market.toPandas()
    train_pdf = sales_pdf[sales_pdf.year < sales_pdf.year.max()]
    baseline_unit_price = predictions_pdf.classification_en.map(
        train_pdf.groupby("classification_en").price_per_m2.median()
    )
    model_error = np.median(
        np.abs(np.log(predictions_pdf.predicted_price / predictions_pdf.price))
    )
    baseline_error = np.median(
        np.abs(
            np.log(baseline_unit_price * predictions_pdf.area / predictions_pdf.price)
        )
    )

    assert len(predictions_pdf) == len(sales_pdf) - len(train_pdf)
    assert model_error < 0.5 * baseline_error
    assert valuation.model_error == pytest.approx(model_error, rel=0.01)
    assert valuation.baseline_error == pytest.approx(baseline_error, rel=0.01)


def test_valuation_ignores_held_out_prices_and_handles_unseen_locations(spark):
    def predict_prices(price):
        unseen_fields = {
            "city": None,
            "district": "New",
            "property_classification": COMMERCIAL,
        }
        held_out_rows = [
            sale("2021-03-01", price=price),
            sale("2021-03-01", price=price, **unseen_fields),
        ]
        predictions_df = predict_latest_year_prices(
            make_staged_sales(spark, [sale()] * 5 + held_out_rows)
        ).sales
        return [row.predicted_price for row in predictions_df.collect()]

    assert predict_prices(1.0) == predict_prices(9e9) == pytest.approx([1000, 1000])
    assert values(
        predict_latest_year_prices(make_staged_sales(spark, [sale()])).sales,
        "predicted_price",
    ) == {None: 1}


def test_valuation_is_finite_for_edge_case_sales(awkward, at_both_sizes):
    predictions = values(predict_latest_year_prices(awkward).sales, "predicted_price")
    assert predictions.total() == awkward.where("year = 2024").count()
    assert all(0 < price < math.inf for price in predictions)


def test_type_imputation_beats_majority_class_baseline_on_held_out_quarter(market):
    imputation = impute_property_types(market)
    imputed_pdf = imputation.sales.toPandas()
    train_pdf, test_pdf = (
        imputed_pdf[imputed_pdf.data_split == split] for split in ("train", "test")
    )
    baseline_accuracy = (
        test_pdf.property_type == train_pdf.property_type.mode()[0]
    ).mean()
    model_accuracy = (test_pdf.property_type == test_pdf.predicted_type).mean()

    assert len(imputed_pdf) == market.count()
    assert model_accuracy > baseline_accuracy + 0.3
    assert imputation.model_accuracy == pytest.approx(model_accuracy)
    assert imputation.baseline_accuracy == pytest.approx(baseline_accuracy)


def test_type_imputation_uses_only_training_labels(spark, awkward):
    rows = [sale(property_type="flat"), sale(property_type=""), sale(city=None)]
    held_out_rows = [sale("2021-01-01", property_type="secret")] * 9
    imputed_df = impute_property_types(
        make_staged_sales(spark, rows + held_out_rows)
    ).sales
    assert values(imputed_df, "data_split", "predicted_type") == {
        ("train", "flat"): 1,
        ("unlabelled", "flat"): 2,
        ("test", "flat"): 9,
    }
    untrained_df = impute_property_types(make_staged_sales(spark, held_out_rows)).sales
    assert values(untrained_df, "predicted_type") == {None: 9}
    assert set(values(impute_property_types(awkward).sales, "predicted_type")) <= {
        "flat",
        "plot",
    }


def test_forecast_beats_seasonal_naive_baseline_in_backtest(market):
    backtest_pdf = forecast_city_sales(market).dropna().toPandas()
    model_error, baseline_error = (
        (backtest_pdf[column] - backtest_pdf.actual_transactions).abs().sum()
        for column in ("forecast_transactions", "baseline_transactions")
    )
    assert len(backtest_pdf) >= 200 and model_error < 0.85 * baseline_error


def test_forecast_captures_trend_and_seasonality_despite_missing_quarter(spark):
    rows = [
        sale(f"{2020 + year_offset}-{month:02}-01")
        for year_offset in range(5)
        for month, count in ((1, 200), (4, 100), (7, 100), (10, 100))
        for _ in range(round(count * 1.2**year_offset))
        if (year_offset, month) != (3, 7)
    ]
    forecast_rows = (
        forecast_city_sales(make_staged_sales(spark, rows))
        .orderBy("target_year", "quarter")
        .collect()
    )

    expected = [
        count * 1.2**year_offset
        for year_offset in (4, 5)
        for count in (200, 100, 100, 100)
    ]
    assert [row.forecast_transactions for row in forecast_rows] == pytest.approx(
        expected, rel=0.06
    )
    assert forecast_rows[2].baseline_transactions == 0
    assert [row.actual_transactions for row in forecast_rows] == [
        415,
        207,
        207,
        207,
        *[None] * 4,
    ]


def test_forecast_is_robust_to_single_quarter_spike(spark):
    steady_rows = [
        sale(f"{year}-{month:02}-01")
        for year in range(2020, 2025)
        for month in (1, 4, 7, 10)
    ]
    rows = steady_rows * 100 + [sale("2024-02-01")] * 5000
    forecast_df = forecast_city_sales(make_staged_sales(spark, rows)).where(
        "target_year = 2025"
    )
    assert all(
        95 < count < 115 for count in values(forecast_df, "forecast_transactions")
    )


def test_forecast_ignores_out_of_range_dates(spark):
    rows = [sale("2024-01-01")] * 10
    out_of_range_rows = [sale("0001-02-01", city="Old"), sale("2204-01-01")]
    forecast_df = forecast_city_sales(
        make_staged_sales(spark, rows + out_of_range_rows), latest_year=2024
    )
    assert values(forecast_df) == values(
        forecast_city_sales(make_staged_sales(spark, rows))
    )


def test_backtest_does_not_leak_target_year_data(awkward):
    def run_backtest(sales_df):
        forecast_df = forecast_city_sales(sales_df).where("target_year = 2024")
        return list(
            forecast_df.orderBy("region_en", "city", "quarter")
            .toPandas()
            .forecast_transactions
        )

    original_forecast = run_backtest(awkward)
    assert original_forecast and all(
        0 <= count < math.inf for count in original_forecast
    )
    extra_sales_df = awkward.where("date_gregorian >= '2024-06-01'")
    assert run_backtest(awkward.unionByName(extra_sales_df)) == pytest.approx(
        original_forecast
    )


def test_segments_have_low_inertia_and_assign_cities_to_nearest_centroid(market):
    cities_pdf = segment_cities(market).toPandas()
    features = np.log(
        cities_pdf[["transaction_count", "median_price_per_m2", "median_area"]]
    )
    features = features.assign(share=cities_pdf.residential_share)
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(cities_pdf.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert list(squared_distances.argmin(axis=1) + 1) == list(cities_pdf.segment)
    assert squared_distances.min(axis=1).sum() <= 0.5 * (features.to_numpy() ** 2).sum()


@pytest.mark.parametrize("kinds", [1, 3, 5, 6])
def test_segment_count_matches_distinct_city_profiles_up_to_five(spark, kinds):
    rows = [sale(city=f"twin {index}") for index in range(30)] + [sale(city=None)]
    rows += [
        sale(city=f"dear {profile}", price=1000.0 + profile**3)
        for profile in range(1, kinds)
    ]
    segment_sizes = values(
        segment_cities(make_staged_sales(spark, rows * 20 + [sale(city="tiny")])),
        "segment",
    )
    assert sorted(segment_sizes) == list(range(1, min(kinds, 5) + 1))
    assert segment_sizes.total() == 29 + kinds and max(segment_sizes.values()) >= 30


def test_injected_anomalies_score_highest_with_correct_reason(spark):
    rng = random.Random(8)
    rows = []
    for _ in range(3000):
        city, unit_price = rng.choice([("Cheap", 100), ("Dear", 2000)])
        area = 500 * rng.uniform(0.7, 1.3)
        day = rng.choice(["2020-01-06", "2020-01-07", "2021-01-04", "2021-01-05"])
        rows.append(
            sale(
                day,
                city=city,
                area=area,
                price=area * unit_price * rng.uniform(0.8, 1.2),
            )
        )
    normal_fields = {"city": "Cheap", "area": 500.0, "price": 5e4}
    anomalies = {
        "price": sale("2020-01-06", **normal_fields | {"price": 1e6}),
        "area": sale("2020-01-06", **normal_fields | {"area": 5e5, "price": 5e7}),
        "class": sale(
            "2020-01-06", **normal_fields, property_classification=COMMERCIAL
        ),
        "weekday": sale("2020-01-10", **normal_fields),
        "period": sale("2015-01-05", **normal_fields),
        "place": sale(
            "2020-01-06", area=500.0, price=2e5, region_en="Unknown", city="Nowhere"
        ),
    }
    rows += [row | {"source_file": reason} for reason, row in anomalies.items()]

    scored_df = score_deals(make_staged_sales(spark, rows))

    top_df = scored_df.orderBy(desc("unusual_score")).limit(len(anomalies))
    assert set(values(top_df, "source_file", "main_reason")) == {
        (reason, reason) for reason in anomalies
    }


def test_normal_sale_has_no_anomaly_reason_and_small_city_uses_regional_prior(spark):
    rows = [sale()] * 50 + [sale(city="Hamlet", property_classification=COMMERCIAL)]
    scored_df = score_deals(make_staged_sales(spark, rows))
    assert values(scored_df, "city", "main_reason") == {
        ("Aston", None): 50,
        ("Hamlet", "class"): 1,
    }


def test_price_surface_preserves_level_of_consistently_low_priced_city(spark):
    staged_df = make_staged_sales(
        spark, [sale(price=1e6)] * 900 + [sale(city="Desert", price=1e4)] * 600
    )
    levels_df = PriceSurface.fit(staged_df).with_expected_level(
        staged_df.where("city = 'Desert'")
    )
    [log_level] = values(levels_df, "expected_level")
    assert math.exp(log_level) == pytest.approx(100, rel=0.1)


def test_every_edge_case_sale_gets_one_finite_anomaly_score(awkward):
    scores = values(score_deals(awkward), "unusual_score")
    assert scores.total() == awkward.count() and all(
        0 <= score < math.inf for score in scores
    )
