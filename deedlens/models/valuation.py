"""Predict the latest year's sale prices with a model trained only on earlier years."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, percentile_approx, when

from deedlens.functions.numbers import clamp
from deedlens.keys import DEAL_COLUMNS
from deedlens.models.price_surface import PriceSurface
from deedlens.plans.marts.staging import log_unit_price

log = logging.getLogger(__name__)

# Bound on log prices that keeps exp() from overflowing or underflowing a double.
_MAX_LOG_PRICE = 700.0


@dataclass(frozen=True)
class ValuationResult:
    """Predictions, and the median absolute log error of the model and a class-median baseline."""

    sales: DataFrame
    model_error: float | None
    baseline_error: float | None


def predict_latest_year_prices(staged: DataFrame) -> ValuationResult:
    """Add ``predicted_price`` to the latest year's sales; null if there are no earlier years."""
    [(latest_year,)] = staged.agg(F.max("year")).collect()
    surface = PriceSurface.fit(staged.filter(col("year") < lit(latest_year)))
    predictions = surface.with_expected_level(
        staged.filter(col("year") == lit(latest_year))
    )

    expected_level = col("expected_level")
    [(model_error, baseline_error)] = predictions.agg(
        percentile_approx(F.abs(expected_level - log_unit_price()), 0.5),
        percentile_approx(F.abs(surface.class_level - log_unit_price()), 0.5),
    ).collect()
    log.info(
        "Error in %s: model %s, baseline %s", latest_year, model_error, baseline_error
    )

    log_price = clamp(expected_level + F.log("area"), -_MAX_LOG_PRICE, _MAX_LOG_PRICE)
    predicted_price = when(expected_level.isNotNull(), exp(log_price)).alias(
        "predicted_price"
    )
    return ValuationResult(
        predictions.select(*DEAL_COLUMNS, predicted_price), model_error, baseline_error
    )
