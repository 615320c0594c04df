"""Model the expected price per square metre from a sale's class, size, location and date.

The log unit price is modelled as a class level plus effects of lot size, city, district and time.
Sales are aggregated to counts and means per combination of these, and each effect is then fitted
in turn to the residuals of the others. Effects are stored as lookup tables, so the number of
locations is not limited by driver memory.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    lit,
    log,
    percentile_approx,
    quarter,
    when,
)

from deedlens.keys import CITY_KEY, DISTRICT_KEY
from deedlens.operators.joins import Lookup
from deedlens.plans.marts.staging import log_unit_price
from deedlens.runtime import checkpoint

CLASS_KEY = ("classification_en",)
SIZE_KEY = (*CLASS_KEY, "size_band")
# Class and size are refitted because their initial estimates are confounded by location.
EFFECT_ORDER = (SIZE_KEY, CITY_KEY, CLASS_KEY, SIZE_KEY, DISTRICT_KEY)

SIZE_BANDS_PER_LOG_UNIT = 4
# Pseudo-count that shrinks size and location effects toward zero.
PRIOR_SALES = 3
# A sale gets weight 0.5 when its unit price is this many times above or below its class median.
OUTLIER_RATIO = 20.0


def log_lot_size() -> Column:
    """Return the natural logarithm of the area per property in the deal."""
    return log("area") - log(greatest("property_count", lit(1)))


def size_band() -> Column:
    """Bucket lot sizes on a log scale, in steps of about 28%."""
    return floor(log_lot_size() * SIZE_BANDS_PER_LOG_UNIT)


def _fractional_year() -> Column:
    """Return the quarter's midpoint as a fractional year, or mid-year if the quarter is unknown."""
    return col("year") + coalesce((quarter("date_gregorian") - 0.5) / 4, lit(0.5))


@dataclass(frozen=True)
class PriceSurface:
    """A fitted log unit price model. Unseen and null locations have an effect of zero."""

    class_level: Column
    trend: Column
    effects: Sequence[Lookup]

    @classmethod
    def fit(
        cls, staged: DataFrame, outlier_ratio: float = OUTLIER_RATIO
    ) -> PriceSurface:
        """Fit the model to all staged sales. If the input is empty, every expected level is null.

        Weights decay quickly beyond ``outlier_ratio``, so nominal prices and data entry errors
        have little influence, but a location where every sale is that extreme still gets its own
        level.
        """
        class_level = _class_median_expr(_compute_class_medians(staged))
        deviation = log_unit_price() - class_level
        weight = 1 / (1 + (deviation / math.log(outlier_ratio)) ** 4)
        mean_deviation = F.sum(weight * deviation) / F.sum(weight)
        residuals = checkpoint(
            staged.withColumns({"size_band": size_band(), "time": _fractional_year()})
            .groupBy(*SIZE_KEY, *DISTRICT_KEY, "time")
            .agg(F.sum(weight).alias("sales"), mean_deviation.alias("rest"))
        )
        effects = []
        for keys in EFFECT_ORDER:
            prior = 0 if keys == CLASS_KEY else PRIOR_SALES
            effect = F.sum(col("rest") * col("sales")) / (F.sum("sales") + prior)
            effect_lookup = Lookup(
                residuals.dropna(subset=keys)
                .groupBy(*keys)
                .agg(effect.alias("effect")),
                keys,
            )
            residuals = _add_effect(residuals, effect_lookup, "rest", sign=-1)
            effects.append(effect_lookup)
        return cls(class_level, _weighted_linear_trend(residuals), effects)

    def with_expected_level(self, staged: DataFrame) -> DataFrame:
        """Add ``expected_level``, the predicted log unit price, without using the sale's price."""
        df = staged.withColumns(
            {"size_band": size_band(), "expected_level": self.class_level + self.trend}
        )
        for effect_lookup in self.effects:
            df = _add_effect(df, effect_lookup, "expected_level", sign=1)
        return df.drop("size_band")


def _compute_class_medians(staged: DataFrame) -> dict[str | None, float]:
    """Return the median log unit price for each of the five classes, and overall under ``None``."""
    medians = staged.rollup("classification_en").agg(
        percentile_approx(log_unit_price(), 0.5)
    )
    return dict(medians.collect())


def _class_median_expr(medians: Mapping[str | None, float]) -> Column:
    cases = [
        when(col("classification_en") == name, medians[name])
        for name in medians
        if name
    ]
    return coalesce(*cases, lit(medians.get(None)).cast("double"))


def _add_effect(
    df: DataFrame, effect_lookup: Lookup, column: str, sign: int
) -> DataFrame:
    adjusted = col(column) + sign * coalesce("effect", lit(0.0))
    return effect_lookup.join(df).withColumn(column, adjusted).drop("effect")


def _weighted_linear_trend(residuals: DataFrame) -> Column:
    """Fit a linear time trend to the residuals by least squares, weighted by sales."""
    quarters = residuals.groupBy("time").agg(
        F.sum("sales"), F.sum(col("rest") * col("sales"))
    )
    points = quarters.collect()
    if len(points) < 2:
        return lit(0.0)
    mean_time = sum(time * sales for time, sales, _ in points) / sum(
        sales for _, sales, _ in points
    )
    ss_xy = sum((time - mean_time) * residual_sum for time, _, residual_sum in points)
    ss_xx = sum((time - mean_time) ** 2 * sales for time, sales, _ in points)
    return (_fractional_year() - mean_time) * (ss_xy / ss_xx)
