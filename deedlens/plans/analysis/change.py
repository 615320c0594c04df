"""Statistical significance and factor decomposition of market growth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expm1,
    lit,
    log,
    sqrt,
    when,
    zeroifnull,
)

from deedlens.plans.marts.growth import CITY_KEYS, compute_growth_rates

Z_95 = 1.959964


def growth_confidence(yearly: DataFrame, z: float = Z_95) -> DataFrame:
    """Compute a confidence interval for the growth rate of each city eligible for ranking.

    Growth from 10 to 15 sales ranks as high as growth from 1,000 to 1,500, but may just be noise.
    Counts are modelled as Poisson; ``verdict`` is ``unclear`` if the interval includes zero.
    """
    base = col("base_transactions")
    latest = col("latest_transactions")
    margin = z * sqrt(1 / base + 1 / latest)
    low, high = (
        expm1((log(latest / base) + offset) / col("year_span"))
        for offset in (-margin, margin)
    )
    verdict = when(low > 0, "growing").when(high < 0, "shrinking").otherwise("unclear")
    return compute_growth_rates(yearly).select(
        *CITY_KEYS,
        base,
        latest,
        "transaction_cagr",
        low.alias("cagr_low"),
        high.alias("cagr_high"),
        verdict.alias("verdict"),
    )


def value_change_breakdown(staged: DataFrame) -> DataFrame:
    """Decompose each region's year-over-year change in value into four additive effects.

    A property class's value is the product of the region's sale count and the class's share of
    sales, mean area and price per square metre. The change is attributed to these factors using
    the log-mean Divisia index (LMDI) method (Ang, Energy Policy 2005). A class present in only one
    of the two years counts towards the mix effect. The change and effects are fractions of the
    previous year's value, and only consecutive years that both have sales are compared.
    """
    class_totals = staged.groupBy("region_en", "year", "classification_en").agg(
        count("*").alias("sales"),
        F.sum("area").alias("area"),
        F.sum("price").alias("value"),
    )
    period_aggs = [
        F.sum(when(col("years_on") == year_offset, col(name))).alias(f"{period}_{name}")
        for period, year_offset in (("new", 0), ("old", 1))
        for name in ("sales", "area", "value")
    ]
    year_window = Window.partitionBy("region_en", "year")
    year_over_year = (
        class_totals.withColumn("years_on", explode(lit([0, 1])))
        .withColumn("year", col("year") + col("years_on"))
        .groupBy("region_en", "year", "classification_en")
        .agg(*period_aggs)
        .withColumns(
            {
                f"{p}_total": F.sum(f"{p}_sales").over(year_window)
                for p in ("new", "old")
            }
        )
        .dropna(subset=["new_total", "old_total"])
    )

    def log_change(name: str) -> Column:
        return log(col(f"new_{name}") / col(f"old_{name}"))

    change = zeroifnull("new_value") - zeroifnull("old_value")
    weight = when(log_change("value") == 0, col("new_value")).otherwise(
        change / log_change("value")
    )
    effects = {
        "value_change": change,
        "sales_effect": weight * log_change("total"),
        "mix_effect": coalesce(
            weight * (log_change("sales") - log_change("total")), change
        ),
        "area_effect": weight * (log_change("area") - log_change("sales")),
        "unit_price_effect": weight * (log_change("value") - log_change("area")),
    }
    previous_value = F.sum("old_value")
    return year_over_year.groupBy("region_en", "year").agg(
        previous_value.alias("previous_value"),
        F.sum("new_value").alias("total_value"),
        *(
            (zeroifnull(F.sum(e)) / previous_value).alias(name)
            for name, e in effects.items()
        ),
    )
