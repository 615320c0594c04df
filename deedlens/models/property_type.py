"""Predict the property type, which the registry reports in only a few quarters."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, desc, lit, when

from deedlens.functions.classes import CLASS_LABELS
from deedlens.functions.numbers import clamp
from deedlens.functions.text import all_non_empty
from deedlens.keys import CITY_KEY, DEAL_COLUMNS
from deedlens.models.price_surface import PRIOR_SALES, log_lot_size
from deedlens.operators.joins import Lookup, lookup_join
from deedlens.plans.marts.staging import log_unit_price
from deedlens.runtime import checkpoint

log = logging.getLogger(__name__)

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
TREE_PARAMS = {"maxDepth": 8, "maxBins": 64, "minInstancesPerNode": 5, "seed": 1}
FEATURES = ("lot_size", "relative_price", *CLASS_LABELS.values())
# Clip each sale's contribution to its city's level, to limit the influence of nominal prices.
_MAX_LOG_PREMIUM = 2.0


@dataclass(frozen=True)
class ImputationResult:
    """Sales with predicted types, and test accuracy of the model and a majority-class baseline."""

    sales: DataFrame
    model_accuracy: float | None
    baseline_accuracy: float | None


def impute_property_types(staged: DataFrame) -> ImputationResult:
    """Add ``predicted_type`` to every sale, holding out the last labelled quarter for testing."""
    sales = _with_train_test_split(staged).select(
        *DEAL_COLUMNS, "property_type", "data_split"
    )
    train_df = checkpoint(sales.filter(col("data_split") == TRAIN))
    type_counts = train_df.groupBy("property_type").count()
    majority_class = type_counts.orderBy(desc("count"), "property_type").first()
    if majority_class is None:
        return ImputationResult(
            sales.withColumn("predicted_type", lit(None).cast("string")), None, None
        )

    city_effects = _compute_city_effects(train_df)
    model = Pipeline(
        stages=[
            StringIndexer(inputCol="known_type", outputCol="label"),
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            DecisionTreeClassifier(
                rawPredictionCol="", probabilityCol="", **TREE_PARAMS
            ),
        ]
    ).fit(
        _with_features(train_df, city_effects).withColumnRenamed(
            "property_type", "known_type"
        )
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_type", labels=model.stages[0].labels
    )
    predictions = label_decoder.transform(
        model.transform(_with_features(sales, city_effects))
    )

    actual = col("property_type")
    [(model_accuracy, baseline_accuracy)] = (
        predictions.filter(col("data_split") == TEST)
        .agg(
            avg((actual == col("predicted_type")).cast("double")),
            avg((actual == majority_class.property_type).cast("double")),
        )
        .collect()
    )
    log.info("Test accuracy: model %s, baseline %s", model_accuracy, baseline_accuracy)
    return ImputationResult(
        predictions.select(*sales.columns, "predicted_type"),
        model_accuracy,
        baseline_accuracy,
    )


def _with_train_test_split(staged: DataFrame) -> DataFrame:
    is_labelled = all_non_empty("property_type")
    [(test_quarter,)] = staged.filter(is_labelled).agg(F.max("year_quarter")).collect()
    is_test = is_labelled & (col("year_quarter") == lit(test_quarter))
    return staged.withColumn(
        "data_split", when(is_test, TEST).when(is_labelled, TRAIN).otherwise(UNLABELLED)
    )


def _compute_city_effects(train_df: DataFrame) -> Lookup:
    """Compute each city's log price premium over the mean for the same class and property type."""
    type_keys = ["classification_en", "property_type"]
    type_means = train_df.groupBy(*type_keys).agg(avg(log_unit_price()).alias("usual"))
    premium = clamp(
        log_unit_price() - col("usual"), -_MAX_LOG_PREMIUM, _MAX_LOG_PREMIUM
    )
    effect = F.sum(premium) / (count("*") + PRIOR_SALES)
    cities = (
        lookup_join(train_df, type_means, type_keys)
        .groupBy(*CITY_KEY)
        .agg(effect.alias("city_level"))
    )
    return Lookup(cities, CITY_KEY)


def _with_features(sales: DataFrame, city_effects: Lookup) -> DataFrame:
    class_flags = {
        name: col("classification_en") == name for name in CLASS_LABELS.values()
    }
    relative_price = log_unit_price() - coalesce("city_level", lit(0.0))
    return city_effects.join(sales).withColumns(
        {"lot_size": log_lot_size(), "relative_price": relative_price, **class_flags}
    )
