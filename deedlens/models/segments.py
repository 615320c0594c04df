"""Cluster cities into market segments with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    lit,
    log,
    stddev_pop,
    transform,
    zip_with,
)

from deedlens.functions.classes import RESIDENTIAL
from deedlens.functions.numbers import finite_log
from deedlens.keys import CITY_KEY
from deedlens.operators.quantiles import aggregate_with_quantiles
from deedlens.plans.marts.staging import median_aggregates
from deedlens.runtime import checkpoint

MAX_STARTS = 20
MAX_ITERATIONS = 100
# Treat a feature as constant below this standard deviation; the rest is floating-point noise.
_MIN_STDDEV = 1e-12


def segment_cities(
    staged: DataFrame, num_segments: int = 5, min_sales: int = 20
) -> DataFrame:
    """Return each city's sales volume, price level, lot size, residential share and ``segment``.

    Segments are numbered from 1 in ascending order of sales volume.
    """
    aggregates = {
        "transaction_count": count("*"),
        **median_aggregates(["price_per_m2", "area"]),
        "residential_share": avg(
            (col("classification_en") == RESIDENTIAL).cast("double")
        ),
    }
    profiles = aggregate_with_quantiles(
        staged.filter(col("city").isNotNull()), CITY_KEY, aggregates
    )
    cities = _with_scaled_features(
        checkpoint(profiles.filter(col("transaction_count") >= min_sales))
    )
    centroids = sorted(_fit_centroids(cities.select("point"), num_segments))

    def squared_distance(centroid: Column) -> Column:
        squared_diffs = zip_with("point", centroid, lambda x, y: (x - y) ** 2)
        return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)

    distances = transform(lit(centroids).cast("array<array<double>>"), squared_distance)
    nearest_segment = array_position(distances, array_min(distances)).cast("int")
    return cities.select(*CITY_KEY, *aggregates, nearest_segment.alias("segment"))


def _with_scaled_features(cities: DataFrame) -> DataFrame:
    """Add ``point``, an array of the four features standardised to zero mean and unit variance."""
    features = [
        log("transaction_count"),
        finite_log(col("median_price_per_m2")),
        log("median_area"),
        col("residential_share"),
    ]
    [moments] = cities.agg(*(array(avg(f), stddev_pop(f)) for f in features)).collect()
    scaled = [
        (feature - mean) / stddev if stddev and stddev > _MIN_STDDEV else lit(0.0)
        for feature, (mean, stddev) in zip(features, moments)
    ]
    return cities.withColumn("point", array(*scaled))


def _fit_centroids(points: DataFrame, k: int) -> list[list[float]]:
    """Return centroids of ``k`` non-empty clusters, or the distinct points if at most ``k``."""
    distinct_rows = points.distinct().take(k + 1)
    if len(distinct_rows) <= k:
        return [row.point for row in distinct_rows]

    vectors = points.select(array_to_vector(col("point")).alias("features"))
    for seed in range(MAX_STARTS):
        model = KMeans(k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=0.0).fit(vectors)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
        if len(centroids) == k and min(model.summary.clusterSizes) > 0:
            return centroids
    raise RuntimeError(f"k-means left a segment empty in each of {MAX_STARTS} starts.")
