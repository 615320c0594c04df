"""Lightweight data profiles for sanity-checking a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14
APPROX_DISTINCT_COLUMNS = {
    "reference_count": "transaction_ref",
    "city_count": "city_raw",
    "place_count": "city_district",
}


def profile_sales(sales: DataFrame) -> DataFrame:
    """Compute the row count, exact distinct region and city counts, and year range in one scan."""
    city_stats = sales.groupBy("region_en", "city").agg(
        count("*").alias("rows"),
        F.min("year").alias("first"),
        F.max("year").alias("last"),
    )
    return city_stats.agg(
        coalesce(F.sum("rows"), lit(0)).alias("row_count"),
        count_distinct("region_en").alias("region_count"),
        count_distinct("city").alias("city_count"),
        F.min("first").alias("first_year"),
        F.max("last").alias("last_year"),
    )


def estimate_delivery_profile(records: DataFrame) -> DataFrame:
    """Estimate distinct references, cities and places per file and overall.

    The overall row has a null ``source_file``. It merges the per-file HyperLogLog sketches, so the
    records are read only once.
    """
    # The sketch ignores empty strings, which count as values here, so hash the values first.
    hashes = {
        name: when(col(column).isNotNull(), xxhash64(column))
        for name, column in APPROX_DISTINCT_COLUMNS.items()
    }
    file_sketches = records.groupBy("source_file").agg(
        count("*").alias("row_count"),
        *(
            hll_sketch_agg(value, SKETCH_BITS).alias(name)
            for name, value in hashes.items()
        ),
    )
    merged_sketches = file_sketches.agg(
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        *(hll_union_agg(name).alias(name) for name in APPROX_DISTINCT_COLUMNS),
    )
    return file_sketches.unionByName(
        merged_sketches, allowMissingColumns=True
    ).withColumns({name: hll_sketch_estimate(name) for name in APPROX_DISTINCT_COLUMNS})
