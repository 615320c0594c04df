"""Readers for the manually maintained lookup CSVs: region aliases and Latin-script city names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, monotonically_increasing_id
from pyspark.sql.types import StructType

from deedlens import schemas


def _read_lookup_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a lookup CSV as untrimmed strings, and fail if its header differs from the schema."""
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=True,
    )


def read_alias_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``canonical_ar,canonical_en,variant`` file; empty fields become null.

    Later lines override earlier ones, so ``alias_id`` records the line order. The file is read
    as a single split, which preserves that order.
    """
    aliases = _read_lookup_csv(spark, path, schemas.ALIAS_FILE)
    return aliases.select((monotonically_increasing_id() + 1).alias("alias_id"), "*")


def read_city_name_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``city,city_en`` file as one row per Arabic spelling; the last line wins."""
    city_names = _read_lookup_csv(spark, path, schemas.CITY_NAMES)
    numbered_names = city_names.withColumn("line", monotonically_increasing_id())
    return numbered_names.groupBy("city").agg(
        max_by("city_en", "line").alias("city_en")
    )
