"""Canonicalize region names using the manually maintained alias table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    spark_partition_id,
)

from deedlens.functions.text import empty_to_null, strip_text, strip_to_null
from deedlens.operators.joins import fits_broadcast
from deedlens.operators.spelling import fuzzy_join
from deedlens.runtime import checkpoint
from deedlens.schemas import ALIAS_FILE

UNKNOWN_REGION = "Unknown"


@dataclass(frozen=True)
class RegionLookup:
    """Spelling and label lookup tables built from the alias table, each with one row per key."""

    spellings: DataFrame
    labels: DataFrame
    is_small: bool

    @classmethod
    def from_aliases(cls, aliases_df: DataFrame) -> RegionLookup:
        """Keep the latest alias per key, and check whether the table can be broadcast."""
        spellings_df = _build_variant_lookup(aliases_df).select(
            col("variant").alias("_name"), "canonical_ar"
        )
        labels_df = _build_label_lookup(aliases_df).withColumnRenamed(
            "canonical_ar", "_name"
        )
        return cls(spellings_df, labels_df, fits_broadcast(aliases_df))

    def canonicalize(self, df: DataFrame) -> DataFrame:
        """Replace ``region_ar`` with its canonical name and set ``region_en``.

        An unmatched spelling is left unchanged, without trimming, and is labelled ``Unknown``.
        """
        region = col("region_ar")
        canonical_df = self._look_up(df, strip_text(region), self.spellings).withColumn(
            "region_ar", coalesce("canonical_ar", region)
        )
        return (
            self._look_up(canonical_df, region, self.labels)
            .withColumn("region_en", coalesce("canonical_en", lit(UNKNOWN_REGION)))
            .drop("canonical_ar", "canonical_en")
        )

    def _look_up(
        self, df: DataFrame, join_key: Column, lookup_df: DataFrame
    ) -> DataFrame:
        """Left-join a lookup table, salting the skewed region key if it is too large to broadcast.

        The salt count is fixed because ``df`` may be a stream, whose keys cannot be counted upfront.
        """
        keyed_df = df.withColumn("_name", join_key)
        if self.is_small:
            return keyed_df.join(broadcast(lookup_df), "_name", "left").drop("_name")
        num_salts = df.sparkSession.sparkContext.defaultParallelism
        salted_df = keyed_df.withColumn("_salt", pmod(spark_partition_id(), num_salts))
        replicated_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
        )
        return salted_df.join(replicated_df, ["_name", "_salt"], "left").drop(
            "_name", "_salt"
        )


def describe_aliases(aliases_df: DataFrame) -> DataFrame:
    """Return each variant's canonical names and whether its alias rows conflict."""
    return (
        _build_variant_lookup(aliases_df)
        .join(_build_label_lookup(aliases_df), "canonical_ar", "left")
        .select("variant", "canonical_ar", "canonical_en", "line_count", "conflicting")
    )


def suggest_aliases(
    records_df: DataFrame, aliases_df: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return each ``Unknown`` spelling with the nearest variant within ``max_edits``, if any.

    Records are counted per spelling first, so the lookups and comparisons run once per spelling.
    """
    counts_df = records_df.groupBy("region_ar").count()
    spellings_df = counts_df.withColumn("spelling", strip_to_null(col("region_ar")))
    unmatched_df = checkpoint(
        RegionLookup.from_aliases(aliases_df)
        .canonicalize(spellings_df)
        .filter((col("region_en") == UNKNOWN_REGION) & col("spelling").isNotNull())
        .groupBy("spelling")
        .agg(F.sum("count").alias("row_count"))
    )
    variants_df = (
        _build_variant_lookup(aliases_df).select("variant", "canonical_ar").dropna()
    )
    nearest_df = fuzzy_join(
        unmatched_df.select("spelling"), "spelling", variants_df, "variant", max_edits
    )
    return unmatched_df.join(nearest_df, "spelling", "left").select(
        "spelling",
        "row_count",
        col("variant").alias("nearest_variant"),
        "edit_distance",
        col("canonical_ar").alias("suggested_region_ar"),
    )


def _filter_aliases_with_key(aliases_df: DataFrame, key: str) -> DataFrame:
    normalized_df = aliases_df.withColumns(
        {name: empty_to_null(col(name)) for name in ALIAS_FILE.names}
    )
    return normalized_df.filter(col(key).isNotNull())


def _latest_alias_value(col_name: str) -> Column:
    return max_by(col_name, "alias_id").alias(col_name)


def _build_variant_lookup(aliases_df: DataFrame) -> DataFrame:
    is_consistent = F.min("canonical_ar").eqNullSafe(F.max("canonical_ar"))
    return (
        _filter_aliases_with_key(aliases_df, "variant")
        .groupBy("variant")
        .agg(
            _latest_alias_value("canonical_ar"),
            count("*").alias("line_count"),
            (~is_consistent).alias("conflicting"),
        )
    )


def _build_label_lookup(aliases_df: DataFrame) -> DataFrame:
    valid_df = _filter_aliases_with_key(aliases_df, "canonical_ar")
    return valid_df.groupBy("canonical_ar").agg(_latest_alias_value("canonical_en"))
