"""Derive aliases for city and district names, which unlike regions have no curated alias table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    struct,
)

from deedlens.functions.text import all_non_empty
from deedlens.keys import CITY_KEY
from deedlens.operators.components import connected_components
from deedlens.operators.joins import lookup_join
from deedlens.operators.spelling import fuzzy_join, build_single_edit_edges
from deedlens.runtime import checkpoint

LETTERS_PER_EDIT = 3


def suggest_city_names(
    sales_df: DataFrame, max_edits: int = 3, min_ratio: int = 20
) -> DataFrame:
    """Fuzzy-match city spellings to a name in their region at least ``min_ratio`` times as frequent.

    A misspelt city appears as a separate city in the marts, so the real one is undercounted. The
    edit distance is also limited by name length: at most one edit per three letters. Ties are
    broken by the highest row count.
    """
    city_counts_df = checkpoint(
        sales_df.filter(all_non_empty("city"))
        .groupBy(*CITY_KEY)
        .agg(count("*").alias("row_count"))
    )
    candidates_df = city_counts_df.filter(col("row_count") >= min_ratio).toDF(
        "region_en", "suggested_city", "suggested_rows"
    )
    is_plausible = (col("suggested_rows") >= min_ratio * col("row_count")) & (
        col("edit_distance") * LETTERS_PER_EDIT <= length("suggested_city")
    )
    return fuzzy_join(
        city_counts_df,
        "city",
        candidates_df,
        "suggested_city",
        max_edits,
        within=["region_en"],
        condition=is_plausible,
        tie_break=-col("suggested_rows"),
    )


def cluster_district_spellings(sales_df: DataFrame) -> DataFrame:
    """Cluster district spellings within each city, ignoring rows with no city or district."""
    valid_df = sales_df.filter(all_non_empty("city", "district"))
    return cluster_spellings(valid_df, "district", within=CITY_KEY)


def cluster_spellings(df: DataFrame, col_name: str, within: Sequence[str]) -> DataFrame:
    """Cluster the spellings in ``col_name`` into connected components linked by single edits.

    Returns each distinct spelling with its ``row_count``, its cluster's most frequent spelling as
    ``canonical_<col_name>``, and the cluster's spelling and row counts.
    """
    spellings_df = checkpoint(
        df.groupBy(*within, col_name)
        .agg(count("*").alias("row_count"))
        .withColumn("node", monotonically_increasing_id())
    )
    components_df = connected_components(
        build_single_edit_edges(spellings_df, col_name, within)
    )
    members_df = spellings_df.join(components_df, "node", "left")
    clusters_df = (
        members_df.filter(col("component").isNotNull())
        .groupBy("component")
        .agg(
            F.min(struct(-col("row_count"), col_name))[col_name].alias("commonest"),
            count("*").alias("spellings"),
            F.sum("row_count").alias("rows"),
        )
    )
    return lookup_join(members_df, clusters_df, ["component"]).select(
        *within,
        col_name,
        "row_count",
        coalesce("commonest", col_name).alias(f"canonical_{col_name}"),
        coalesce("spellings", lit(1)).alias("group_spellings"),
        coalesce("rows", "row_count").alias("group_rows"),
    )
