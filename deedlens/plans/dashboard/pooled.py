"""Pooled medians and quartiles per selection, which cannot be derived from the marts alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    struct,
    when,
)
from pyspark.sql.types import BinaryType

from deedlens.operators.columns import union_by_name
from deedlens.operators.pooled_medians import PooledMedians
from deedlens.plans.dashboard.selection import (
    distinct_region_pairs,
    resolve_selected_regions,
    is_year_selected,
)
from deedlens.plans.dashboard.tiles import aggregate_across_regions
from deedlens.plans.marts.deal_size import DEAL_SIZE_KEYS, round_metrics
from deedlens.plans.marts.staging import filter_known_classes
from deedlens.runtime import checkpoint, run_concurrently
from deedlens.schemas import INT, LONG, TEXT, build_schema
from deedlens.sources.parquet_table import ParquetTable

# A KLL sketch of this size takes under 30 kB and has a rank error of about 0.3%.
SKETCH_SIZE = 1024
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

SERIES_KEYS = ("year", "quarter", "classification_en")
SUMMARY_KEYS = build_schema(
    region_en=TEXT, year=INT, quarter=INT, classification_en=TEXT
)


def pooled_median_trend(staged_df: DataFrame, selections_df: DataFrame) -> DataFrame:
    """Compute exact median price and area per selection, quarter and class, alongside tile values.

    A cell is one row of the deal-size mart. Each cell forms its own pool, used for the tiles, and
    also belongs to one pool per selection that includes its region. The sales are scanned twice.
    """
    pooled_medians = PooledMedians(staged_df, DEAL_SIZE_KEYS, ["price", "area"])
    all_cells_df = checkpoint(pooled_medians.cells())
    selected_df = checkpoint(resolve_selected_regions(selections_df, all_cells_df))
    cells_df = filter_known_classes(all_cells_df).filter(col("quarter").isNotNull())
    cell_key = when(col("selection_id").isNull(), struct(*DEAL_SIZE_KEYS)).alias("cell")
    members_df = union_by_name(
        [cells_df, cells_df.join(selected_df, "region_en")]
    ).withColumn("pool", struct("selection_id", *SERIES_KEYS, cell_key))
    medians_df = pooled_medians.of(members_df).withColumnRenamed(
        "row_count", "transaction_count"
    )

    metrics = ["median_price", "median_area"]
    keys = ["selection_id", *SERIES_KEYS]
    mart_df = medians_df.filter(col("pool.cell").isNotNull()).select(
        "pool.cell.*", "transaction_count", lit(0.0).alias("total_value"), *metrics
    )
    tiles_df = aggregate_across_regions(
        round_metrics(mart_df, metrics), selected_df, *metrics
    )
    pooled_df = medians_df.select("pool.*", "*").select(
        *keys,
        "transaction_count",
        *(col(name).alias(f"pooled_{name}") for name in metrics),
    )
    return pooled_df.join(
        tiles_df.select(*keys, *(col(n).alias(f"tile_{n}") for n in metrics)), keys
    )


class PriceSketches:
    """Persisted price sketches of bounded size for querying selections without scanning sales."""

    def __init__(self, spark: SparkSession, base_dir: str):
        sketch_schema = build_schema(
            SUMMARY_KEYS, transaction_count=LONG, sketch=BinaryType()
        )
        name_schema = build_schema(region_en=TEXT, region_ar=TEXT)
        self.sketches = ParquetTable(spark, f"{base_dir}/sketches", sketch_schema)
        self.region_names = ParquetTable(spark, f"{base_dir}/region_names", name_schema)

    def rebuild(self, staged_df: DataFrame) -> None:
        """Write one sketch per region, quarter and class, plus the selectable region names."""
        sketches_df = staged_df.groupBy(SUMMARY_KEYS.names).agg(
            count("*").alias("transaction_count"),
            kll_sketch_agg_double("price", SKETCH_SIZE).alias("sketch"),
        )
        run_concurrently(
            staged_df.sparkSession,
            [
                lambda: self.sketches.overwrite(sketches_df),
                lambda: self.region_names.overwrite(distinct_region_pairs(staged_df)),
            ],
        )

    def quartiles(self, selections_df: DataFrame) -> DataFrame:
        """Return the exact count and approximate price quartiles per selection and class."""
        merged_df = (
            self.sketches.read()
            .join(
                resolve_selected_regions(selections_df, self.region_names.read()),
                "region_en",
            )
            .filter(is_year_selected())
            .groupBy("selection_id", "classification_en")
            .agg(
                F.sum("transaction_count").alias("transaction_count"),
                kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
            )
        )
        quartile_cols = {
            name: kll_sketch_get_quantile_double("sketch", lit(probability))
            for name, probability in QUARTILES.items()
        }
        return merged_df.withColumns(quartile_cols).drop("sketch")
