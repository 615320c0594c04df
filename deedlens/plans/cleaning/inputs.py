"""Read the cleaning inputs from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deedlens.operators.columns import union_by_name
from deedlens.plans.cleaning.records import conform_to_records
from deedlens.plans.cleaning.regions import RegionLookup
from deedlens.sources.layouts import ALTERNATE, STANDARD
from deedlens.sources.tables import read_table


def read_records(spark: SparkSession, data_dir: str, *layouts: str) -> DataFrame:
    """Read and union the extract records of the given layouts (both by default)."""
    return union_by_name(
        conform_to_records(read_table(spark, data_dir, f"{layout}_extracts"), layout)
        for layout in layouts or (STANDARD, ALTERNATE)
    )


def read_regions(spark: SparkSession, data_dir: str) -> RegionLookup:
    """Build the region lookup from the data directory's alias table."""
    return RegionLookup.from_aliases(read_table(spark, data_dir, "region_aliases"))
