"""Input tables, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deedlens import schemas

TABLE_SCHEMAS = {
    "warehouse_deeds": schemas.SALES,
    "standard_extracts": schemas.STANDARD_EXTRACTS,
    "alternate_extracts": schemas.ALTERNATE_EXTRACTS,
    "extract_lines": schemas.EXTRACT_LINES,
    "region_aliases": schemas.REGION_ALIASES,
    "city_names": schemas.CITY_NAMES,
    "report_selections": schemas.REPORT_SELECTIONS,
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )
