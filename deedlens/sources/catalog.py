"""Publish tables and views to the catalog, with their descriptions, for querying in SQL."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from deedlens.descriptions import (
    COLUMN_DESCRIPTIONS,
    SOURCE_DESCRIPTION,
    TABLE_DESCRIPTIONS,
)
from deedlens.runtime import get_shared_dir, generate_unique_name
from deedlens.sources import filesystem
from deedlens.sources.lake import LOAD_DIRS
from deedlens.sources.parquet_table import ParquetTable


def quoted(name: str) -> str:
    """Escape and backtick-quote each part of a dotted catalog name for use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _comment_clause(description: str | None) -> str:
    return f"COMMENT {_sql_string_literal(description)}" if description else ""


def _get_table_description(name: str) -> str | None:
    return TABLE_DESCRIPTIONS.get(name.rpartition(".")[2])


def _location_clause(spark: SparkSession, path: str) -> str:
    """Build a LOCATION clause with a fully qualified path.

    The catalog would resolve a relative path against its own directory.
    """
    return f"LOCATION {_sql_string_literal(filesystem.qualify_path(spark, path))}"


def _get_schema_name(spark: SparkSession, table_name: str) -> str:
    return table_name.rpartition(".")[0] or spark.catalog.currentDatabase()


def _get_table_path(spark: SparkSession, table_name: str) -> str:
    schema = spark.catalog.getDatabase(quoted(_get_schema_name(spark, table_name)))
    return f"{schema.locationUri}/{table_name.rpartition('.')[2]}"


def _require_not_managed(spark: SparkSession, name: str) -> None:
    """Dropping a managed table deletes its files, and no table made here is managed."""
    catalog = spark.catalog
    if (
        catalog.tableExists(quoted(name))
        and catalog.getTable(quoted(name)).tableType == "MANAGED"
    ):
        raise filesystem.StorageError(f"{name} is a managed table with its own data.")


def ensure_schema(
    spark: SparkSession, schema: str, location: str | None = None
) -> None:
    """Create a schema if it does not exist, at ``location`` or in the warehouse directory."""
    location_clause = _location_clause(spark, location) if location else ""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)} {location_clause}")


def create_work_schema(spark: SparkSession, prefix: str) -> str:
    """Create a schema in shared storage for one run's tables, and return its name."""
    schema = generate_unique_name(prefix)
    ensure_schema(spark, schema, f"{get_shared_dir(spark)}/{schema}")
    return schema


def register_table(table: ParquetTable, name: str) -> DataFrame:
    """Create or replace an external table over existing sales files, without copying them."""
    spark = table.spark
    if table.partition_by:
        table.require_own_layout()
    ensure_schema(spark, _get_schema_name(spark, name))
    partition_columns = ", ".join(map(quoted, table.partition_by))
    partition_clause = (
        f"PARTITIONED BY ({partition_columns}) " if partition_columns else ""
    )
    _require_not_managed(spark, name)
    spark.sql(f"DROP TABLE IF EXISTS {quoted(name)}")
    column_defs = ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()} "
        + _comment_clause(COLUMN_DESCRIPTIONS.get(field.name))
        for field in table.schema
    )
    spark.sql(
        f"CREATE TABLE {quoted(name)} ({column_defs}) USING parquet {_comment_clause(SOURCE_DESCRIPTION)} "
        f"{partition_clause}{_location_clause(spark, table.path)}"
    )
    if partition_columns:
        spark.catalog.recoverPartitions(quoted(name))
    return spark.table(quoted(name)).select(table.schema.names)


def require_committed_table(spark: SparkSession, name: str) -> None:
    """Raise if a table points to an uncommitted full load, which would silently give partial data."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(name)}").collect()
    for label, location, _ in details:
        if label == "Location" and location.endswith(LOAD_DIRS):
            if not filesystem.has_success_marker(spark, unquote(location)):
                filesystem.require_success_marker(spark, location)


def refresh_table(spark: SparkSession, name: str) -> None:
    """Refresh the session's cached file listing for a table, if the table exists."""
    if spark.catalog.tableExists(quoted(name)):
        spark.catalog.refreshTable(quoted(name))


def publish_table(df: DataFrame, name: str) -> DataFrame:
    """Save ``df`` as a table in an existing schema, and return that table.

    The table path is set explicitly so that files left by an interrupted run are overwritten,
    even if that run never registered the table in the catalog.
    """
    spark = df.sparkSession
    _require_not_managed(spark, name)
    table_path = _get_table_path(spark, name)
    filesystem.require_partition_layout(spark, table_path)
    column_metadata = {
        column: {"comment": comment} for column, comment in COLUMN_DESCRIPTIONS.items()
    }
    commented_df = df.select(
        *(df[c].alias(c, metadata=column_metadata.get(c)) for c in df.columns)
    )
    commented_df.write.saveAsTable(
        quoted(name), format="parquet", mode="overwrite", path=table_path
    )
    filesystem.write_success_marker(spark, table_path)
    if description := _get_table_description(name):
        spark.sql(
            f"COMMENT ON TABLE {quoted(name)} IS {_sql_string_literal(description)}"
        )
    return spark.table(quoted(name))


def open_published_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table saved by :func:`publish_table`, even in a later session with no metastore."""
    ensure_schema(spark, _get_schema_name(spark, name))
    table_path = _get_table_path(spark, name)
    filesystem.require_success_marker(spark, table_path)
    return spark.read.parquet(table_path)


def publish_view(spark: SparkSession, query: str, name: str) -> DataFrame:
    """Create or replace a view in an existing schema, and return it."""
    column_defs = ", ".join(
        f"{quoted(column)} {_comment_clause(COLUMN_DESCRIPTIONS.get(column))}"
        for column in spark.sql(query).columns
    )
    view_comment = _comment_clause(_get_table_description(name))
    spark.sql(
        f"CREATE OR REPLACE VIEW {quoted(name)} ({column_defs}) {view_comment} AS {query}"
    )
    return spark.table(quoted(name))
