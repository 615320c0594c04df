"""Run data quality checks on the published models and reconcile the marts with their source."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deedlens.operators.columns import union_by_name
from deedlens.plans.marts.comparison import matches_source
from deedlens.plans.marts.definitions import (
    GROWTH_MART,
    MARTS,
    MODEL_CHECKS,
    STAGING_TABLE,
    run_model_checks,
    build_marts_without_medians,
)
from deedlens.plans.marts.growth import with_growth_rank
from deedlens.plans.marts.staging import roll_up, stage_sales
from deedlens.runtime import checkpoint
from deedlens.schemas import TEXT, build_schema
from deedlens.sources.catalog import (
    open_published_table,
    quoted,
    require_committed_table,
)
from deedlens.sources.filesystem import StorageError

_DATA_DICTIONARY_SCHEMA = build_schema(
    table_name=TEXT,
    column_name=TEXT,
    data_type=TEXT,
    table_description=TEXT,
    column_description=TEXT,
    declared_checks=TEXT,
)


class ChecksFailed(RuntimeError):
    """Raised when the models fail their data quality checks."""


def format_failures(checks_df: DataFrame) -> tuple[str, ...]:
    """Return one message per failed check."""
    return tuple(
        "{table_name}.{column_name} fails {check_name} in {failing_rows} row(s)".format_map(
            check
        )
        for check in checks_df.filter(~col("passed")).collect()
    )


def raise_on_failures(failures: tuple[str, ...]) -> None:
    """Raise :class:`ChecksFailed` if there are any failures."""
    if failures:
        raise ChecksFailed("; ".join(failures))


def check_published(spark: SparkSession, source_table: str, schema: str) -> DataFrame:
    """Run the 13 data checks and reconcile each mart's counts, sums and ranks with the source.

    Nothing is rebuilt or modified. A missing model raises ``StorageError``. However, if none of the
    models is registered, as in a session without a metastore, staging is derived from the source.
    """
    require_committed_table(spark, source_table)
    table_names = {name: f"{schema}.{name}" for name in MODEL_CHECKS}
    registered = {
        name
        for name in table_names
        if spark.catalog.tableExists(quoted(table_names[name]))
    }
    if registered and (missing := table_names.keys() - registered):
        raise StorageError(f"{table_names[min(missing)]} is not published.")
    marts = {
        mart.name: open_published_table(spark, table_names[mart.name]) for mart in MARTS
    }

    source_df = roll_up(stage_sales(spark.table(quoted(source_table))))
    staging_df = (
        roll_up(spark.table(quoted(table_names[STAGING_TABLE])))
        if registered
        else source_df
    )
    expected = build_marts_without_medians(source_df)
    expected[GROWTH_MART.name] = with_growth_rank(expected[GROWTH_MART.name])
    reconciliations = [
        matches_source(mart, marts[mart.name], expected[mart.name]) for mart in MARTS
    ]
    return checkpoint(
        union_by_name([run_model_checks(staging_df, marts), *reconciliations])
    )


def build_data_dictionary(spark: SparkSession, tables: Mapping[str, str]) -> DataFrame:
    """List each column's type and descriptions from the catalog, along with its declared checks.

    ``tables`` maps display names to catalog table names.
    """
    rows = []
    for name, table in tables.items():
        table_description = spark.catalog.getTable(quoted(table)).description
        for column in spark.catalog.listColumns(quoted(table)):
            checks = sorted(
                c.name for c in MODEL_CHECKS.get(name, ()) if c.column == column.name
            )
            data_type = column.dataType.upper()
            rows.append(
                (
                    name,
                    column.name,
                    data_type,
                    table_description,
                    column.description,
                    ",".join(checks),
                )
            )
    return spark.createDataFrame(rows, _DATA_DICTIONARY_SCHEMA)
