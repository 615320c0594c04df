"""Publish the staging model, marts and alias table to a schema and run data quality checks."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from deedlens.jobs.check import format_failures, raise_on_failures
from deedlens.plans.marts.definitions import (
    MARTS,
    STAGING_TABLE,
    Mart,
    run_model_checks,
)
from deedlens.plans.marts.staging import stage_sales, staging_view_query
from deedlens.plans.marts.together import build_together
from deedlens.runtime import checkpoint, run_concurrently
from deedlens.schemas import ALIAS_FILE
from deedlens.sources.catalog import (
    ensure_schema,
    publish_table,
    publish_view,
    quoted,
    require_committed_table,
)

log = logging.getLogger(__name__)

ALIAS_TABLE = "region_aliases"


@dataclass(frozen=True)
class TransformReport:
    """``models`` has one row per published model; ``failures`` has one message per failed check."""

    models: DataFrame
    failures: tuple[str, ...]

    def require_passed(self) -> None:
        """Raise ``ChecksFailed`` if any check failed."""
        raise_on_failures(self.failures)


def publish_aliases(aliases: DataFrame, schema: str) -> DataFrame:
    """Overwrite the alias table in ``schema`` with the three alias file columns and return it."""
    ensure_schema(aliases.sparkSession, schema)
    return publish_table(aliases.to(ALIAS_FILE), f"{schema}.{ALIAS_TABLE}")


def transform(
    spark: SparkSession, source_table: str, schema: str, aliases: DataFrame
) -> TransformReport:
    """Rebuild all models in ``schema`` from ``source_table``, then run the data quality checks.

    Staging is a view, so the sales are not copied, and the marts and checks share scans. Raises if
    the source is uncommitted. Failed checks are reported, and the models are kept for inspection.
    """
    require_committed_table(spark, source_table)
    ensure_schema(spark, schema)
    source = quoted(source_table)
    steps = [
        partial(build_together, stage_sales(spark.table(source))),
        partial(publish_aliases, aliases, schema),
        partial(
            publish_view, spark, staging_view_query(source), f"{schema}.{STAGING_TABLE}"
        ),
    ]
    built, alias_table, _ = run_concurrently(spark, steps)

    def publish_mart(mart: Mart) -> tuple[str, DataFrame]:
        return mart.name, publish_table(built.marts[mart.name], f"{schema}.{mart.name}")

    marts = dict(
        run_concurrently(spark, [partial(publish_mart, mart) for mart in MARTS])
    )
    check_results = checkpoint(run_model_checks(built.totals, marts))
    failures = format_failures(check_results)
    for failure in failures:
        log.error("Check failed in %s: %s", schema, failure)
    return TransformReport(_summarize_models(check_results, alias_table), failures)


def _summarize_models(check_results: DataFrame, alias_table: DataFrame) -> DataFrame:
    model_summary = check_results.groupBy(col("table_name").alias("model_name")).agg(
        F.max("rows_checked").alias("row_count"),
        count("*").alias("checks_run"),
        count_if(~col("passed")).alias("checks_failed"),
    )
    alias_summary = alias_table.agg(
        lit(ALIAS_TABLE).alias("model_name"), count("*").alias("row_count")
    )
    return model_summary.unionByName(alias_summary, allowMissingColumns=True).fillna(0)
