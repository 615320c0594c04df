"""Run a full refresh: ingest, transform and export, in that order."""

from __future__ import annotations

from pyspark.sql import SparkSession

from deedlens.jobs.export import export_published_marts
from deedlens.jobs.ingest import IngestReport, ingest
from deedlens.jobs.transform import transform
from deedlens.sources.layouts import EXTRACT_PATTERN
from deedlens.sources.lookup_files import read_alias_file


def refresh(
    spark: SparkSession,
    *,
    extract_dir: str,
    alias_file: str,
    lake_dir: str,
    table: str,
    schema: str,
    export_dir: str,
    pattern: str = EXTRACT_PATTERN,
) -> IngestReport:
    """Rebuild the lake, the warehouse table, the models and the exports from the extract files.

    Every stage fully overwrites its output, so an interrupted run is safe to retry. A failed data
    quality check raises ``ChecksFailed`` and leaves the existing exports unchanged.
    """
    report = ingest(spark, extract_dir, alias_file, lake_dir, table, pattern)
    transform(spark, table, schema, read_alias_file(spark, alias_file)).require_passed()
    export_published_marts(spark, schema, export_dir)
    return report
