"""Load a directory of CSV extracts into the Parquet lake and the warehouse table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Observation, SparkSession

from deedlens.plans.cleaning.records import is_sale, parse_records
from deedlens.plans.cleaning.regions import RegionLookup
from deedlens.plans.quality.files import record_count_aggregates
from deedlens.plans.quality.profiles import profile_sales
from deedlens.schemas import SALES
from deedlens.sources.catalog import register_table
from deedlens.sources.extract_files import open_extracts
from deedlens.sources.lake import replace_lake, open_sales_lake
from deedlens.sources.layouts import EXTRACT_PATTERN
from deedlens.sources.lookup_files import read_alias_file

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """Input file and row counts, plus summary statistics for the loaded table."""

    files_found: int
    rows_read: int
    rows_rejected: int
    rows_kept: int
    rows_undated: int
    row_count: int
    region_count: int
    city_count: int
    first_year: int | None
    last_year: int | None


def ingest(
    spark: SparkSession,
    extract_dir: str,
    alias_file: str,
    lake_dir: str,
    table: str,
    pattern: str = EXTRACT_PATTERN,
) -> IngestReport:
    """Overwrite the lake with cleaned sales from all matching files and register it as ``table``.

    All headers are validated before anything is written. The table is external, so the lake's files
    are not copied, and it is repointed only after the new load completes. A failed load therefore
    leaves the previous table intact.
    """
    extracts = open_extracts(spark, extract_dir, pattern)
    extracts.require_loadable()
    region_lookup = RegionLookup.from_aliases(read_alias_file(spark, alias_file))
    parsed_df = parse_records(extracts.records(), region_lookup).select(SALES.names)

    # Observe row counts in the write stage, where retried tasks are not double-counted.
    clustered_df = open_sales_lake(spark, lake_dir).cluster(parsed_df)
    observation = Observation()
    observed_df = clustered_df.observe(
        observation,
        *(agg.alias(name) for name, agg in record_count_aggregates().items()),
    )
    lake = replace_lake(lake_dir, observed_df.filter(is_sale()))

    [profile] = profile_sales(register_table(lake, table)).collect()
    report = IngestReport(extracts.file_count, **observation.get, **profile.asDict())
    log.info("Loaded %s: %s", table, report)
    return report
