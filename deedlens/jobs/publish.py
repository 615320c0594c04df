"""Publish a delivery to the dashboard exports and report which mart figures changed."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from deedlens.jobs.check import format_failures
from deedlens.jobs.export import export_tables
from deedlens.jobs.reload import SalesByFile, parse_file_key
from deedlens.operators.columns import union_by_name
from deedlens.plans.cleaning.regions import RegionLookup
from deedlens.plans.marts.comparison import MART_DIFF_SCHEMA, changed_figures
from deedlens.plans.marts.definitions import MARTS, Mart, run_model_checks
from deedlens.plans.marts.staging import merge_roll_ups, roll_up, stage_sales
from deedlens.plans.marts.together import BuiltMarts, build_together
from deedlens.runtime import checkpoint, run_concurrently
from deedlens.sources import filesystem
from deedlens.sources.parquet_table import ParquetTable

SALES_FOLDER = "sales_by_file"


@dataclass(frozen=True)
class PublishResult:
    """The figures a delivery changed, and a message per failed check that blocked the export."""

    changes: DataFrame
    failures: tuple[str, ...]


class PublishedStore:
    """Stores sales partitioned by source file, their marts, and a change report per delivery."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self.sales = SalesByFile(spark, f"{folder}/{SALES_FOLDER}")
        self._summed: tuple[set[str], DataFrame] | None = None

    def read(self, mart: Mart) -> DataFrame:
        """Read a stored mart, which is empty before the first load. Raise if partially written."""
        table = self._table(mart)
        if filesystem.exists(self._spark, table.path):
            filesystem.require_success_marker(self._spark, table.path)
        return table.read()

    def load(self, sales: DataFrame) -> None:
        """Overwrite the sales table with already cleaned sales and rebuild the marts."""
        self.sales.load(sales)
        self._store(self._build().marts)

    def publish(
        self,
        records: DataFrame,
        regions: RegionLookup,
        delivery: str,
        export_dir: str,
        file_names: DataFrame | None = None,
    ) -> PublishResult:
        """Merge a delivery by file name, rebuild and validate the marts, and overwrite the exports.

        The change report is written once per delivery name, before the previous marts are
        overwritten, so retrying a run interrupted at any point produces the same report. If a
        check fails, the existing exports are left unchanged.
        """
        self.sales.reload(records, regions, file_names)
        built = self._build()
        # Checkpoint the new marts so the report and the table writes don't each recompute them.
        steps = [partial(checkpoint, mart) for mart in built.marts.values()]
        marts = dict(zip(built.marts, run_concurrently(self._spark, steps)))
        report_path = f"{self._folder}/changes/of-{quote(delivery, safe='')}"
        report = ParquetTable(self._spark, report_path, MART_DIFF_SCHEMA)
        if not filesystem.has_success_marker(self._spark, report_path):
            changes = [changed_figures(m, self.read(m), marts[m.name]) for m in MARTS]
            report.overwrite(union_by_name(changes))

        self._store(marts)
        stored_marts = {mart.name: self.read(mart) for mart in MARTS}
        failures = format_failures(run_model_checks(built.totals, stored_marts))
        if not failures:
            export_tables(self._spark, stored_marts, export_dir)
        return PublishResult(report.read(), failures)

    def _build(self) -> BuiltMarts:
        sales = self.sales.read("file_key")
        return build_together(
            stage_sales(sales), merge_roll_ups(self._totals_by_file(sales))
        )

    def _totals_by_file(self, sales: DataFrame) -> DataFrame:
        """Aggregate stored sales per source file, reading only what changed since the last call.

        Every write creates data files with new names, so comparing file listings detects any
        change to the table, including those from an external writer or an interrupted publish.
        """
        data_files = set(sales.inputFiles())
        # Grouping by an integer hash is cheaper than by a string. Colliding files share a group.
        pending = sales.withColumn("source_file", F.hash("file_key"))
        reused_totals = []
        if self._summed:
            cached_files, cached_totals = self._summed
            changed_keys = {parse_file_key(path) for path in data_files ^ cached_files}
            is_changed = col("source_file").isin(
                [F.hash(lit(key)) for key in changed_keys]
            )
            pending = pending.filter(is_changed)
            reused_totals = [cached_totals.filter(~is_changed)]
        totals = union_by_name(
            [roll_up(stage_sales(pending), "source_file"), *reused_totals]
        )
        self._summed = data_files, totals
        return totals

    def _table(self, mart: Mart) -> ParquetTable:
        return ParquetTable(self._spark, f"{self._folder}/{mart.name}", mart.schema)

    def _store(self, marts: Mapping[str, DataFrame]) -> None:
        steps = [
            partial(self._table(mart).overwrite, marts[mart.name]) for mart in MARTS
        ]
        run_concurrently(self._spark, steps)
