"""Running totals that are kept in Spark's state store and written after every micro-batch.

No watermark is set, because late-arriving sales must always be counted. The state has one row per
period and location, or per file, and does not grow with the number of sales.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, date_sub, explode, lit
from pyspark.sql.streaming import StreamingQuery

from deedlens.functions.dates import claimed_quarter, week_start, year_quarter
from deedlens.plans.cleaning.records import clean_sales
from deedlens.plans.cleaning.regions import RegionLookup
from deedlens.plans.marts.seasonal import SEASONAL_KEYS, seasonal_patterns
from deedlens.plans.marts.staging import stage_sales
from deedlens.plans.quality.files import load_quality_metrics
from deedlens.schemas import INT, build_schema
from deedlens.settings import session_settings
from deedlens.sources.parquet_table import ParquetTable
from deedlens.streaming.streams import start

DAYS_PER_WEEK = 7
MIN_STATE_PARTITIONS = 8

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class RunningTotals:
    """A streaming aggregation by ``keys``, written to ``folder`` and partitioned by ``period``."""

    totals: DataFrame
    keys: Sequence[str]
    period: Column
    folder: str

    def start(
        self, checkpoint_dir: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. Each batch upserts the totals it changed, so replays are idempotent.

        The first run fixes the number of state partitions: the session's shuffle partitions if
        set, and otherwise one per core, since every partition is committed in every batch.
        """
        table = self._table()
        writer = (
            self.totals.withColumn("period", self.period.cast("int"))
            .writeStream.outputMode("update")
            .foreachBatch(lambda batch_df, _: table.upsert(batch_df, self.keys))
        )
        default_partitions = max(
            table.spark.sparkContext.defaultParallelism, MIN_STATE_PARTITIONS
        )
        num_partitions = table.spark.conf.get(
            _SHUFFLE_PARTITIONS_KEY, str(default_partitions)
        )
        with session_settings(table.spark, {_SHUFFLE_PARTITIONS_KEY: num_partitions}):
            return start(writer, checkpoint_dir, trigger_interval)

    def read(self) -> DataFrame:
        """Read the totals as of the last completed batch."""
        return self._table().read().drop("period")

    def _table(self) -> ParquetTable:
        schema = build_schema(self.totals.schema, period=INT)
        return ParquetTable(self.totals.sparkSession, self.folder, schema, ["period"])


def build_seasonal_totals(
    records: DataFrame, regions: RegionLookup, output_dir: str
) -> RunningTotals:
    """Aggregate sales count and value per region and quarter from a stream of raw records."""
    totals = seasonal_patterns(stage_sales(clean_sales(records, regions)), medians=())
    return RunningTotals(totals, SEASONAL_KEYS, col("year"), output_dir)


def build_load_monitor(
    records: DataFrame, regions: RegionLookup, output_dir: str
) -> RunningTotals:
    """Count rejected, undated and unmapped records per file from a stream of raw records."""
    file_quarter = claimed_quarter(col("source_file"))
    return RunningTotals(
        load_quality_metrics(records, regions),
        ["source_file"],
        file_quarter,
        output_dir,
    )


def build_city_window_totals(
    sales: DataFrame, output_dir: str, weeks: int = 4
) -> RunningTotals:
    """Aggregate each city's sales over sliding windows of ``weeks`` weeks, starting every Sunday.

    Windows are computed on dates, not timestamps, so time zones and DST cannot shift them.
    """
    day_offsets = lit([week * DAYS_PER_WEEK for week in range(weeks)])
    window_start = date_sub(week_start(col("date_gregorian")), "days_back")
    totals = (
        stage_sales(sales)
        .dropna(subset=["city", "date_gregorian"])
        .withColumn("days_back", explode(day_offsets))
        .groupBy(
            "region_en",
            "city",
            window_start.alias("window_start"),
            date_add(window_start, weeks * DAYS_PER_WEEK).alias("window_end"),
        )
        .agg(
            count("*").alias("transaction_count"),
            F.sum("price").alias("total_value"),
            F.max("price").alias("largest_price"),
        )
    )
    keys = ["region_en", "city", "window_start"]
    return RunningTotals(totals, keys, year_quarter(col("window_start")), output_dir)
