"""Incrementally refresh stored marts by recomputing only the groups affected by a delivery.

Exact medians cannot be merged, so the sales are retained and each affected group is recomputed from
all of its sales. No metric depends on its own previous value, which makes every step idempotent.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from deedlens.operators.joins import lookup_join
from deedlens.plans.marts.definitions import GROWTH_MART, MARTS, Mart
from deedlens.plans.marts.groups import (
    GROUP_KEYS,
    build_group_aggregates,
    get_group_aggregator,
)
from deedlens.plans.marts.growth import rank_cities
from deedlens.plans.marts.staging import MART_KEYS, stage_sales
from deedlens.runtime import checkpoint, run_concurrently
from deedlens.schemas import YEARLY_CITY_STATS
from deedlens.sources.lake import append_delivery, open_delivery_lake, read_delivery
from deedlens.sources.parquet_table import (
    ParquetTable,
    Partitions,
    build_partition_filter,
)


class MartStore:
    """A directory holding the sales from all deliveries and the marts built from them."""

    def __init__(self, spark: SparkSession, folder: str, marts: Sequence[Mart] = MARTS):
        self._spark = spark
        self._folder = folder
        self._marts = tuple(marts)
        self.sales = open_delivery_lake(spark, f"{folder}/sales")

    def read(self, mart: Mart) -> DataFrame:
        """Read a stored mart."""
        return self._table(mart).read()

    def add_delivery(self, sales: DataFrame, delivery: str) -> Partitions:
        """Store cleaned sales as ``delivery``, refresh the marts and return the affected quarters.

        A redelivery may have removed sales from any group in its quarters, so those quarters are
        rebuilt in full.
        """
        is_redelivery = append_delivery(self.sales, sales, delivery)
        delivery_df = read_delivery(self.sales, delivery).dropna(subset="year")
        quarters = _collect_distinct(delivery_df, ["year", "quarter"])
        if quarters:
            affected_groups_df = stage_sales(delivery_df).select(*MART_KEYS).distinct()
            self._refresh(
                quarters, None if is_redelivery else checkpoint(affected_groups_df)
            )
        return quarters

    def _table(self, mart: Mart) -> ParquetTable:
        partition_by = [] if mart is GROWTH_MART else ["year", "quarter"]
        return ParquetTable(
            self._spark, f"{self._folder}/{mart.name}", mart.schema, partition_by
        )

    def _refresh(self, quarters: Partitions, groups: DataFrame | None) -> None:
        """Refresh the marts, sharing scans for the default three and otherwise scanning per mart."""
        filter_affected = partial(_filter_affected_rows, quarters, groups)
        shared_aggregates = {}
        if self._marts == MARTS:
            shared_aggregates = build_group_aggregates(
                self._nearby(_get_affected_partitions(GROWTH_MART, quarters), groups),
                filter_affected,
            )

        def aggregate_mart(mart: Mart) -> DataFrame:
            staged_df = self._nearby(_get_affected_partitions(mart, quarters), groups)
            return get_group_aggregator(mart)(filter_affected(mart, staged_df))

        def refresh_mart(mart: Mart) -> None:
            aggregated_df = (
                shared_aggregates[mart.name]
                if shared_aggregates
                else aggregate_mart(mart)
            )
            self._store(mart, aggregated_df, whole_periods=groups is None)

        run_concurrently(
            self._spark, [partial(refresh_mart, mart) for mart in self._marts]
        )

    def _nearby(self, partitions: Partitions, groups: DataFrame | None) -> DataFrame:
        """Return staged sales, listing only ``partitions`` and reading only the groups' regions."""
        staged_df = stage_sales(self.sales.read_partitions(partitions))
        if groups is None:
            return staged_df
        return staged_df.filter(
            build_partition_filter(_collect_distinct(groups, ["region_en"]))
        )

    def _store(self, mart: Mart, rows: DataFrame, whole_periods: bool) -> None:
        """Upsert the rows, or overwrite their partitions if ``whole_periods`` is set.

        The growth mart is re-ranked from yearly city stats, which are stored like the other marts.
        """
        table = self._table(mart)
        if mart is GROWTH_MART:
            path = f"{self._folder}/yearly_city_stats"
            table = ParquetTable(self._spark, path, YEARLY_CITY_STATS, ["year"])
        if whole_periods:
            table.recover()
            table.overwrite_partitions(rows)
        else:
            table.upsert(rows, _get_group_key(mart))
        if mart is GROWTH_MART:
            self._table(GROWTH_MART).overwrite(rank_cities(table.read()))


def _get_group_key(mart: Mart) -> Sequence[str]:
    return GROUP_KEYS[mart.name] if mart is GROWTH_MART else mart.key


def _get_affected_partitions(mart: Mart, quarters: Partitions) -> Partitions:
    return (
        [{"year": quarter["year"]} for quarter in quarters]
        if mart is GROWTH_MART
        else quarters
    )


def _filter_affected_rows(
    quarters: Partitions, groups: DataFrame | None, mart: Mart, rows: DataFrame
) -> DataFrame:
    """Filter rows to the mart's affected groups, or its affected partitions without ``groups``."""
    if groups is None:
        return rows.filter(
            build_partition_filter(_get_affected_partitions(mart, quarters))
        )
    join_key = _get_group_key(mart)
    return lookup_join(rows, groups.select(*join_key).distinct(), join_key, "left_semi")


def _collect_distinct(rows: DataFrame, columns: Sequence[str]) -> Partitions:
    return [row.asDict() for row in rows.select(*columns).distinct().collect()]
