"""Connected components by iterative graph contraction.

The method follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE
2020). Each iteration merges every node into its neighbour with the lowest hash. That removes a
constant fraction of the nodes on average, so even a long chain needs only O(log n) iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from deedlens.operators.joins import lookup_join
from deedlens.runtime import checkpoint
from deedlens.settings import get_max_group_rows


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list ``(left, right)`` with its ``component``.

    Node IDs are 64-bit integers, and a component is identified by one of its nodes. Nodes that
    only have self-loops are excluded.
    """
    max_group_rows = get_max_group_rows(edges.sparkSession)
    contractions: list[DataFrame] = []
    edges = _normalize_edges(edges)
    while edges.count() > max_group_rows:
        mapping = _select_representatives(edges, seed=len(contractions))
        contractions.append(mapping)
        edges = _normalize_edges(
            _relabel(_relabel(edges, "left", mapping), "right", mapping)
        )

    labels = _label_with_union_find(edges)
    for mapping in reversed(contractions):
        labels = _relabel(mapping, "component", labels)
    return checkpoint(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    low = least("left", "right")
    high = greatest("left", "right")
    undirected = edges.filter(low < high).select(low.alias("left"), high.alias("right"))
    return checkpoint(undirected.distinct())


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    left, right = (
        struct(xxhash64(endpoint, lit(seed)).alias("hash"), col(endpoint).alias("node"))
        for endpoint in ("left", "right")
    )
    return checkpoint(
        edges.withColumn("node", explode(array("left", "right")))
        .groupBy("node")
        .agg(F.min(least(left, right))["node"].alias("component"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    renamed = labels.select(col("node").alias(column), col("component").alias("_label"))
    joined = lookup_join(df, renamed, [column])
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")


def _label_with_union_find(edges: DataFrame) -> DataFrame:
    """Label components with union-find. The edges must fit in a single task."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}

        def find_root(node: int) -> int:
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            for left, right in zip(
                batch["left"].to_pylist(), batch["right"].to_pylist()
            ):
                low, high = sorted((find_root(left), find_root(right)))
                parent[high] = low
        nodes = list(parent)
        columns = [
            pa.array(nodes, pa.int64()),
            pa.array(map(find_root, nodes), pa.int64()),
        ]
        yield pa.record_batch(columns, names=["node", "component"])

    return edges.coalesce(1).mapInArrow(label_partition, "node long, component long")
