"""Helpers for inspecting the physical plan and metrics of a collected DataFrame."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame


def get_plan_text(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def iter_plan_nodes(df: DataFrame) -> Iterator[Any]:
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack.extend(
                node.children().apply(index) for index in range(node.children().size())
            )


def sum_plan_metric(df: DataFrame, node_prefix: str, metric_name: str) -> int:
    nodes = [
        node for node in iter_plan_nodes(df) if node.nodeName().startswith(node_prefix)
    ]
    return sum(node.metrics().apply(metric_name).value() for node in nodes)


def count_shuffled_rows(df: DataFrame) -> int:
    return sum_plan_metric(df, "Exchange", "shuffleRecordsWritten")


def find_leaf_shuffles(df: DataFrame) -> list[Any]:
    """Return the Exchange nodes that have no other Exchange in their subtree."""
    shuffles = [node for node in iter_plan_nodes(df) if node.nodeName() == "Exchange"]
    return [node for node in shuffles if "Exchange" not in node.child().toString()]
