"""A quarterly price index adjusted for changes in the mix of properties sold.

Log unit prices are fitted by least squares with market and quarter fixed effects. There may be
millions of markets, but each market effect can be eliminated using only that market's rows. This
leaves a linear system with one unknown per quarter, which Spark aggregates in a single pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    collect_list,
    count,
    exp,
    get,
    lit,
    size,
    struct,
)

from deedlens.keys import LOCAL_MARKET_KEY
from deedlens.operators.columns import sort_hash
from deedlens.plans.marts.staging import log_unit_price
from deedlens.runtime import checkpoint

# Bounds the size of the linear system; exceeds the number of quarters in the valid year range.
MAX_QUARTERS = 2400
BASE_INDEX = 100.0


def mix_adjusted_index(
    staged: DataFrame, market_keys: Sequence[str] = LOCAL_MARKET_KEY
) -> DataFrame:
    """Return the transaction count and price index per quarter, with the first quarter at 100.

    The index is null for quarters not connected to the first through a chain of shared markets.
    """
    market_quarters = checkpoint(
        staged.filter(col("year_quarter").isNotNull())
        .groupBy(*market_keys, "year_quarter")
        .agg(count("*").alias("sales"), avg(log_unit_price()).alias("level"))
    )
    counts = market_quarters.groupBy("year_quarter").agg(
        F.sum("sales").alias("transaction_count")
    )
    quarters = [
        row.year_quarter
        for row in counts.orderBy("year_quarter").take(MAX_QUARTERS + 1)
    ]
    if len(quarters) > MAX_QUARTERS:
        raise ValueError(
            f"year_quarter has over {MAX_QUARTERS} values, so it is not a quarter."
        )

    effects = (
        _solve_quarter_effects(
            _build_normal_equations(market_quarters, market_keys, quarters)
        )
        if quarters
        else []
    )
    position = array_position(lit(quarters).cast("array<int>"), col("year_quarter"))
    effect = get(lit(effects).cast("array<double>"), position.cast("int") - 1)
    return counts.withColumn("price_index", BASE_INDEX * exp(effect))


def _build_normal_equations(
    market_quarters: DataFrame, market_keys: Sequence[str], quarters: list[int]
) -> np.ndarray:
    """Build the normal equations for the quarter effects, with the right-hand side appended."""
    num_quarters = len(quarters)

    def accumulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        system = np.zeros((num_quarters, num_quarters + 1))
        for batch in batches:
            histories = batch["history"]
            quarter, sales, level = (
                field.to_numpy() for field in histories.flatten().flatten()
            )
            market_index = np.repeat(
                np.arange(len(batch)), histories.value_lengths().to_numpy()
            )
            weights, sums = np.zeros((2, len(batch), num_quarters))
            indices = market_index, np.searchsorted(quarters, quarter)
            weights[indices], sums[indices] = sales, sales * level
            shares = weights / weights.sum(axis=1, keepdims=True)
            system[:, :num_quarters] += (
                np.diag(weights.sum(axis=0)) - weights.T @ shares
            )
            system[:, num_quarters] += sums.sum(axis=0) - shares.T @ sums.sum(axis=1)
        nonzero_indices = np.flatnonzero(system)
        yield pa.record_batch(
            {"entry": nonzero_indices, "value": system.ravel()[nonzero_indices]}
        )

    totals = (
        market_quarters.groupBy(sort_hash(market_keys), *market_keys)
        .agg(collect_list(struct("year_quarter", "sales", "level")).alias("history"))
        .filter(size("history") > 1)
        .select("history")
        .mapInArrow(accumulate_partition, "entry long, value double")
        .groupBy("entry")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    system = np.zeros((num_quarters, num_quarters + 1))
    system.flat[totals["entry"].to_numpy()] = totals["value"].to_numpy()
    return system


def _solve_quarter_effects(system: np.ndarray) -> list[float | None]:
    """Solve for each quarter's effect relative to the first; ``None`` if not connected to it."""
    matrix, rhs = system[:, :-1], system[:, -1]
    connected = np.arange(len(matrix)) == 0
    while (frontier := (matrix[connected] != 0).any(axis=0) & ~connected).any():
        connected |= frontier
    free_indices = np.flatnonzero(connected)[1:]
    effects = np.zeros(len(matrix))
    effects[free_indices] = np.linalg.solve(
        matrix[np.ix_(free_indices, free_indices)], rhs[free_indices]
    )
    return [
        float(effect) if is_connected else None
        for effect, is_connected in zip(effects, connected)
    ]
