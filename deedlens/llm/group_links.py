"""Link related members within groups of any size, without materializing all pairs.

A task compares the members of one *tile* and returns only a spanning forest of the matches. A group
within the weight limit is a single tile. A larger group is split into blocks, with the group's
pivot replicated to each. Members connected to the pivot within their block are *settled*: they are
already in the same component. A second pass builds tiles that pair the blocks of unsettled members
with each other and with the settled blocks. No connection is missed, and a very large group of
near-duplicates takes linear work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    size,
    struct,
    when,
    xxhash64,
)

from deedlens.operators.joins import Lookup, lookup_join
from deedlens.runtime import store

# Takes a member index, candidate indices and the current component roots, and yields the candidates
# related to the member. Roots are updated after each yield, so an expensive comparison can skip
# candidates that are already connected.
NeighborFinder = Callable[[int, np.ndarray, np.ndarray], Iterable[int]]
NeighborFinderFactory = Callable[[list[bytes]], NeighborFinder]


def link_within_groups(
    members_df: DataFrame,
    payloads_df: DataFrame,
    finder_factory: NeighborFinderFactory,
    block_weight: int,
) -> DataFrame:
    """Return ``left, right`` edges that span the connected components within each group.

    ``members_df`` has distinct rows of ``group``, ``node`` and ``weight``, and ``payloads_df`` has
    the binary ``payload`` of each ``node``; both are read more than once. ``finder_factory`` builds
    a neighbor finder from a tile's payloads.
    """
    group_sizes_df = members_df.groupBy("group").agg(
        ceil(F.sum("weight") / block_weight).alias("blocks"),
        F.min("node").alias("pivot"),
    )
    large_groups = Lookup(group_sizes_df.filter(col("blocks") > 1), ["group"])
    n_blocks = coalesce("blocks", lit(1))
    tile_ids = when(col("node") == col("pivot"), _index_range(n_blocks)).otherwise(
        array(_block_id(n_blocks))
    )
    tiles_df = (
        large_groups.join(members_df)
        .withColumn("side", lit(0))
        .withColumn("tile", explode(tile_ids))
    )
    links_df = store(_link_tiles(tiles_df, payloads_df, finder_factory), "block_links")
    if not large_groups.table.isEmpty():
        cross_tiles_df = _build_cross_block_tiles(
            large_groups.join(members_df, "inner"), links_df, block_weight
        )
        links_df = links_df.unionByName(
            _link_tiles(cross_tiles_df, payloads_df, finder_factory)
        )
    return links_df.select(col("node").alias("left"), col("root").alias("right"))


def _block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("group", "node"), n_blocks)


def _index_range(count: Column) -> Column:
    return sequence(lit(0).cast("long"), count - 1)


def _build_cross_block_tiles(
    members_df: DataFrame, links_df: DataFrame, block_weight: int
) -> DataFrame:
    """Build the tiles that pair each block of unsettled members with every block in its group."""
    is_open, n_open, n_settled, block = map(
        col, ("is_open", "n_open", "n_settled", "block")
    )
    flagged_df = members_df.join(links_df, ["group", "node"], "left").select(
        "group",
        "node",
        "weight",
        (coalesce("root", "node") != col("pivot")).alias("is_open"),
    )
    flagged_df = store(flagged_df, "settled_members")
    block_counts_df = flagged_df.groupBy("group").agg(
        ceil(F.sum(when(is_open, col("weight"))) / block_weight).alias("n_open"),
        ceil(F.sum(when(~is_open, col("weight"))) / block_weight).alias("n_settled"),
    )
    other_block = col("other")
    n_paired_blocks = n_open + when(is_open, n_settled).otherwise(0)
    return (
        lookup_join(flagged_df, block_counts_df.filter(n_open > 0), ["group"], "inner")
        .withColumn(
            "block",
            when(is_open, _block_id(n_open)).otherwise(n_open + _block_id(n_settled)),
        )
        .withColumn("other", explode(_index_range(n_paired_blocks)))
        .withColumn(
            "tile", greatest(block, other_block) * n_open + least(block, other_block)
        )
        .withColumn("side", signum(block - other_block).cast("int"))
    )


def _link_tiles(
    tiles_df: DataFrame, payloads_df: DataFrame, finder_factory: NeighborFinderFactory
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest connected node in its tile.

    Members on side 0 are all compared with each other. Those on side -1 are compared with side 1.
    """

    def link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            member_lists = batch["members"]
            sides, nodes, payloads = member_lists.flatten().flatten()
            sides, nodes = sides.to_numpy(), nodes.to_numpy()
            offsets = member_lists.offsets.to_numpy() - member_lists.offsets[0].as_py()
            roots = nodes.copy()
            for start, end in zip(offsets, offsets[1:]):
                _merge_components(
                    roots[start:end],
                    sides[start:end],
                    finder_factory(payloads[start:end].to_pylist()),
                )
            groups = np.repeat(batch["group"].to_numpy(), np.diff(offsets))
            yield pa.record_batch(
                {"group": groups, "node": nodes, "root": roots}
            ).filter(nodes != roots)

    return (
        tiles_df.select("group", "tile", "side", "node")
        .join(payloads_df, "node")
        .repartition("group", "tile")
        .groupBy("group", "tile")
        .agg(collect_list(struct("side", "node", "payload")).alias("members"))
        .filter(size("members") > 1)
        .mapInArrow(link_batches, "group long, node long, root long")
    )


def _merge_components(
    roots: np.ndarray, sides: np.ndarray, find_neighbors: NeighborFinder
) -> None:
    for member in range(len(roots) - 1):
        remaining = slice(member + 1, None)
        is_candidate = (roots[remaining] != roots[member]) & (
            sides[remaining] == -sides[member]
        )
        if is_candidate.any():
            for neighbor in find_neighbors(
                member, member + 1 + np.flatnonzero(is_candidate), roots
            ):
                min_root, max_root = sorted((roots[member], roots[neighbor]))
                if min_root != max_root:
                    roots[roots == max_root] = min_root
