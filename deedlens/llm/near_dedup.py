"""Cluster near-duplicate documents using a multi-index Hamming join on MinHash signatures.

1. Rows with identical shingle sets collapse into one *node*, so exact duplicates add no more work.
2. Nodes are bucketed by LSH key. Every pair within the Hamming threshold shares a bucket, and these
   candidate pairs connect the nodes into *candidate clusters*.
3. Only texts in candidate clusters are shingled again. Candidate pairs are verified by exact
   Jaccard similarity, and the verified edges define the final connected components.

No step materializes all pairs of a bucket or cluster, or loads a large one into a single task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from deedlens.llm.batches import slice_batches
from deedlens.llm.group_links import NeighborFinder, link_within_groups
from deedlens.llm.minhash import (
    SimilarityConfig,
    generate_lsh_keys,
    shingle_sets,
    compute_signatures,
)
from deedlens.llm.rows import ROW_KEY, join_on_row_key, row_key, join_findings
from deedlens.operators.components import connected_components
from deedlens.operators.joins import lookup_join
from deedlens.runtime import store

MEMBERS_PER_BLOCK = 1024

# Texts with more shingles than this count as multiple members when sizing a block.
_SHINGLES_PER_MEMBER = 1024
# A key is considered hot if at least this many sampled nodes share it.
_HOT_KEY_SAMPLE_THRESHOLD = 16


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component of similar texts,
    and that document is the one kept. The full text is ASCII-lowercased and split on whitespace.
    ``block_size`` controls how much a task compares at once and does not affect the result.

    Texts that are null or have no words never match. Rows with the same id are each matched on
    their own text, and null ids sort last. The similarity threshold is inclusive. Other columns are
    ignored, and empty input returns an empty result.
    """
    return _assign_components(docs, similarity, block_size).drop("row_hash")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Drop near-duplicates, preserving all columns and keeping one row per distinct id and text."""
    kept_keys = (
        _assign_components(docs, similarity, block_size).filter("kept").select(*ROW_KEY)
    )
    dedup_window = Window.partitionBy(*ROW_KEY).orderBy(
        to_json(col("row").dropFields("text"))
    )
    ranked_df = join_findings(docs, kept_keys, "left_semi").withColumn(
        "copy_no", row_number().over(dedup_window)
    )
    return ranked_df.filter(col("copy_no") == 1).select("row.*")


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    signatures = store(compute_signatures(docs, similarity), "signatures")
    nodes = _deduplicate_shingle_sets(signatures)
    signature_payloads = nodes.select("node", col("signature").alias("payload"))
    buckets = _build_candidate_buckets(nodes, similarity, block_size)
    candidate_edges = link_within_groups(
        buckets,
        signature_payloads,
        partial(_hamming_neighbor_finder, similarity),
        block_size,
    )

    candidate_clusters = nodes.join(connected_components(candidate_edges), "node")
    shingled_df = store(
        _with_shingle_payloads(docs, candidate_clusters, similarity, block_size),
        "shingle_sets",
    )
    members = shingled_df.drop("payload")
    payloads = shingled_df.select("node", "payload")
    verified_edges = link_within_groups(
        members, payloads, partial(_jaccard_neighbor_finder, similarity), block_size
    )

    clustered_nodes = nodes.select("node", "doc_id").join(
        connected_components(verified_edges), "node"
    )
    canonical_ids = clustered_nodes.groupBy("component").agg(
        F.min("doc_id").alias("leader")
    )
    node_canonical_ids = lookup_join(
        clustered_nodes.drop("doc_id"), canonical_ids, ["component"]
    )
    labels = (
        nodes.join(node_canonical_ids, "node", "left")
        .filter(col("leader").isNotNull() | (col("copies") > 1))
        .select("digest", coalesce("leader", "doc_id").alias("component_id"))
    )
    component_id = coalesce("component_id", "doc_id")
    return lookup_join(signatures, labels, ["digest"]).select(
        *ROW_KEY,
        "n_shingles",
        component_id.alias("component_id"),
        col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct non-empty shingle set, with its row count and first row key."""
    sortable_row = struct(
        col("doc_id").isNull().alias("no_id"), *ROW_KEY, "n_shingles", "signature"
    )
    nodes = (
        signatures.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min(sortable_row).alias("first"), count("*").alias("copies"))
        .select(
            "digest", "copies", "first.*", monotonically_increasing_id().alias("node")
        )
    )
    return store(nodes.drop("no_id"), "distinct_sets")


def _build_candidate_buckets(
    nodes: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return the members of each LSH bucket with multiple nodes, deduplicating identical buckets.

    Hot keys, which have too many nodes to collect into a list, are detected by sampling and salted
    by node. Sampling only affects how a key's rows are partitioned, never whether they are compared.
    """
    sample_modulus = max(block_size // _HOT_KEY_SAMPLE_THRESHOLD, 1)
    sampled_keys = generate_lsh_keys(
        nodes.filter(pmod(xxhash64("node"), sample_modulus) == 0), similarity
    )
    hot_keys = (
        sampled_keys.groupBy("key")
        .count()
        .filter(col("count") >= _HOT_KEY_SAMPLE_THRESHOLD)
    )
    salt = col("salt")
    buckets = (
        lookup_join(generate_lsh_keys(nodes, similarity), hot_keys, ["key"])
        .select(
            "key", "node", when(col("count").isNotNull(), col("node")).alias("salt")
        )
        .repartition("key", salt)
        .groupBy("key", salt)
        .agg(sort_array(collect_list("node")).alias("nodes"))
        .filter(salt.isNotNull() | (F.size("nodes") > 1))
    )
    group_id = when(salt.isNull(), xxhash64("nodes")).otherwise(col("key"))
    members = buckets.select(
        group_id.alias("group"), explode("nodes").alias("node")
    ).distinct()
    return store(members.withColumn("weight", lit(1)), "buckets")


def _with_shingle_payloads(
    docs: DataFrame,
    candidate_clusters: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
) -> DataFrame:
    """Return each cluster member with a ``payload`` of its signature followed by its shingles."""

    def build_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            doc_shingles = shingle_sets(batch["text"], similarity.shingle_words)
            payloads = [
                sig + s.tobytes()
                for sig, s in zip(batch["signature"].to_pylist(), doc_shingles)
            ]
            members = batch.select(["group", "node", "weight"])
            yield members.append_column("payload", pa.array(payloads))

    weight = least(ceil(col("n_shingles") / _SHINGLES_PER_MEMBER), lit(block_size))
    return (
        join_on_row_key(docs.select(*row_key(), "text"), candidate_clusters, "inner")
        .withColumns({"group": col("component"), "weight": weight})
        .select("group", "node", "weight", "signature", "text")
        .dropDuplicates(["node"])
        .mapInArrow(
            build_payloads, "group long, node long, weight long, payload binary"
        )
    )


def _hamming_neighbor_finder(
    similarity: SimilarityConfig, payloads: list[bytes]
) -> NeighborFinder:
    """Build a function that finds neighbors within the Hamming threshold, nearest first."""
    size = similarity.signature_size
    signature_bytes = b"".join(payload[:size] for payload in payloads)
    signatures = np.frombuffer(signature_bytes, np.uint8).reshape(-1, size)

    def find_neighbors(member: int, candidates: np.ndarray, _: np.ndarray) -> list[int]:
        distances = (signatures[candidates] != signatures[member]).sum(
            axis=1, dtype=np.uint16
        )
        within_threshold = distances <= similarity.max_distance
        return candidates[within_threshold][
            np.argsort(distances[within_threshold])
        ].tolist()

    return find_neighbors


def _jaccard_neighbor_finder(
    similarity: SimilarityConfig, payloads: list[bytes]
) -> NeighborFinder:
    """Build a function that finds Hamming neighbors whose shingle sets meet the Jaccard threshold."""
    find_hamming_neighbors = _hamming_neighbor_finder(similarity, payloads)
    doc_shingles = [
        np.frombuffer(payload, np.uint64, offset=similarity.signature_size)
        for payload in payloads
    ]
    encoded = pa.array(np.concatenate(doc_shingles)).dictionary_encode()
    codes = np.split(
        encoded.indices.to_numpy().astype(np.intp),
        np.cumsum([len(s) for s in doc_shingles]),
    )
    member_mask = np.zeros(len(encoded.dictionary), bool)

    def find_neighbors(
        member: int, candidates: np.ndarray, roots: np.ndarray
    ) -> Iterator[int]:
        member_mask[codes[member]] = True
        for candidate in find_hamming_neighbors(member, candidates, roots):
            if roots[candidate] != roots[member]:
                intersection_size = np.count_nonzero(member_mask[codes[candidate]])
                union_size = (
                    len(codes[member]) + len(codes[candidate]) - intersection_size
                )
                if 100 * intersection_size >= similarity.percent * union_size:
                    yield candidate
        member_mask[codes[member]] = False

    return find_neighbors
