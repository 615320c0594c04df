"""Deduplicate lines across documents using an LSM-style index of line hashes.

A *run* is a table of line hashes, bucketed and sorted by hash. Each new batch is aggregated to one
row per hash and anti-joined against the existing runs with a bucketed sort-merge join. The unseen
hashes are written as a new run. Once a level has ``fanout`` runs, they are compacted into one run
at the next level, so each batch joins a logarithmic number of runs without shuffling them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    btrim,
    coalesce,
    col,
    collect_set,
    concat_ws,
    length,
    lit,
    percentile_approx,
    posexplode,
    size,
    transform,
    when,
    xxhash64,
)

from deedlens.llm.rows import ROW_KEY, row_key, join_findings
from deedlens.llm.text import (
    WHITE_SPACE,
    lower_ascii,
    null_to_empty,
    index_array,
    split_lines,
)
from deedlens.operators.columns import union_by_name, with_columns_evaluated_once
from deedlens.operators.joins import null_safe_join
from deedlens.runtime import new_work_dir, store, generate_unique_name
from deedlens.settings import session_settings
from deedlens.sources import filesystem

MIN_KEY_CHARS = 10

# Use a 128-bit hash in two columns, since 64 bits would collide at a trillion lines.
_HASH_COLUMNS = ["hash_high", "hash_low"]
_RUN_SCHEMA = "hash_high long, hash_low long, doc_id long"
# Lets sort-merge joins use the sort order of the bucket files instead of re-sorting them.
_BUCKET_ORDERING_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class SortedRun(NamedTuple):
    """A run of the hashes first seen in ``fanout ** level`` batches, starting at ``first_batch``."""

    level: int
    first_batch: int


@dataclass(frozen=True)
class LineIndex:
    """Single-writer index of previously seen lines, stored as sorted runs in a shared ``folder``.

    Batch ids start at 0. The runs to join are derived from the batch id alone, so a new session can
    resume and an interrupted batch can safely be retried. Compaction does not delete its input
    runs. ``buckets`` and ``fanout`` must not change for an existing folder.
    """

    spark: SparkSession
    folder: str
    buckets: int
    fanout: int = 4

    def __post_init__(self) -> None:
        if self.fanout < 2:
            raise ValueError("A compaction must merge at least two runs.")

    def add(
        self, docs: DataFrame, batch_id: int, min_chars: int = MIN_KEY_CHARS
    ) -> DataFrame:
        """Index and deduplicate a batch as in :func:`dedup_lines`; earlier batches take priority."""
        return _summarize_dedup(
            _remove_lines(docs, self.add_lines(_hash_lines(docs, min_chars), batch_id))
        )

    def add_lines(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Index a batch of hashed lines and return those first seen in another document."""
        previous_runs = self.runs_before(batch_id)
        for run in previous_runs:
            self._compact(run)
        first_occurrences = lines.groupBy(*_HASH_COLUMNS).agg(
            F.min("doc_id").cast("long").alias("doc_id")
        )
        with self._opened(previous_runs) as run_dfs:
            new_hashes = first_occurrences.repartition(self.buckets, *_HASH_COLUMNS)
            for run in run_dfs:
                new_hashes = new_hashes.join(
                    run.hint("merge"), _HASH_COLUMNS, "left_anti"
                )
            self._write(new_hashes, SortedRun(0, batch_id))
        path = filesystem.literal_path(self._path(SortedRun(0, batch_id)))
        new_run_df = self.spark.read.schema(_RUN_SCHEMA).parquet(path)
        # Including doc_id in the join key spreads very common lines across tasks, avoiding skew.
        return null_safe_join(
            lines, new_run_df, [*_HASH_COLUMNS, "doc_id"], "left_anti"
        )

    def runs_before(self, batch_id: int) -> list[SortedRun]:
        """Return the minimal set of runs covering all earlier batches.

        Each digit of ``batch_id`` in base ``fanout`` gives the number of runs at that level.
        """
        runs, level = [], 0
        while batch_id:
            batch_id, n_runs = divmod(batch_id, self.fanout)
            run_size = self.fanout**level
            runs += [
                SortedRun(level, (batch_id * self.fanout + index) * run_size)
                for index in range(n_runs)
            ]
            level += 1
        return runs

    def _compact(self, run: SortedRun) -> None:
        """Ensure that ``run`` exists, merging runs from the level below if necessary."""
        path = self._path(run)
        if run.level and not filesystem.has_success_marker(self.spark, path):
            child_size = self.fanout ** (run.level - 1)
            child_runs = [
                SortedRun(run.level - 1, run.first_batch + i * child_size)
                for i in range(self.fanout)
            ]
            for child_run in child_runs:
                self._compact(child_run)
            with self._opened(child_runs) as run_dfs:
                self._write(
                    union_by_name(run_dfs).repartition(self.buckets, *_HASH_COLUMNS),
                    run,
                )
        filesystem.require_success_marker(self.spark, path)

    def _path(self, run: SortedRun) -> str:
        last_batch = run.first_batch + self.fanout**run.level - 1
        relative_path = f"level-{run.level}/batches-{run.first_batch}-{last_batch}-buckets-{self.buckets}"
        return filesystem.qualify_path(self.spark, f"{self.folder}/{relative_path}")

    def _write(self, hashes: DataFrame, run: SortedRun) -> None:
        """Write a run as bucketed, sorted Parquet files.

        Spark only supports bucketed writes to named tables, so this creates an external table and
        then drops it, leaving the files in place.
        """
        table_name = generate_unique_name("line_run")
        path = self._path(run)
        filesystem.require_partition_layout(self.spark, path)
        writer = hashes.write.bucketBy(self.buckets, *_HASH_COLUMNS).sortBy(
            *_HASH_COLUMNS
        )
        writer.saveAsTable(table_name, format="parquet", mode="overwrite", path=path)
        self.spark.sql(f"DROP TABLE {table_name}")
        filesystem.write_success_marker(self.spark, path)

    @contextmanager
    def _opened(self, runs: Sequence[SortedRun]) -> Iterator[list[DataFrame]]:
        table_names = [generate_unique_name("line_run") for _ in runs]
        bucket_cols = ", ".join(_HASH_COLUMNS)
        try:
            for name, run in zip(table_names, runs):
                self.spark.sql(
                    f"CREATE TABLE {name} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY ({bucket_cols}) "
                    f"SORTED BY ({bucket_cols}) INTO {self.buckets} BUCKETS LOCATION {{path}}",
                    path=self._path(run),
                )
            with session_settings(self.spark, _BUCKET_ORDERING_CONF):
                yield [self.spark.table(name) for name in table_names]
        finally:
            for name in table_names:
                self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def dedup_lines(
    docs: DataFrame, min_chars: int = MIN_KEY_CHARS, batches: int = 4
) -> DataFrame:
    """Deduplicate lines, returning ``doc_id``, ``n_lines``, ``n_dropped`` and ``text`` for each row.

    The deduplication key is the trimmed, ASCII-lowercased line. Lines whose key has at least
    ``min_chars`` code points are kept only in the document with the smallest ``doc_id`` containing
    that key, including any repeats within that document. The input is added to a new
    :class:`LineIndex` in up to ``batches`` id ranges; the batch count does not affect the result.

    Null or empty text counts as one empty line. Rows with the same id are treated as one document,
    and null ids sort last. Texts are not truncated, other columns are ignored, and empty input
    returns an empty result.
    """
    return _summarize_dedup(
        _remove_lines(docs, _find_duplicate_lines(docs, min_chars, batches))
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_KEY_CHARS, batches: int = 4
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`dedup_lines`, preserving all rows, columns and null texts."""
    deduped_df = _remove_lines(docs, _find_duplicate_lines(docs, min_chars, batches))
    text = when(col("row.text").isNotNull(), col("text"))
    return deduped_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _find_duplicate_lines(docs: DataFrame, min_chars: int, batches: int) -> DataFrame:
    spark = docs.sparkSession
    lines = _hash_lines(docs, min_chars)
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = LineIndex(spark, new_work_dir(spark, "line_index"), n_buckets, fanout=2)
    range_filters = enumerate(_build_id_range_filters(lines, batches))
    return union_by_name(
        index.add_lines(lines.filter(in_range), batch_id)
        for batch_id, in_range in range_filters
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    exploded_lines = posexplode(split_lines(null_to_empty("text"))).alias(
        "line_no", "line"
    )
    dedup_key = lower_ascii(btrim("line", lit(WHITE_SPACE)))
    keyed_df = with_columns_evaluated_once(
        docs.select(*row_key(), "text").select("*", exploded_lines), {"key": dedup_key}
    )
    hash_cols = [xxhash64(lit(name), "key").alias(name) for name in _HASH_COLUMNS]
    hashed_df = keyed_df.filter(length("key") >= min_chars).select(
        *ROW_KEY, "line_no", *hash_cols
    )
    return store(hashed_df, "line_hashes")


def _build_id_range_filters(lines: DataFrame, max_ranges: int) -> list[Column]:
    """Return predicates splitting ids into at most ``max_ranges`` ascending, similar-sized ranges."""
    doc_id = col("doc_id")
    quantiles = [index / max_ranges for index in range(1, max_ranges + 1)]
    [(upper_bounds,)] = lines.agg(percentile_approx(doc_id, quantiles)).collect()
    predicates, above_previous = [], lit(True)
    for upper_bound in sorted(set(upper_bounds or ()))[:-1]:
        predicates.append(above_previous & (doc_id <= upper_bound))
        above_previous = doc_id > upper_bound
    return [*predicates, above_previous | doc_id.isNull()]


def _remove_lines(docs: DataFrame, duplicate_lines: DataFrame) -> DataFrame:
    by_row = duplicate_lines.repartition("row_hash").groupBy(*ROW_KEY)
    joined_df = join_findings(docs, by_row.agg(collect_set("line_no").alias("dropped")))
    split_df = joined_df.withColumns(
        {
            "lines": split_lines(null_to_empty("row.text")),
            "dropped": coalesce("dropped", array()),
        }
    )
    kept_indices = array_except(index_array(size("lines")), "dropped")
    text = concat_ws(
        "\n", transform(kept_indices, lambda line_no: col("lines")[line_no])
    )
    return split_df.withColumn("text", text)


def _summarize_dedup(deduped_df: DataFrame) -> DataFrame:
    n_lines, n_dropped = (size(name).cast("long") for name in ("lines", "dropped"))
    return deduped_df.select(
        "doc_id", n_lines.alias("n_lines"), n_dropped.alias("n_dropped"), "text"
    )
