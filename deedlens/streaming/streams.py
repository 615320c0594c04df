"""Shared helpers for reading streaming sources, starting queries and validating checkpoints."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, concat, lit, substring_index
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from deedlens.sources import filesystem
from deedlens.sources.parquet_table import ParquetTable

# Limits the size of a micro-batch, even when a stream starts with a large backlog.
FILES_PER_BATCH = 1000
# By default, Spark ignores files whose timestamp is more than a week older than the newest file's.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

_BATCH_PREFIX = "batch-"
_GLOB_CHARACTER_PATH_FILTER = r"*[\*\?\[\]\{\}\\]*"
_ENCODED_GLOB_CHARACTER_REGEX = r"\*|%(3F|5B|5C|5D|7B|7D)"
_GLOB_ERROR_MESSAGE = "A streamed file's name must not hold a glob character"


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream.

    Spark reads every file in a batch twice if any name contains a glob character such as ``[``.
    Such names are rejected up front; one that arrives later fails its batch before it is counted.
    """
    if invalid_paths := filesystem.glob_paths(
        spark, input_dir, _GLOB_CHARACTER_PATH_FILTER
    ):
        raise filesystem.StorageError(f"{_GLOB_ERROR_MESSAGE}: {invalid_paths[0]}")
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, **NO_FILE_AGE_LIMIT_OPTIONS
    )
    file_name = col("_metadata.file_name")
    error_message = concat(lit(f"{_GLOB_ERROR_MESSAGE}: "), file_name)
    file_name_check = assert_true(
        ~file_name.rlike(_ENCODED_GLOB_CHARACTER_REGEX), error_message
    )
    return reader.schema(schema).parquet(input_dir).filter(file_name_check.isNull())


def list_batch_files(
    spark: SparkSession, checkpoint_dir: str, batch_id: int
) -> list[str]:
    """Return a batch's file paths from the source log, since its rows would omit empty files."""
    log_paths = filesystem.glob_paths(
        spark, f"{checkpoint_dir}/sources/0", f"{batch_id}{{,.compact}}"
    )
    entries = spark.read.json(
        list(map(filesystem.literal_path, log_paths)), "path string, batchId long"
    )
    return [
        unquote(entry.path)
        for entry in entries.filter(col("batchId") == batch_id).collect()
    ]


def start(
    writer: DataStreamWriter, checkpoint_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that checkpoints to ``checkpoint_dir``.

    With a trigger interval such as ``"5 minutes"``, the query runs until stopped. Without one, it
    processes all available data and then stops, which suits scheduled jobs.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def get_batch_delivery_name(batch_id: int) -> str:
    """Return the name under which a batch is stored in a delivery lake."""
    return f"{_BATCH_PREFIX}{batch_id}"


def get_last_stored_batch_id(lake: ParquetTable) -> int:
    """Return the latest batch ID in a delivery lake, or -1 if there is none."""
    lake.require_own_layout()
    streamed_sales = lake.read().filter(col("delivery").startswith(_BATCH_PREFIX))
    batch_id = substring_index("delivery", _BATCH_PREFIX, -1).try_cast("long")
    [(last_batch_id,)] = streamed_sales.agg(F.max(batch_id)).fillna(-1).collect()
    return last_batch_id


def get_last_logged_batch_id(spark: SparkSession, log_dir: str) -> int:
    """Return the latest batch ID in a Spark metadata log, or -1 if there is none."""
    file_stems = [
        name.partition(".")[0] for name in filesystem.list_names(spark, log_dir)
    ]
    return max((int(stem) for stem in file_stems if stem.isdigit()), default=-1)


def validate_checkpoint(
    spark: SparkSession, last_written_batch_id: int, checkpoint_dir: str
) -> None:
    """Raise if the checkpoint is missing or stale relative to the last batch written to the sink.

    Batch IDs would otherwise be reused, duplicating some rows and losing others.
    """
    if last_written_batch_id > get_last_logged_batch_id(
        spark, f"{checkpoint_dir}/offsets"
    ):
        raise filesystem.StorageError(
            f"{checkpoint_dir} does not know batch {last_written_batch_id}."
        )
