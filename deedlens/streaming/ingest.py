"""Ingest extract files as they arrive in the landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from deedlens.plans.cleaning.records import clean_sales
from deedlens.plans.cleaning.regions import RegionLookup
from deedlens.sources.extract_files import open_extracts
from deedlens.sources.filesystem import exists, literal_path
from deedlens.sources.lake import append_delivery
from deedlens.sources.layouts import EXTRACT_PATTERN
from deedlens.sources.lookup_files import read_alias_file
from deedlens.sources.parquet_table import ParquetTable
from deedlens.streaming import streams

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def ingest_arriving_files(
    extract_dir: str,
    alias_file: str,
    lake: ParquetTable,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    pattern: str = EXTRACT_PATTERN,
) -> StreamingQuery:
    """Clean each new matching file once and append its sales to an ``open_delivery_lake`` table.

    A CSV stream needs a fixed schema, but later files may have different headers. The stream
    therefore only discovers new files, and each micro-batch parses them using their own headers.
    A replayed batch overwrites its own partitions. A file that is empty or lacks a required header
    fails the stream until it is fixed or removed. Files must arrive atomically, e.g. via a rename.
    """
    spark = lake.spark
    streams.validate_checkpoint(
        spark, streams.get_last_stored_batch_id(lake), checkpoint_dir
    )

    def process_batch(_: DataFrame, batch_id: int) -> None:
        batch_files = streams.list_batch_files(spark, checkpoint_dir, batch_id)
        paths = [literal_path(path) for path in batch_files if exists(spark, path)]
        if not paths:
            return
        extracts = open_extracts(spark, paths, pattern)
        extracts.require_loadable()
        regions = RegionLookup.from_aliases(read_alias_file(spark, alias_file))
        sales = clean_sales(extracts.records(), regions)
        append_delivery(lake, sales, streams.get_batch_delivery_name(batch_id))

    file_stream = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(pathGlobFilter=pattern, maxFilesPerTrigger=streams.FILES_PER_BATCH)
        .options(**streams.NO_FILE_AGE_LIMIT_OPTIONS)
        .load(extract_dir)
        .select("path")
    )
    return streams.start(
        file_stream.writeStream.foreachBatch(process_batch),
        checkpoint_dir,
        trigger_interval,
    )
