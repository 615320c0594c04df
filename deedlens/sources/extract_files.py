"""Read a directory of CSV extracts whose column order may differ from file to file.

Spark applies a single header to all files in a scan. The directory is therefore scanned once with
positional fields, which are mapped to named columns by joining a lookup table with one row per
file. The plan size is independent of the number of files and headers, and large files remain
splittable.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    size,
    substring_index,
    trim,
    url_decode,
    when,
)

from deedlens.operators.columns import union_by_name
from deedlens.operators.joins import lookup_join
from deedlens.runtime import checkpoint, store
from deedlens.schemas import TEXT, build_schema
from deedlens.settings import should_scan_for_headers
from deedlens.sources import filesystem
from deedlens.sources.layouts import (
    EXTRACT_PATTERN,
    RECORD_COLUMNS,
    REQUIRED_COLUMNS,
    describe_headers,
)

# Field values that are read as null.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# URI schemes for which a task can read just a file's first line, mapped to their PyArrow schemes.
ARROW_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}
_HADOOP_ONLY_CODECS = (".deflate", ".lz4", ".snappy")

_MAX_FILES_IN_ERROR = 10
_FIRST_LINES_SCHEMA = build_schema(file_path=TEXT, header_line=TEXT)


class ExtractError(ValueError):
    """Raised when the extract directory cannot be loaded."""


@dataclass(frozen=True)
class ExtractFiles:
    """A set of extract files whose headers have been read; see :func:`open_extracts`."""

    paths: Sequence[str]
    pattern: str
    headers: DataFrame
    file_count: int
    unloadable_count: int
    widest_header: int

    def require_loadable(self) -> None:
        """Raise :class:`ExtractError` if any file is missing the price, area or date header."""
        if not self.unloadable_count:
            return
        unloadable_files = self.headers.filter(~col("loadable")).orderBy("file_name")
        details = "; ".join(
            f"{file.file_name} lacks {', '.join(c for c in REQUIRED_COLUMNS if c in file.missing)}"
            for file in unloadable_files.take(_MAX_FILES_IN_ERROR)
        )
        raise ExtractError(
            f"{self.unloadable_count} file(s) cannot be loaded: {details}"
        )

    def file_names(self) -> DataFrame:
        """Return the ``source_file`` of every file, including files with no records."""
        return self.headers.select(col("file_name").alias("source_file"))

    def records(self, numbered: bool = False) -> DataFrame:
        """Return one row per data line with ``source_file``, ``layout`` and untrimmed string columns.

        ``has_city_district`` and ``has_district`` distinguish a missing column from a null value.
        If ``numbered`` is true, the lines are materialized and ``row_id`` is the record's row
        number within its file. Otherwise ``row_id`` is null.
        """
        field_names = [f"_field_{index}" for index in range(self.widest_header)]
        lines = (
            _create_reader(self.headers.sparkSession, self.pattern)
            .schema(build_schema(**dict.fromkeys(field_names, TEXT)))
            .csv(list(self.paths), header=True, escape='"')
            .withColumn("fields", array(*field_names))
            .select("_metadata.file_path", "_metadata.file_block_start", "fields")
        )
        if self.unloadable_count:
            lines = union_by_name([lines, *self._taken_for_headers()])
        lines = (
            _with_line_numbers(lines)
            if numbered
            else lines.withColumn("row_id", lit(None).cast("long"))
        )
        positions = [
            array_position("columns", name).cast("int") - 1 for name in RECORD_COLUMNS
        ]
        file_layouts = self.headers.select(
            "file_path",
            col("file_name").alias("source_file"),
            "layout",
            array(*positions).alias("positions"),
        )
        field_index = {
            name: col("positions")[index] for index, name in enumerate(RECORD_COLUMNS)
        }
        return lookup_join(lines, file_layouts, ["file_path"], "inner").select(
            "row_id",
            "source_file",
            "layout",
            *(
                _null_if_missing(get("fields", field_index[name])).alias(name)
                for name in field_index
            ),
            (field_index["city_district"] >= 0).alias("has_city_district"),
            (field_index["district"] >= 0).alias("has_district"),
        )

    def _taken_for_headers(self) -> Iterator[DataFrame]:
        """Yield placeholder rows for records that Spark dropped as headers.

        If a file's first line is empty, Spark treats its first record as the header. Such a file
        has no columns, so a row without fields is enough to restore that record.
        """
        blank_header_files = (
            self.headers.filter(col("header_line") == "").select("file_path").collect()
        )
        if blank_header_files:
            paths = [
                filesystem.literal_path(unquote(file.file_path))
                for file in blank_header_files
            ]
            non_blank_lines = self.headers.sparkSession.read.text(paths).filter(
                trim("value") != ""
            )
            yield non_blank_lines.select(
                "_metadata.file_path", lit(-1).alias("file_block_start")
            ).distinct()


def open_extracts(
    spark: SparkSession, paths: str | Sequence[str], pattern: str = EXTRACT_PATTERN
) -> ExtractFiles:
    """Read the headers of the matching files in a directory or a list of paths.

    An empty file is treated as having an empty header. Raises :class:`ExtractError` if no file
    matches.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    listing = _list_files(spark, paths, pattern)
    uris = listing.inputFiles()
    if not uris:
        raise ExtractError(f"No file matches {pattern} in {paths[0]}")

    is_arrow_scheme = filesystem.scheme(spark, paths[0]) in ARROW_SCHEMES
    if (
        is_arrow_scheme
        and not pattern.endswith(_HADOOP_ONLY_CODECS)
        and not should_scan_for_headers(spark)
    ):
        first_lines = _read_first_lines(listing.select("_metadata.file_path"))
    else:
        first_lines = _scan_first_lines(_create_reader(spark, pattern).text(paths))
    headers = checkpoint(_describe_first_lines(first_lines))
    if headers.count() < len(uris):
        # Spark lists empty files but schedules no tasks for them.
        seen_names = {
            file.file_name for file in headers.select("file_name").toLocalIterator()
        }
        empty_files = [
            (uri, "")
            for uri in uris
            if unquote(uri.rpartition("/")[2]) not in seen_names
        ]
        headers = headers.unionByName(
            _describe_first_lines(
                spark.createDataFrame(empty_files, _FIRST_LINES_SCHEMA)
            )
        )

    [(unloadable_count, max_column_count)] = headers.agg(
        count_if(~col("loadable")), F.max(size("headers"))
    ).collect()
    return ExtractFiles(
        paths, pattern, headers, len(uris), unloadable_count, max_column_count
    )


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a 1-based ``row_id`` per file, using per-split row counts to avoid shuffling the lines."""
    split_keys = ["file_path", "file_block_start"]
    split_rows = count("*")
    materialized_lines = store(
        lines.withColumn("serial", monotonically_increasing_id()), "extract_lines"
    )
    preceding_rows = (
        F.sum(split_rows).over(
            Window.partitionBy("file_path").orderBy("file_block_start")
        )
        - split_rows
    )
    offsets = materialized_lines.groupBy(split_keys).agg(
        (preceding_rows + 1 - F.min("serial")).alias("shift")
    )
    return lookup_join(materialized_lines, offsets, split_keys).withColumn(
        "row_id", col("serial") + col("shift")
    )


def _list_files(spark: SparkSession, paths: list[str], pattern: str) -> DataFrame:
    try:
        return _create_reader(spark, pattern).format("binaryFile").load(paths)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise ExtractError(
            f"No file matches {pattern}: {error.getMessage()}"
        ) from error


def _describe_first_lines(first_lines: DataFrame) -> DataFrame:
    return describe_headers(
        first_lines.withColumn("file_name", _base_name(col("file_path")))
    )


def _create_reader(spark: SparkSession, pattern: str) -> DataFrameReader:
    return spark.read.option("pathGlobFilter", pattern)


def _null_if_missing(field: Column) -> Column:
    return when(~field.isin(*NULL_MARKERS), field)


def _base_name(uri: Column) -> Column:
    """Return the URL-decoded last path segment of a URI, preserving literal plus signs."""
    return url_decode(replace(substring_index(uri, "/", -1), lit("+"), lit("%2B")))


def _read_first_lines(files: DataFrame) -> DataFrame:
    """Read each file's first line on the executors, stopping at the first line break."""
    fs_cache: dict[str, tuple[pyarrow.fs.FileSystem, str]] = {}

    def read_first_line(uri: str) -> str | None:
        uri_parts = urlsplit(uri)
        base_uri = f"{ARROW_SCHEMES[uri_parts.scheme]}://{uri_parts.netloc}/"
        if base_uri not in fs_cache:
            fs_cache[base_uri] = pyarrow.fs.FileSystem.from_uri(base_uri)
        fs, root = fs_cache[base_uri]
        buffer = b""
        with fs.open_input_stream(root.rstrip("/") + unquote(uri_parts.path)) as stream:
            while chunk := stream.read(4096):
                buffer += chunk
                if b"\n" in chunk or b"\r" in chunk:
                    break
        return (
            buffer.splitlines()[0].decode("utf-8", errors="replace") if buffer else None
        )

    def add_header_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [read_first_line(uri) for uri in batch["file_path"].to_pylist()]
            yield batch.append_column("header_line", pa.array(lines, pa.string()))

    return files.mapInArrow(add_header_lines, _FIRST_LINES_SCHEMA).dropna()


def _scan_first_lines(lines: DataFrame) -> DataFrame:
    """Find each file's first line with a full scan, which works on any storage Spark can read."""
    return (
        lines.select("_metadata.file_path", "_metadata.file_block_start", "value")
        .filter(col("file_block_start") == 0)
        .withColumn("serial", monotonically_increasing_id())
        .groupBy("file_path")
        .agg(min_by("value", "serial").alias("header_line"))
    )
