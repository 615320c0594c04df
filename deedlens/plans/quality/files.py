"""File-level quality checks: schema drift, row counts, late-arriving sales and file overlap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_set,
    count_if,
    explode,
    get,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    when,
)

from deedlens.functions.classes import is_known_class
from deedlens.functions.dates import claimed_quarter, quarter_index, year_quarter
from deedlens.keys import SALE_DEDUP_KEY
from deedlens.operators.grouping import aggregate_high_cardinality
from deedlens.operators.joins import lookup_join
from deedlens.plans.cleaning.records import (
    is_sale,
    parse_records,
    with_date_columns,
    with_numeric_columns,
)
from deedlens.plans.cleaning.regions import UNKNOWN_REGION, RegionLookup
from deedlens.runtime import checkpoint
from deedlens.sources.extract_files import ExtractFiles
from deedlens.sources.layouts import (
    BYTE_ORDER_MARK,
    EXTRACT_PATTERN,
    describe_headers,
    is_extract_file,
)


def header_lines(lines: DataFrame) -> DataFrame:
    """Return each ``file_name`` and its ``header_line`` from a table with one row per line."""
    min_line_numbers = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    headers = lookup_join(
        lines, min_line_numbers, ["file_name", "line_no"], "left_semi"
    )
    return headers.select("file_name", col("line_text").alias("header_line")).distinct()


def layout_drift(files: DataFrame, pattern: str = EXTRACT_PATTERN) -> DataFrame:
    """Report how each file's ``header_line`` differs from its layout and whether it is loadable."""
    unknown_headers = F.filter(
        "headers", lambda _, index: get("columns", index).isNull()
    )
    drift_columns = {
        "has_bom": col("header_line").startswith(BYTE_ORDER_MARK),
        "header_count": size("headers"),
        "column_order": array_join("columns", ","),
        "missing_columns": array_join("missing", ","),
        "unknown_headers": array_join(unknown_headers, ","),
        "loadable": col("loadable"),
    }
    is_extract = is_extract_file(col("file_name"), pattern)
    return describe_headers(files).select(
        "file_name",
        when(is_extract, col("layout")).otherwise("skipped").alias("layout"),
        *(
            when(is_extract, column).alias(name)
            for name, column in drift_columns.items()
        ),
    )


def record_count_aggregates() -> dict[str, Column]:
    """Return row count aggregates for parsed records. Each record is either kept or rejected."""
    return {
        "rows_read": F.count("*"),
        "rows_rejected": count_if(~is_sale()),
        "rows_kept": count_if(is_sale()),
        "rows_undated": count_if(is_sale() & col("date_gregorian").isNull()),
    }


def audit_row_counts(extracts: ExtractFiles) -> DataFrame:
    """Count read, rejected, kept and undated rows per file. Header-only files report zeros."""
    counts = (
        with_date_columns(with_numeric_columns(extracts.records()))
        .groupBy("source_file")
        .agg(*(count.alias(name) for name, count in record_count_aggregates().items()))
    )
    return extracts.file_names().join(counts, "source_file", "left").fillna(0)


def load_quality_metrics(records: DataFrame, regions: RegionLookup) -> DataFrame:
    """Count rejected, undated and unmapped records per file. Also supports streaming input."""
    count_exprs = {
        **record_count_aggregates(),
        "rows_unknown_region": count_if(
            is_sale() & (col("region_en") == UNKNOWN_REGION)
        ),
        "rows_other_class": count_if(
            is_sale() & ~is_known_class(col("property_classification"))
        ),
    }
    return (
        parse_records(records, regions)
        .groupBy("source_file")
        .agg(
            *(
                count.alias(name)
                for name, count in count_exprs.items()
                if name != "rows_kept"
            )
        )
        .withColumn("reject_share", col("rows_rejected") / col("rows_read"))
    )


def late_sales_by_file(sales: DataFrame) -> DataFrame:
    """Count rows per file and sale quarter, with the lag behind the quarter in the file name."""
    counts = sales.groupBy(
        "source_file", year_quarter(col("date_gregorian")).alias("sale_quarter")
    ).agg(F.count("*").alias("row_count"))
    file_quarter = claimed_quarter(col("source_file"))
    file_row_count = F.sum("row_count").over(Window.partitionBy("source_file"))
    return counts.select(
        "source_file",
        file_quarter.alias("file_quarter"),
        "sale_quarter",
        (quarter_index(file_quarter) - quarter_index(col("sale_quarter"))).alias(
            "lag_quarters"
        ),
        "row_count",
        (col("row_count") / file_row_count).alias("file_share"),
    )


def find_overlapping_files(sales: DataFrame) -> DataFrame:
    """Find file pairs with sales in common, and the overlap as a share of the smaller file.

    To avoid a self-join, sales are counted per set of files in which they occur. Only those few
    distinct sets are exploded into file pairs.
    """
    source_files = sort_array(collect_set("source_file")).alias("files")
    file_sets = checkpoint(
        aggregate_high_cardinality(sales, SALE_DEDUP_KEY, source_files)
        .groupBy("files")
        .agg(F.count("*").alias("sales"))
    )
    file_totals = (
        file_sets.withColumn("file", explode("files")).groupBy("file").sum("sales")
    )
    return (
        _count_shared_sales(file_sets)
        .join(file_totals.toDF("file_a", "sales_a"), "file_a")
        .join(file_totals.toDF("file_b", "sales_b"), "file_b")
        .select("file_a", "file_b", "shared_sales", "sales_a", "sales_b")
        .withColumn("overlap_share", col("shared_sales") / least("sales_a", "sales_b"))
    )


def _count_shared_sales(file_sets: DataFrame) -> DataFrame:
    """Sum shared sales per file pair, exploding large sets in blocks spread across tasks."""
    set_size = size("files")
    block_start = col("block")
    block_size = ceil(sqrt(set_size)).cast("int")
    num_partitions = int(
        file_sets.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    left_files = posexplode(F.slice("files", block_start, block_size)).alias(
        "offset", "file_a"
    )
    return (
        file_sets.filter(set_size > 1)
        .withColumn("block", explode(sequence(lit(1), set_size, block_size)))
        .repartition(num_partitions, "files", "block")
        .select("*", left_files)
        .withColumn(
            "file_b",
            explode(F.slice("files", block_start + col("offset") + 1, set_size)),
        )
        .groupBy("file_a", "file_b")
        .agg(F.sum("sales").alias("shared_sales"))
    )
