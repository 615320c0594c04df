"""Builders for small test DataFrames and files. All names and figures are synthetic."""

from __future__ import annotations

import csv
import io
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedlens import schemas
from deedlens.plans.cleaning.records import conform_to_records
from deedlens.plans.cleaning.regions import RegionLookup
from deedlens.plans.marts.staging import stage_sales
from deedlens.sources.layouts import ALTERNATE_HEADERS, STANDARD, STANDARD_HEADERS
from deedlens.sources.tables import TABLE_SCHEMAS

RESIDENTIAL, COMMERCIAL = "سكني", "تجاري"
NORTH = "منطقة الشمال"
SOUTH = "منطقة الجنوب"
ALIAS_LINES = [
    (NORTH, "North", NORTH),
    (NORTH, "North", "الشمال"),
    (SOUTH, "South", "الجنوب"),
]
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
DIRECTION_MARK = "\N{RIGHT-TO-LEFT MARK}"


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def table(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def values(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, or of scalars for a single column."""
    rows = df.select(*columns or df.columns).collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in rows)


def sale(day: str | None = "2020-01-15", **changes) -> dict:
    """Build a warehouse sales row with calendar keys derived from ``day``."""
    sale_date = date.fromisoformat(day) if day else None
    quarter = (sale_date.month + 2) // 3 if sale_date else None
    return {
        "region_ar": NORTH,
        "region_en": "North",
        "city": "Aston",
        "district": "Mill",
        "date_gregorian": sale_date,
        "year": sale_date and sale_date.year,
        "quarter": quarter,
        "year_quarter": sale_date and sale_date.year * 100 + quarter,
        "property_classification": RESIDENTIAL,
        "property_type": None,
        "property_count": 1,
        "area": 100.0,
        "price": 1000.0,
        "source_file": "Deed-Sales-2020-Q1-001.csv",
    } | changes


def sales(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return table(spark, rows, schemas.SALES)


def make_staged_sales(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return stage_sales(sales(spark, rows))


def record(**changes) -> dict:
    """Build a raw record with the fields of both layouts."""
    return {
        "source_file": "Deed-Sales-2020-Q1-001.csv",
        "region_ar": "الشمال",
        "city_raw": "Aston",
        "city_district": "Aston / Mill",
        "district": "Mill",
        "transaction_ref": "1",
        "date_gregorian": "2020/01/15",
        "property_classification": RESIDENTIAL,
        "property_count": "1",
        "price": "1,000",
        "area": "100",
    } | changes


def add_row_ids(rows: list[dict]) -> list[dict]:
    return [{"row_id": index} | row for index, row in enumerate(rows, start=1)]


def records(spark: SparkSession, rows: list[dict], layout: str = STANDARD) -> DataFrame:
    return conform_to_records(
        table(spark, add_row_ids(rows), TABLE_SCHEMAS[f"{layout}_extracts"]), layout
    )


def make_alias_rows(lines: list[tuple]) -> list[dict]:
    columns = schemas.REGION_ALIASES.names
    return [
        dict(zip(columns, (index, *line))) for index, line in enumerate(lines, start=1)
    ]


def aliases(spark: SparkSession, lines: list[tuple] = ALIAS_LINES) -> DataFrame:
    return table(spark, make_alias_rows(lines), schemas.REGION_ALIASES)


def regions(spark: SparkSession, lines: list[tuple] = ALIAS_LINES) -> RegionLookup:
    return RegionLookup.from_aliases(aliases(spark, lines))


def csv_line(fields) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def extract_lines(
    file_name: str, rows: list[dict], columns: list[str] | None = None
) -> list[str]:
    """Build an extract file's header and data lines. Unmapped columns keep their own names."""
    header_to_column = ALTERNATE_HEADERS if "2023-Q1" in file_name else STANDARD_HEADERS
    column_to_header = {column: header for header, column in header_to_column.items()}
    columns = columns or list(column_to_header)
    header = csv_line(column_to_header.get(column, column) for column in columns)
    return [header, *(csv_line(row.get(column) for column in columns) for row in rows)]


def write_lines(path: Path, lines: list[str], line_end: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())
    return str(path)


def write_extract(
    directory: Path, file_name: str, rows: list[dict], columns: list[str] | None = None
):
    return write_lines(directory / file_name, extract_lines(file_name, rows, columns))


def write_alias_file(directory: Path, lines: list[tuple] = ALIAS_LINES) -> str:
    return write_lines(
        directory / "aliases.csv",
        list(map(csv_line, [schemas.ALIAS_FILE.names, *lines])),
    )
