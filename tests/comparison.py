"""Compare Spark results with DuckDB query results, or with each other, ignoring row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# A mean or total near a rounding tie can round up or down, depending on summation order.
ROUNDING_STEPS = {"avg_price": 1.0, "avg_area": 0.1, "total_value": 1.0}
MAX_ROUNDING_TIE_FRACTION = 0.02


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, with a tolerance for floating-point error."""
    actual, expected = (_sort_table(table) for table in (actual, expected))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for column in actual.column_names:
        if pa.types.is_floating(actual[column].type):
            _assert_close(column, actual[column], expected[column])
        elif not actual[column].equals(expected[column]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                next(
                    f"{column}: {a} != {b}"
                    for a, b in row_pairs
                    if a[column] != b[column]
                )
            )


def _sort_table(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_close(
    column: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{column}: nulls differ"
    actual_np = actual.to_numpy()
    expected_np = expected.to_numpy()
    is_mismatch = ~np.isclose(
        actual_np, expected_np, rtol=1e-9, atol=1e-12, equal_nan=True
    )
    is_rounding_tie = np.isclose(
        np.abs(actual_np[is_mismatch] - expected_np[is_mismatch]),
        ROUNDING_STEPS.get(column, np.nan),
    )
    message = (
        f"{column}: {actual_np[is_mismatch][:5]} != {expected_np[is_mismatch][:5]}"
    )
    assert (
        is_rounding_tie.all()
        and is_mismatch.sum() <= MAX_ROUNDING_TIE_FRACTION * len(actual_np)
    ), (message)
