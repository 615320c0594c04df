"""The staging model, which is the input to every mart and analysis."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, log

from deedlens.functions.classes import CLASS_LABELS, OTHER_CLASS, is_known_class
from deedlens.operators.quantiles import OrderStatistic, median
from deedlens.runtime import checkpoint
from deedlens.schemas import SALES

# The model is written as SQL expressions so that the function and the view share one definition.
_CLASS_CASES = " ".join(
    f"WHEN '{name}' THEN '{label}'" for name, label in CLASS_LABELS.items()
)
_STAGING_EXPRS = (
    *SALES.names,
    f"CASE property_classification {_CLASS_CASES} ELSE '{OTHER_CLASS}' END AS classification_en",
    "property_classification AS classification_ar",
    "try_divide(price, area) AS price_per_m2",
)
# Spark orders NaN above infinity, so the upper bounds exclude both.
_STAGING_FILTER = "price > 0 AND price < double('inf') AND area > 0 AND area < double('inf') AND year IS NOT NULL"
MEASURES = ("price", "area", "price_per_m2")
# The column that holds the number of sales aggregated into each :func:`roll_up` row.
ROLLUP_COUNT_COLUMN = "row_count"
_SUM_COLUMNS = ("price", "area")
MART_KEYS = (
    "year_quarter",
    "year",
    "quarter",
    "region_en",
    "region_ar",
    "city",
    "classification_ar",
    "classification_en",
)


def stage_sales(sales: DataFrame) -> DataFrame:
    """Filter to valid, dated sales and add Arabic and English class labels and price per square metre."""
    return sales.filter(passes_staging_filter()).selectExpr(*_STAGING_EXPRS)


def passes_staging_filter() -> Column:
    """Return a predicate that is true for the warehouse rows that :func:`stage_sales` keeps."""
    return expr(_STAGING_FILTER)


def staging_view_query(source: str) -> str:
    """Return the SQL equivalent of :func:`stage_sales` for the already quoted table name ``source``."""
    return f"SELECT {', '.join(_STAGING_EXPRS)} FROM {source} WHERE {_STAGING_FILTER}"


def log_unit_price() -> Column:
    """Return the natural log of the price per square metre, which is finite for every staged sale."""
    return log("price") - log("area")


def filter_known_classes(staged: DataFrame) -> DataFrame:
    """Exclude sales of class ``Other``."""
    return staged.filter(is_known_class(col("classification_ar")))


def roll_up(staged: DataFrame, *within: str) -> DataFrame:
    """Pre-aggregate staged sales by all mart keys, with counts, sums and each measure's min and max.

    Any mart can be built, without its medians, from this small table by using
    :data:`ROLLUP_COUNT_COLUMN` as the weight, so several marts share one scan. Rows with null
    measures are grouped separately so that checks can detect them. ``within`` names additional
    grouping columns.
    """
    null_flags = [isnull(name).alias(f"no_{name}") for name in _SUM_COLUMNS]
    grouped = staged.groupBy(*within, *MART_KEYS, *null_flags)
    return checkpoint(
        grouped.agg(
            count("*").alias(ROLLUP_COUNT_COLUMN),
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
            *(F.min(name).alias(f"min_{name}") for name in MEASURES),
            *(F.max(name).alias(f"max_{name}") for name in MEASURES),
        )
    )


def merge_roll_ups(partial_rollups: DataFrame) -> DataFrame:
    """Merge the rows of partial rollups into a single :func:`roll_up` result."""
    grouped = partial_rollups.groupBy(
        *MART_KEYS, *(f"no_{name}" for name in _SUM_COLUMNS)
    )
    return checkpoint(
        grouped.agg(
            *(F.sum(name).alias(name) for name in (ROLLUP_COUNT_COLUMN, *_SUM_COLUMNS)),
            *(F.min(f"min_{name}").alias(f"min_{name}") for name in MEASURES),
            *(F.max(f"max_{name}").alias(f"max_{name}") for name in MEASURES),
        )
    )


def sale_count(weight: str | None = None) -> Column:
    """Return the sale count aggregate: the sum of the ``weight`` column if given, else the row count."""
    return F.sum(weight) if weight else count("*")


def median_aggregates(columns: Sequence[str]) -> dict[str, OrderStatistic]:
    """Return an exact median aggregate for each column, keyed by ``median_<column>``."""
    return {f"median_{column}": median(column) for column in columns}
