"""Compare each sale with earlier sales in the same local market or of the same parcel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    datediff,
    explode,
    flatten,
    lag,
    lit,
    max_by,
    percentile,
    sequence,
    size,
    struct,
    when,
)

from deedlens.functions.dates import month_index
from deedlens.functions.text import all_non_empty, strip_text
from deedlens.keys import LOCAL_MARKET_KEY, PARCEL_KEY
from deedlens.operators.columns import sort_hash, union_by_name
from deedlens.operators.joins import Lookup, lookup_join
from deedlens.operators.pooled_medians import PooledMedians
from deedlens.operators.quantiles import array_median
from deedlens.settings import get_max_group_rows


def estimate_values_from_comparables(
    staged: DataFrame, months: int = 3, min_comparables: int = 3
) -> DataFrame:
    """Value each sale at the median unit price of its district and class in the prior ``months``.

    Sales are never self-joined or replicated. A market that fits in one task is shuffled once and
    valued with a window over its months. Skewed markets are aggregated per month, into arrays if
    those fit in a task and into histograms otherwise, and the medians are joined back to the sales.
    """
    keys = [*LOCAL_MARKET_KEY, "month"]
    max_group_rows = get_max_group_rows(staged.sparkSession)
    sales = staged.withColumns(
        {"market_hash": F.hash(*LOCAL_MARKET_KEY), "month": _sale_month_index()}
    )
    skewed_markets = _find_skewed_markets(sales, max_group_rows)
    unskewed, skewed = (
        skewed_markets.join(sales, how) for how in ("left_anti", "left_semi")
    )

    [(max_monthly_count,)] = (
        skewed_markets.table.agg(F.max("largest_month")).fillna(0).collect()
    )
    compute_medians = (
        _medians_from_arrays
        if max_monthly_count * months <= max_group_rows
        else _medians_from_histograms
    )
    medians = compute_medians(skewed.filter(_is_valid_comparable()), keys, months)
    count = coalesce("comparable_count", lit(0))
    enriched_dfs = [
        _with_window_medians(unskewed, months),
        lookup_join(skewed, medians.filter(count > 0), keys),
    ]

    estimate = when(count >= min_comparables, col("area") * col("going_rate"))
    return union_by_name(enriched_dfs).select(
        *LOCAL_MARKET_KEY,
        "date_gregorian",
        "area",
        "price",
        count.alias("comparable_count"),
        estimate.alias("estimated_price"),
    )


def _sale_month_index() -> Column:
    return month_index(col("date_gregorian"))


def _is_valid_comparable() -> Column:
    return all_non_empty("city", "district") & col("date_gregorian").isNotNull()


def _find_skewed_markets(sales: DataFrame, max_group_rows: int) -> Lookup:
    """Return markets with over ``max_group_rows`` sales and their peak monthly comparable count.

    Markets whose hashes collide are counted together, which can only overestimate their size.
    """
    monthly_counts = sales.groupBy("market_hash", "month").agg(
        F.count("*").alias("sales"),
        count_if(_is_valid_comparable()).alias("comparables"),
    )
    market_sizes = monthly_counts.groupBy("market_hash").agg(
        F.sum("sales").alias("sales"), F.max("comparables").alias("largest_month")
    )
    return Lookup(market_sizes.filter(col("sales") > max_group_rows), ["market_hash"])


def _with_window_medians(sales: DataFrame, months: int) -> DataFrame:
    """Add the comparable count and median unit price over the preceding ``months``.

    All sales in a month share the same window frame, so Spark computes its median only once.
    Repartitioning by market first keeps the window's hash and month columns out of the shuffle.
    """
    market_window = Window.partitionBy("hash", *LOCAL_MARKET_KEY)
    lookback_window = market_window.orderBy("month").rangeBetween(-months, -1)
    repartitioned = sales.repartition(*LOCAL_MARKET_KEY).withColumns(
        {
            "hash": sort_hash(LOCAL_MARKET_KEY),
            "month": _sale_month_index(),
            "unit_price": when(_is_valid_comparable(), col("price_per_m2")),
        }
    )
    return repartitioned.withColumns(
        {
            "comparable_count": F.count("unit_price").over(lookback_window),
            "going_rate": percentile("unit_price", 0.5).over(lookback_window),
        }
    )


def _explode_following_months(months: int) -> Column:
    return explode(sequence(col("month") + 1, col("month") + months))


def _medians_from_arrays(
    evidence: DataFrame, keys: Sequence[str], months: int
) -> DataFrame:
    def group_by_market_month(df: DataFrame) -> GroupedData:
        return (
            df.withColumn("hash", sort_hash(keys))
            .repartition("hash")
            .groupBy("hash", *keys)
        )

    monthly_prices = group_by_market_month(evidence).agg(
        collect_list("price_per_m2").alias("prices")
    )
    pooled = group_by_market_month(
        monthly_prices.withColumn("month", _explode_following_months(months))
    ).agg(flatten(collect_list("prices")).alias("prices"))
    return pooled.select(
        *keys,
        size("prices").cast("long").alias("comparable_count"),
        array_median(col("prices")).alias("going_rate"),
    )


def _medians_from_histograms(
    evidence: DataFrame, keys: Sequence[str], months: int
) -> DataFrame:
    pooled_medians = PooledMedians(evidence, keys, ["price_per_m2"])
    memberships = pooled_medians.cells().withColumn(
        "later", _explode_following_months(months)
    )
    pool_key = struct(*LOCAL_MARKET_KEY, col("later").alias("month"))
    pool_stats = pooled_medians.of(memberships.withColumn("pool", pool_key))
    medians = pool_stats.select("pool.*", "row_count", "median_price_per_m2")
    return medians.toDF(*keys, "comparable_count", "going_rate")


def parcel_resales(sales: DataFrame) -> DataFrame:
    """Return each resale of a parcel, with the days held and the ratio to the previous price.

    ``sales`` must be cleaned sales with ``row_id``, ``plat`` and ``parcel``. They are deduplicated
    to the last record per parcel and day, so duplicates are not counted as resales and each
    parcel's history has at most one row per day.
    """
    trimmed = sales.withColumns(
        {name: strip_text(col(name)) for name in ("plat", "parcel")}
    )
    daily = (
        trimmed.filter(all_non_empty(*PARCEL_KEY) & col("date_gregorian").isNotNull())
        .groupBy(*PARCEL_KEY, col("date_gregorian").alias("sale_date"))
        .agg(F.max("row_id").alias("row_id"), max_by("price", "row_id").alias("price"))
    )
    parcel_window = Window.partitionBy(*PARCEL_KEY).orderBy("sale_date")
    return (
        daily.select(
            "row_id",
            *PARCEL_KEY,
            "sale_date",
            "price",
            lag("sale_date").over(parcel_window).alias("previous_date"),
            lag("price").over(parcel_window).alias("previous_price"),
        )
        .filter(col("previous_date").isNotNull())
        .withColumn("days_held", datediff("sale_date", "previous_date"))
        .withColumn("price_ratio", col("price") / col("previous_price"))
    )
