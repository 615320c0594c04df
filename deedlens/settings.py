"""Settings that select physical execution strategies. They never affect results."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_GROUP_ROWS_KEY = "spark.deedlens.maxGroupRows"
MAX_BROADCAST_BYTES_KEY = "spark.deedlens.maxBroadcastBytes"
SCAN_FOR_HEADERS_KEY = "spark.deedlens.scanForHeaders"


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group that one task may hold. Larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, "100000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(64 * 1024 * 1024)))


def should_scan_for_headers(spark: SparkSession) -> bool:
    """Return whether to read headers with a full scan, for storage that only the JVM can access."""
    value = spark.conf.get(SCAN_FOR_HEADERS_KEY, "false").strip().lower()
    if value not in ("true", "false"):
        raise ValueError(
            f"{SCAN_FOR_HEADERS_KEY} must be true or false, not {value!r}."
        )
    return value == "true"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply session settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
