"""Registry of all queries that run on a data directory, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from deedlens.jobs import queries as jobs
from deedlens.models import queries as models
from deedlens.plans.analysis import queries as analysis
from deedlens.plans.cleaning import queries as cleaning
from deedlens.plans.dashboard import queries as dashboard
from deedlens.plans.marts import queries as marts
from deedlens.plans.quality import queries as quality

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (cleaning, marts, dashboard, quality, analysis, models, jobs)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
