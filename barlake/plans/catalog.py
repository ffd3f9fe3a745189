"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barlake.plans import (
    analytics,
    bars,
    files,
    ledgers,
    models,
    reports,
    runs,
    snapshots,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    reports,
    runs,
    files,
    ledgers,
    snapshots,
    bars,
    analytics,
    streams,
    models,
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
