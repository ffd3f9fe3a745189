"""Helpers that reduce plan construction overhead and avoid repeated expression evaluation.

Every ``Column`` operation makes one or more JVM calls. A large expression takes a second to build,
and a streaming query would incur that cost in every micro-batch.
"""

import json
from collections.abc import Callable, Collection
from datetime import date
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import array, explode, expr, from_json, lit

T = TypeVar("T")


def built_once(build: Callable[..., T]) -> Callable[..., T]:
    """Memoize an expression builder per active SparkContext. Arguments must be plain, hashable values."""
    cached_build = lru_cache(maxsize=32)(lambda _context, *args: build(*args))

    @wraps(build)
    def wrapper(*args) -> T:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper


def compute_once(value: Column) -> Column:
    """Wrap an expression in a single-row generator so that it is evaluated only once.

    Predicate pushdown moves a filter below the projections it depends on and re-evaluates their
    expressions once per reference. Spark cannot push such a filter below a generator.
    """
    return explode(array(value))


def array_literal(values: list, element_type: str) -> Column:
    """Build an array literal from a single JSON string. ``lit`` would make a JVM call per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def is_in_dates(column: str, dates: Collection[date]) -> Column:
    """Check whether a date column's value is in ``dates``."""
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))
    return expr(f"{column} IN ({date_literals})") if dates else lit(False)
