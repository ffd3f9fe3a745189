"""Column expressions for price arithmetic and strict numeric parsing."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, nanvl, rint, try_divide, when

_DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_INTEGER = r"[+-]?+[0-9]++"


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark would otherwise sort it above every number."""
    return nanvl(value, lit(None))


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite, using a range to allow Parquet predicate pushdown."""
    return (value > -math.inf) & (value < math.inf)


def is_finite_positive(value: Column) -> Column:
    """Check that a value is greater than zero and neither NaN nor infinite."""
    return (value > 0) & (value < math.inf)


def clip(value: Column, limit: float) -> Column:
    """Clip a value to ``[-limit, limit]``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def percent_change(value: Column, base: Column) -> Column:
    """Return the percent change from ``base``, or null if either input is missing or the base is zero or infinite."""
    return nan_to_null(try_divide(value - base, base) * 100)


def round_to_hundredths(value: Column) -> Column:
    """Round to two decimals, half to even in binary floating point, as NumPy does: 1.015 gives 1.01.

    Spark's ``round`` and ``bround`` use the decimal representation and give 1.02, which would not match
    previously published reports. Adding zero normalizes -0.0 to 0.0.
    """
    return rint(value * 100) / 100 + 0.0


def parse_decimal(text: Column) -> Column:
    """Parse a dot-decimal string as a double; null if invalid. A plain cast would accept padding, ``1d`` or ``inf``."""
    return when(text.rlike(rf"\A{_DECIMAL}\z"), text.try_cast("double"))


def are_decimals(*columns: str) -> Column:
    """Check with a single regex match that every column is null or valid for :func:`parse_decimal`."""
    return concat_ws("\n", *columns).rlike(rf"\A(?:{_DECIMAL}(?:\n|\z))*+\z")


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, returning null if invalid or out of range."""
    return when(text.rlike(rf"\A{_INTEGER}\z"), text.try_cast("bigint"))
