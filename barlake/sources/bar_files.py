"""Parsing of dated source files into typed bars, with a rejection reason for each invalid line."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import reduce
from itertools import compress
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    count,
    lit,
    substring,
    when,
)

from barlake.errors import require_columns
from barlake.functions.building import built_once, compute_once
from barlake.functions.csv_text import MISSING_VALUES, field_text
from barlake.functions.numbers import are_decimals, parse_integer
from barlake.schemas import BAR_COLUMNS, BAR_HEADERS, BAR_TYPES, PRICE_COLUMNS
from barlake.sources.buckets import Bucket
from barlake.sources.date_table import DateTable
from barlake.sources.lines import with_fields, with_named_fields
from barlake.workspace import stage_table

QUARANTINE_COLUMNS = ("source_date", "object_key", "line_no", "reason", "line_text")
QUARANTINE_SCHEMA = "source_date date, object_key string, line_no bigint, reason string, line_text string"

_IS_DATED = "source_date IS NOT NULL"


def date_prefixes(dates: Collection[date] | None) -> list[str]:
    """Return the key prefixes for ``dates``, or prefixes that match any date if ``dates`` is ``None``."""
    return (
        list("0123456789")
        if dates is None
        else sorted(day.isoformat() for day in dates)
    )


def parse_bar_lines(
    lines_df: DataFrame,
    headers: Mapping[str, str] = BAR_HEADERS,
    missing_values: Sequence[str] = MISSING_VALUES,
) -> DataFrame:
    """Parse the lines of dated files into typed bar columns, setting ``reason`` on rejected lines.

    The reason is the first check that fails: ``bad_shape``, ``wrong_date`` (the date differs from the one in the
    object key, so the line could corrupt another day's data), ``bad_price`` or ``bad_volume``. Missing values
    never cause a rejection.
    """
    split_df = with_fields(lines_df.filter(_IS_DATED), missing_values)
    validated_df = with_named_fields(split_df, headers).withColumn(
        "reason", _rejection_reason()
    )
    return validated_df.withColumns(_typed_columns()).selectExpr(
        *QUARANTINE_COLUMNS, "header", *BAR_COLUMNS
    )


def read_bar_lines(
    bucket: Bucket,
    dates: Collection[date] | None = None,
    headers: Mapping[str, str] = BAR_HEADERS,
    missing_values: Sequence[str] = MISSING_VALUES,
) -> DataFrame:
    """Read and parse the files for ``dates``, or all dated files by default."""
    return parse_bar_lines(bucket.lines(date_prefixes(dates)), headers, missing_values)


def select_valid_bars(parsed_df: DataFrame) -> DataFrame:
    """Return the valid bars with their source date and object key."""
    return parsed_df.filter(col("reason").isNull()).select(
        "source_date", "object_key", *BAR_COLUMNS
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their source location and rejection reason."""
    return parsed_df.filter(col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def materialize_parsed_lines(parsed_df: DataFrame) -> DataFrame:
    """Materialize the lines so that valid and rejected rows share one parse. Only rejected rows keep their text."""
    rejected_text = when(col("reason").isNotNull(), col("line_text"))
    return stage_table(
        parsed_df.withColumn("line_text", rejected_text).drop("header"), "parsed-lines"
    )


def get_quarantine_table(spark: SparkSession, path: str) -> DateTable:
    """Return the table of rejected lines, partitioned by source date."""
    return DateTable(spark, path, QUARANTINE_SCHEMA, "source_date")


def has_headers(names: Collection[str]) -> Column:
    """Return whether the header of a line's file contains all the given column names."""
    return reduce(and_, [array_contains("header", name) for name in names], lit(True))


def require_headers(
    bucket: Bucket, dates: Collection[date] | None, names: Collection[str]
) -> None:
    """Raise an error if the files for ``dates`` contain lines but one of ``names`` is missing from every header."""
    lines_df = bucket.lines(date_prefixes(dates), mark_headers=True).filter(_IS_DATED)
    line_count, *presence_flags = lines_df.agg(
        count("line_text"), *[bool_or(has_headers([name])) for name in names]
    ).first()
    if line_count:
        require_columns(compress(names, presence_flags), names, "every source file")


@built_once
def _rejection_reason() -> Column:
    volume = col("traded_volume")
    reason = (
        when(col("misshapen"), "bad_shape")
        .when(col("trade_date") != substring("object_key", 1, 10), "wrong_date")
        .when(~are_decimals(*PRICE_COLUMNS), "bad_price")
        .when(volume.isNotNull() & parse_integer(volume).isNull(), "bad_volume")
    )
    return compute_once(reason)


@built_once
def _typed_columns() -> dict[str, Column]:
    return {
        name: (
            field_text(col(name))
            if data_type == "string"
            else col(name).try_cast(data_type)
        )
        for name, data_type in BAR_TYPES.items()
    }
