"""Parse processing ledgers and derive processed, pending and skipped days."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    inline_outer,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    trim,
    when,
    zip_with,
)

from barlake.functions.building import compute_once
from barlake.functions.dates import (
    LOOKBACK_MONTHS,
    calendar_days,
    days_in_range,
    horizon_date,
    parse_date,
    parse_timestamp,
    timestamp_literal,
)


def parse_ledger_lines(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Parse ledger lines into a typed ``source_date`` and ``processed_at``, with a ``status`` flagging parse errors.

    Surrounding spaces are trimmed. ``keys`` identify the ledger when a table holds several.
    """
    parsed = lines.select(
        *keys,
        compute_once(_parse_source_date()).alias("source_date"),
        parse_timestamp(trim("datetime_of_processing")).alias("processed_at"),
    )
    status = when(col("source_date").isNull(), "bad_date").when(
        col("processed_at").isNull(), "bad_time"
    )
    return parsed.withColumn("status", status.otherwise("ok"))


def filter_undated_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines whose date is missing or cannot be parsed."""
    return lines.filter(_parse_source_date().isNull())


def get_processed_days(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the entry count, first and last processing time, and processing delay per ledger and date."""
    return (
        parse_ledger_lines(lines, keys)
        .filter(col("source_date").isNotNull())
        .groupBy(*keys, "source_date")
        .agg(
            count("*").alias("entries"),
            F.min("processed_at").alias("first_processed"),
            F.max("processed_at").alias("last_processed"),
        )
        .withColumn(
            "days_waited", datediff(col("first_processed").cast("date"), "source_date")
        )
    )


def initial_load_range(first_date: Column, horizon: Column) -> tuple[Column, Column]:
    """Return the date bounds for a run with no ledger: one day either side of ``first_date``, capped at the horizon."""
    return date_sub(first_date, 1), least(date_add(first_date, 1), horizon)


def get_initial_load_days(
    spark: SparkSession,
    first_date: date,
    run_at: datetime,
    lookback_months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Return a ``source_date`` row for each day in the :func:`initial_load_range`."""
    return _build_calendar(
        spark,
        *initial_load_range(
            lit(first_date), horizon_date(timestamp_literal(run_at), lookback_months)
        ),
    )


def get_due_days(
    spark: SparkSession,
    first_date: date,
    run_at: datetime,
    lookback_months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Return a ``source_date`` row for each calendar day from ``first_date`` to the run's horizon."""
    return _build_calendar(
        spark, lit(first_date), horizon_date(timestamp_literal(run_at), lookback_months)
    )


def get_pending_days(
    lines: DataFrame,
    first_date: date,
    run_at: datetime,
    lookback_months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Return the days from :func:`get_due_days` that are missing from the ledger."""
    due_days = get_due_days(lines.sparkSession, first_date, run_at, lookback_months)
    return due_days.join(parse_ledger_lines(lines), "source_date", "left_anti")


def number_days(days: DataFrame) -> DataFrame:
    """Number distinct days from 1 and add the earliest date. The unpartitioned window holds only one row per date."""
    window = Window.orderBy("source_date")
    return days.select(
        "source_date",
        row_number().over(window).alias("date_no"),
        F.min("source_date").over(window).alias("earliest_pending"),
    )


def date_range(start: Column, end: Column) -> Column:
    """Build a struct for the inclusive range from ``start`` to ``end``. A null bound leaves that side unbounded."""
    return struct(start.alias("first"), end.alias("last"))


def find_ledger_gaps(lines: DataFrame, key: str) -> DataFrame:
    """Return one row per ledger with a ``gaps`` array of every :func:`date_range` missing from it.

    The ranges before the earliest and after the latest date are unbounded. Dates are deduplicated before the
    shuffle, and each ledger's collected set is bounded by the number of calendar days.
    """
    unbounded = array(lit(None).cast("date"))
    ledgers = lines.groupBy(key).agg(
        sort_array(collect_set(_parse_source_date())).alias("days")
    )
    candidate_gaps = zip_with(
        concat(unbounded, "days"),
        concat("days", unbounded),
        lambda prev_date, next_date: date_range(
            date_add(prev_date, 1), date_sub(next_date, 1)
        ),
    )
    gaps = F.filter(
        candidate_gaps, lambda gap: coalesce(gap["first"] <= gap["last"], lit(True))
    )
    return ledgers.select(key, gaps.alias("gaps"))


def find_interior_gaps(lines: DataFrame, key: str) -> DataFrame:
    """Find the ranges of missing days between recorded dates in each ledger."""
    start, end = col("first"), col("last")
    bounded_gaps = (
        find_ledger_gaps(lines, key)
        .select(key, inline_outer("gaps"))
        .filter(start.isNotNull() & end.isNotNull())
    )
    return bounded_gaps.select(
        key,
        start.alias("hole_start"),
        end.alias("hole_end"),
        days_in_range(start, end).alias("missing_days"),
    )


def _parse_source_date() -> Column:
    return parse_date(trim("source_date"))


def _build_calendar(spark: SparkSession, start: Column, end: Column) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        explode(calendar_days(start, end)).alias("source_date")
    )
