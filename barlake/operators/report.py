"""The price report: one row per instrument and day, week or month.

Bars are aggregated by day before any window function runs, so a window partition holds at most one row
per calendar day regardless of how heavily the instrument trades.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, max_by, min_by, when

from barlake.errors import require_columns
from barlake.functions.building import built_once
from barlake.functions.dates import date_literal, explode_periods
from barlake.functions.numbers import percent_change, round_to_hundredths
from barlake.operators.bars import corrected, filter_keyed_bars
from barlake.operators.ohlcv import (
    START_PRICES,
    PriceColumns,
    summarise_series,
    total_volume,
    with_open_and_close,
)
from barlake.operators.versions import UNCHANGED, compare_versions
from barlake.schemas import BAR_COLUMNS, DAY_KEYS, REPORT_COLUMNS, SUMMARY_PRICES


@built_once
def instrument_days() -> WindowSpec:
    """Return a window partitioned by instrument and ordered by trade date."""
    return Window.partitionBy("isin").orderBy("trade_date")


def daily_bars(bars: DataFrame, price_cols: PriceColumns = START_PRICES) -> DataFrame:
    """Compute unrounded OHLCV values and the bar count per instrument and day."""
    return with_open_and_close(
        summarise_series(filter_keyed_bars(bars), ["isin"], "trade_date", price_cols)
    )


def with_previous_close(daily: DataFrame) -> DataFrame:
    """Add the date and close of the instrument's previous row, regardless of date gaps or a null close."""
    window = instrument_days()
    return daily.withColumns(
        {
            "previous_date": lag("trade_date").over(window),
            "previous_close": lag("closing_price").over(window),
        }
    )


def get_latest_closes(daily: DataFrame) -> DataFrame:
    """Return the date and close of each instrument's latest row."""
    latest_close = max_by("closing_price", "trade_date").alias("closing_price")
    return daily.groupBy("isin").agg(
        F.max("trade_date").alias("trade_date"), latest_close
    )


def get_first_daily_bars(daily: DataFrame) -> DataFrame:
    """Return the earliest daily bar for each instrument."""
    first_values = [
        min_by(name, "trade_date").alias(name)
        for name in daily.columns
        if name != "isin"
    ]
    return daily.groupBy("isin").agg(*first_values)


def with_previous_close_since(daily: DataFrame, start_date: date) -> DataFrame:
    """Compute :func:`with_previous_close` incrementally, returning rows on or after ``start_date``.

    Earlier days are reduced to each instrument's latest close before the shuffle, so a run that adds
    one day does not shuffle the full history.
    """
    is_recent = col("trade_date") >= date_literal(start_date)
    prior_closes = get_latest_closes(daily.filter(~is_recent))
    return with_previous_close(
        daily.filter(is_recent).unionByName(prior_closes, allowMissingColumns=True)
    ).filter(is_recent)


def report_rows(daily: DataFrame) -> DataFrame:
    """Convert daily bars with a ``previous_close`` column to report rows, rounding only as the final step."""
    return daily.withColumns(_rounded_report_columns()).selectExpr(*REPORT_COLUMNS)


def price_report(
    bars: DataFrame, start_date: date, price_cols: PriceColumns = START_PRICES
) -> DataFrame:
    """Build the daily report from ``start_date`` onwards. Earlier bars only supply previous closes."""
    require_columns(bars.columns, BAR_COLUMNS, "the bars")
    return report_rows(with_previous_close(daily_bars(bars, price_cols))).filter(
        col("trade_date") >= start_date
    )


def compute_correction_impact(deliveries: DataFrame, start_date: date) -> DataFrame:
    """Return the report rows changed by deduplicating re-sent bars and applying corrections, with their ``action``."""
    raw_report, corrected_report = (
        price_report(bars, start_date) for bars in (deliveries, corrected(deliveries))
    )
    return compare_versions(raw_report, corrected_report, DAY_KEYS).filter(
        col("action") != UNCHANGED
    )


def build_period_report(daily: DataFrame, *period_kinds: str) -> DataFrame:
    """Roll up daily bars to longer periods, each with its unrounded change from the previous period."""
    trade_date = col("trade_date")
    period_bars = (
        daily.select("*", explode_periods(trade_date, *period_kinds))
        .groupBy("isin", "period_kind", "period_start")
        .agg(
            count("*").alias("trading_days"),
            min_by(
                "opening_price", when(col("opening_price").isNotNull(), trade_date)
            ).alias("opening_price"),
            max_by(
                "closing_price", when(col("closing_price").isNotNull(), trade_date)
            ).alias("closing_price"),
            F.min("minimum_price").alias("minimum_price"),
            F.max("maximum_price").alias("maximum_price"),
            total_volume(),
        )
    )
    prev_close = lag("closing_price").over(
        Window.partitionBy("isin", "period_kind").orderBy("period_start")
    )
    return period_bars.withColumn(
        "change_prev_close_pct", percent_change(col("closing_price"), prev_close)
    )


@built_once
def _rounded_report_columns() -> dict[str, Column]:
    metrics = {name: col(name) for name in SUMMARY_PRICES}
    metrics["change_prev_close_pct"] = percent_change(
        col("closing_price"), col("previous_close")
    )
    return {name: round_to_hundredths(metric) for name, metric in metrics.items()}
