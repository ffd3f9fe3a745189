"""Minute bar queries: ordering, data quality and intraday analytics."""

from datetime import time

from pyspark.sql import DataFrame, SparkSession

from barlake.jobs.compaction import CorrectedBars
from barlake.operators import instruments, intraday, quality
from barlake.operators.bars import filter_priced_bars, nullify_nan_prices
from barlake.operators.numbering import number_rows
from barlake.operators.report import daily_bars
from barlake.plans.house import price_bars
from barlake.schemas import DAY_KEYS
from barlake.workspace import new_scratch_path

TRADING_ORDER = ("trade_date", "trade_time", "isin", "start_price", "traded_volume")
FIXINGS = (time(10), time(13), time(16))


def bars_with_open_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the daily opening and closing prices to each bar."""
    return intraday.with_day_open_and_close(
        price_bars(spark, data_dir), [*DAY_KEYS, "trade_time", "start_price"]
    )


def upsert_corrected_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a table that keeps the latest version of each bar."""
    corrected_bars = CorrectedBars(spark, new_scratch_path(spark, "corrected"))
    corrected_bars.upsert(price_bars(spark, data_dir))
    return corrected_bars.table.read()


def bar_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars with each type of data quality issue, per arrival date."""
    return quality.count_issues_by_arrival_date(price_bars(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars priced at more than twice or less than half the daily median."""
    return quality.detect_price_spikes(price_bars(spark, data_dir))


def time_ordered_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all bars in :data:`TRADING_ORDER` for replay."""
    return number_rows(
        nullify_nan_prices(price_bars(spark, data_dir)).select(*TRADING_ORDER),
        TRADING_ORDER,
    )


def quarter_hour_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the bars to 15-minute intervals."""
    return intraday.resample(price_bars(spark, data_dir), 15)


def intraday_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative daily VWAP and the rolling one-hour VWAP at each traded minute."""
    return intraday.running_vwap(price_bars(spark, data_dir))


def fixing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's price as of the :data:`FIXINGS` times on every trading day."""
    return intraday.prices_as_of(price_bars(spark, data_dir), FIXINGS)


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's intraday volume distribution in 30-minute intervals."""
    return intraday.volume_profile(price_bars(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized volatility per instrument and day from five-minute prices."""
    return intraday.intraday_volatility(price_bars(spark, data_dir))


def instrument_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's names with their effective date ranges."""
    return instruments.build_name_history(price_bars(spark, data_dir))


def instrument_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link instrument codes across code changes and relistings to keep price histories continuous."""
    return instruments.resolve_lineages(price_bars(spark, data_dir))


def lineage_close_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily closes keyed by each instrument's current code, including closes from its earlier codes."""
    bars_df = price_bars(spark, data_dir)
    return instruments.build_lineage_closes(
        daily_bars(filter_priced_bars(bars_df)), instruments.resolve_lineages(bars_df)
    )


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which the market was open but an instrument had no bars."""
    return instruments.find_trading_gaps(price_bars(spark, data_dir))
