"""Intraday metrics.

Bars are pre-aggregated to minutes or coarser time slots before any window function runs, so window
partitions are bounded by the number of slots and dates, regardless of how many bars an instrument has.
"""

from collections.abc import Sequence
from datetime import time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    get,
    lag,
    lead,
    lit,
    ln,
    sequence,
    sqrt,
)

from barlake.functions.dates import (
    timestamp_at_minute,
    format_clock_time,
    minute_of_day,
    minutes_between,
    slot_start,
)
from barlake.operators.bars import (
    filter_priced_bars,
    filter_timed_bars,
    filter_traded_bars,
    nullify_nan_prices,
)
from barlake.operators.instruments import market_days
from barlake.operators.ohlcv import summarise_series, with_open_and_close
from barlake.operators.report import daily_bars
from barlake.operators.skew import join_by_date, salted_join
from barlake.schemas import DAY_KEYS
from barlake.workspace import stage_table


def with_day_open_and_close(bars: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns and add the day's opening and closing price to every bar."""
    daily_prices = stage_table(
        daily_bars(bars).select(
            *DAY_KEYS, "opening_price", "closing_price", col("bars").alias("count")
        ),
        "day-prices",
    )
    return salted_join(
        nullify_nan_prices(bars).select(*columns),
        daily_prices.drop("count"),
        DAY_KEYS,
        counts=daily_prices,
    )


def resample(bars: DataFrame, slot_minutes: int) -> DataFrame:
    """Resample bars to ``slot_minutes`` intervals using the daily report's aggregation rules, without rounding."""
    start = timestamp_at_minute(
        col("trade_date"), slot_start(col("minute"), slot_minutes)
    )
    slots = summarise_series(
        filter_timed_bars(bars).withColumn("bucket_start", start),
        ["isin"],
        "bucket_start",
        shuffle_once=True,
    )
    return with_open_and_close(slots)


def running_vwap(bars: DataFrame) -> DataFrame:
    """Compute cumulative daily and trailing one-hour volume and VWAP at every traded minute."""
    minute_totals = (
        filter_timed_bars(filter_traded_bars(filter_priced_bars(bars)))
        .groupBy(*DAY_KEYS, "minute")
        .agg(
            F.sum("traded_volume").alias("minute_volume"),
            F.sum(col("start_price") * col("traded_volume")).alias("value"),
        )
    )
    window = Window.partitionBy(*DAY_KEYS).orderBy("minute")
    metrics = []
    for period, frame in {"day": window, "hour": window.rangeBetween(-59, 0)}.items():
        volume = F.sum("minute_volume").over(frame)
        metrics += [
            volume.alias(f"{period}_volume"),
            (F.sum("value").over(frame) / volume).alias(f"{period}_vwap"),
        ]
    with_metrics = minute_totals.select(*DAY_KEYS, "minute", "minute_volume", *metrics)
    # Format the minute as a string only after the window, so neither shuffle carries both representations.
    return with_metrics.withColumn(
        "minute", format_clock_time(col("minute"))
    ).withColumnRenamed("minute", "trade_time")


def volume_profile(bars: DataFrame, slot_minutes: int = 30) -> DataFrame:
    """Compute each instrument's volume distribution by time-of-day slot across all dates."""
    volume = col("traded_volume")
    slots = (
        filter_timed_bars(filter_traded_bars(bars))
        .groupBy("isin", slot_start(col("minute"), slot_minutes).alias("slot"))
        .agg(
            F.sum(volume).alias("traded_volume"),
            count_distinct("trade_date").alias("active_days"),
        )
    )
    window = Window.partitionBy("isin").orderBy("slot")
    total_volume = F.sum(volume).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return slots.select(
        "isin",
        format_clock_time(col("slot")).alias("slot_start"),
        volume,
        "active_days",
        (volume / total_volume).alias("volume_share"),
        (F.sum(volume).over(window) / total_volume).alias("cumulative_share"),
    )


def intraday_volatility(bars: DataFrame, slot_minutes: int = 5) -> DataFrame:
    """Compute daily realized volatility from log returns between the last prices of non-empty slots."""
    with_slot = filter_timed_bars(filter_priced_bars(bars)).withColumn(
        "slot", slot_start(col("minute"), slot_minutes)
    )
    price = col("last_tick.price")
    log_return = col("move")
    prev_price = lag(price).over(Window.partitionBy(*DAY_KEYS).orderBy("slot"))
    return (
        summarise_series(with_slot, DAY_KEYS, "slot")
        .select(*DAY_KEYS, ln(price / prev_price).alias("move"))
        .filter(log_return.isNotNull())
        .groupBy(*DAY_KEYS)
        .agg(
            count("*").alias("moves"),
            sqrt(F.sum(log_return * log_return)).alias("realized_volatility"),
            F.max(F.abs(log_return)).alias("largest_move"),
        )
    )


def prices_as_of(bars: DataFrame, fixings: Sequence[time]) -> DataFrame:
    """Return each instrument's latest price as of the given times on every market day, with no staleness limit.

    Fixings are numbered sequentially to avoid a range join. Only the last bar at or before each fixing is
    kept, and its price is forward-filled across fixings until the instrument's next such bar.
    """
    fixing_minutes = sorted({fixing.hour * 60 + fixing.minute for fixing in fixings})
    fixings_per_day = len(fixing_minutes)
    fixings_passed = sum(
        (col("minute") > minute).cast("int") for minute in fixing_minutes
    )
    with_interval = filter_timed_bars(filter_priced_bars(bars)).withColumn(
        "stretch", fixings_passed
    )
    last_prices = stage_table(
        summarise_series(with_interval, DAY_KEYS, "stretch").select(
            *DAY_KEYS,
            "stretch",
            "last_tick.price",
            minute_of_day(col("last_tick.time")).alias("minute"),
        ),
        "last-prices",
    )

    days = market_days(last_prices)
    first_no = col("first_no")
    fixing_no = col("fixing_no")
    next_no = lead(first_no).over(
        Window.partitionBy("isin").orderBy("trade_date", "stretch")
    )
    filled = (
        join_by_date(last_prices, days)
        .withColumn("first_no", col("day_no") * fixings_per_day + col("stretch"))
        .withColumn(
            "last_no", coalesce(next_no, col("market_days") * fixings_per_day) - 1
        )
        .filter(first_no <= col("last_no"))
        .withColumn("fixing_no", explode(sequence(first_no, "last_no")))
        .withColumn("day_no", floor(fixing_no / fixings_per_day))
    )
    fixing_minute = get(lit(fixing_minutes), (fixing_no % fixings_per_day).cast("int"))
    fixing_time = (col("fixing_date"), fixing_minute)
    bar_time = (col("trade_date"), col("minute"))
    return join_by_date(
        filled, days.select("day_no", col("trade_date").alias("fixing_date")), "day_no"
    ).select(
        "isin",
        timestamp_at_minute(*fixing_time).alias("fixing_at"),
        "price",
        timestamp_at_minute(*bar_time).alias("priced_at"),
        minutes_between(*bar_time, *fixing_time).alias("age_minutes"),
    )
