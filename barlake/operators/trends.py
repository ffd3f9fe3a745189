"""Time series metrics over each instrument's daily closes.

These operators take the output of :func:`compute_daily_closes`. It is partitioned by instrument and sorted by date,
so they add no shuffle. It has one row per instrument and day, so the number of dates bounds every window partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_sub,
    datediff,
    explode,
    flatten,
    inline_outer,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    size,
    sort_array,
    stddev_samp,
    struct,
    transform,
    try_divide,
    try_element_at,
    unix_date,
    when,
)

from barlake.functions.dates import calendar_days
from barlake.functions.numbers import clip, percent_change
from barlake.operators.bars import filter_priced_bars
from barlake.operators.report import daily_bars, instrument_days, with_previous_close
from barlake.schemas import DAY_KEYS

# A daily return beyond this limit is more likely a bad print or a stock split than a real price move.
RETURN_LIMIT = 0.2

_FOLDED_DAYS = 16


def compute_daily_closes(bars: DataFrame) -> DataFrame:
    """Compute ``closing_price`` and ``previous_close`` per instrument and day from finite positive prices only."""
    return with_previous_close(daily_bars(filter_priced_bars(bars))).select(
        *DAY_KEYS, "closing_price", "previous_close"
    )


def daily_return() -> Column:
    """Compute the close-to-close return, clipped to :data:`RETURN_LIMIT`; null on an instrument's first day."""
    return clip(col("closing_price") / col("previous_close") - 1, RETURN_LIMIT)


def daily_returns(closes: DataFrame) -> DataFrame:
    """Compute ``daily_return`` for every close except each instrument's first."""
    return closes.filter(col("previous_close").isNotNull()).select(
        *DAY_KEYS, daily_return().alias("daily_return")
    )


def forward_fill_closes(closes: DataFrame) -> DataFrame:
    """Forward-fill closes over every calendar day from an instrument's first close to its last."""
    trade_date = col("trade_date")
    valid_until = coalesce(
        date_sub(lead(trade_date).over(instrument_days()), 1), trade_date
    )
    return (
        closes.withColumn("valid_until", valid_until)
        .select(
            "isin",
            explode(calendar_days(trade_date, col("valid_until"))).alias(
                "calendar_date"
            ),
            trade_date.alias("priced_on"),
            "closing_price",
        )
        .withColumn("days_stale", datediff("calendar_date", "priced_on"))
    )


def compute_rolling_stats(
    closes: DataFrame, short_period: int = 5, long_period: int = 20
) -> DataFrame:
    """Compute moving averages, rolling range and rolling volatility. Each is null until its window is full."""
    close = col("closing_price")
    window = instrument_days()

    def rolling(period: int, agg: Column, extra_rows: int = 0) -> Column:
        return when(
            row_number().over(window) >= period + extra_rows,
            agg.over(window.rowsBetween(1 - period, 0)),
        )

    return closes.select(
        *DAY_KEYS,
        close,
        rolling(short_period, avg(close)).alias(f"mean_{short_period}"),
        rolling(long_period, avg(close)).alias(f"mean_{long_period}"),
        rolling(long_period, F.min(close)).alias(f"low_{long_period}"),
        rolling(long_period, F.max(close)).alias(f"high_{long_period}"),
        rolling(
            long_period, stddev_samp(close / col("previous_close") - 1), extra_rows=1
        ).alias(f"volatility_{long_period}"),
    )


def compute_max_drawdowns(closes: DataFrame) -> DataFrame:
    """Compute each instrument's maximum drawdown, with its peak, trough and recovery dates."""
    close = col("closing_price")
    trade_date = col("trade_date")
    window = instrument_days()
    date_tiebreaker = -unix_date(trade_date)
    running_peak = F.max(
        struct(close.alias("close"), date_tiebreaker, trade_date.alias("day"))
    ).over(window)
    drawdown = struct(
        (1 - close / col("peak.close")).alias("depth"),
        date_tiebreaker,
        trade_date.alias("day"),
        "peak",
    )
    max_drawdown = F.max(drawdown).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_recovered = (trade_date > col("worst.day")) & (close >= col("worst.peak.close"))
    has_drawdown = col("worst.depth") > 0
    return (
        closes.withColumn("peak", running_peak)
        .withColumn("worst", max_drawdown)
        .groupBy("isin")
        .agg(
            F.max("worst.depth").alias("max_drawdown"),
            F.min(when(has_drawdown, col("worst.peak.day"))).alias("peak_date"),
            F.min(when(has_drawdown, col("worst.day"))).alias("trough_date"),
            F.min(when(has_drawdown & is_recovered, trade_date)).alias("recovery_date"),
        )
    )


def find_streaks(closes: DataFrame, min_days: int = 3) -> DataFrame:
    """Find all maximal streaks of consecutive rising or falling closes that last at least ``min_days``."""
    close = col("closing_price")
    prev_close = col("previous_close")
    direction = col("direction")
    window = instrument_days()
    return (
        closes.withColumn(
            "direction", when(close > prev_close, "up").when(close < prev_close, "down")
        )
        .withColumn("turns", ~direction.eqNullSafe(lag(direction).over(window)))
        .withColumn(
            "start_date", F.max(when(col("turns"), col("trade_date"))).over(window)
        )
        .filter(direction.isNotNull())
        .groupBy("isin", "start_date", direction)
        .agg(
            F.max("trade_date").alias("end_date"),
            count("*").cast("int").alias("streak_days"),
            percent_change(
                max_by(close, "trade_date"), min_by(prev_close, "trade_date")
            ).alias("change_pct"),
        )
        .filter(col("streak_days") >= min_days)
        .select(
            "isin", "start_date", "end_date", direction, "streak_days", "change_pct"
        )
    )


def compute_ema_trend(
    closes: DataFrame, fast_span: int = 12, slow_span: int = 26, signal_span: int = 9
) -> DataFrame:
    """Compute fast and slow exponential moving averages (EMAs) of the closes, their ratio, and an EMA of that ratio.

    Window functions cannot express the recurrence, so each instrument's closes are collected into an array
    and reduced with ``F.aggregate``. Appending to an array copies it, so days are processed in small blocks,
    each seeded with the last row of the previous block.
    """
    ema_cols = f"ema_{fast_span}", f"ema_{slow_span}", f"signal_{signal_span}"
    metric_fields = ", ".join(
        f"{name} double"
        for name in ("closing_price", *ema_cols[:2], "trend_ratio", ema_cols[2])
    )
    block_type = f"array<struct<trade_date date, {metric_fields}>>"

    def update_ema(value: Column, prev_ema: Column, span: int) -> Column:
        alpha = 2 / (span + 1)
        return coalesce(alpha * value + (1 - alpha) * prev_ema, value)

    def compute_block(seed: Column, start: Column) -> Column:
        def append_row(acc: Column, day: Column) -> Column:
            prev = coalesce(last_element(acc), seed)
            close = day["closing_price"]
            fast_ema = update_ema(close, prev[ema_cols[0]], fast_span)
            slow_ema = update_ema(close, prev[ema_cols[1]], slow_span)
            ratio = try_divide(fast_ema, slow_ema)
            row = struct(
                day["trade_date"],
                close,
                fast_ema,
                slow_ema,
                ratio,
                update_ema(ratio, prev[ema_cols[2]], signal_span),
            )
            return concat(acc, array(row).cast(block_type))

        indices = sequence(start, least(start + _FOLDED_DAYS, size("days")) - 1)
        return aggregate(
            transform(indices, lambda i: col("days")[i]),
            array().cast(block_type),
            append_row,
        )

    def last_element(values: Column) -> Column:
        return try_element_at(values, lit(-1))

    def append_block(blocks: Column, start: Column) -> Column:
        return concat(
            blocks, array(compute_block(last_element(last_element(blocks)), start))
        )

    sorted_closes = sort_array(collect_list(struct("trade_date", "closing_price")))
    series = closes.groupBy("isin").agg(sorted_closes.alias("days"))
    block_starts = sequence(lit(0), size("days") - 1, lit(_FOLDED_DAYS))
    blocks = aggregate(block_starts, array().cast(f"array<{block_type}>"), append_block)
    return series.select("isin", inline_outer(flatten(blocks)))
