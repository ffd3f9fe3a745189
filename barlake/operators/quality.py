"""Data quality checks for bars that would be silently dropped from the report or distort it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnull,
    least,
    lit,
    xxhash64,
)

from barlake.functions.dates import is_clock_time
from barlake.functions.numbers import is_finite, is_finite_positive, nan_to_null
from barlake.operators.bars import has_day_keys, filter_keyed_bars
from barlake.operators.numbering import with_group_median
from barlake.operators.ohlcv import tick
from barlake.operators.skew import ROWS_PER_SALT, salted_join
from barlake.schemas import DAY_KEYS, PRICE_COLUMNS
from barlake.workspace import stage_table

_ISIN_PATTERN = r"\A[A-Z]{2}[A-Z0-9]{9}[0-9]\z"


def count_issues_by_arrival_date(bars: DataFrame) -> DataFrame:
    """Count total bars and bars with each data quality issue, per arrival date.

    Exact duplicates are identified by arrival time and a 128-bit row fingerprint, which avoids
    shuffling the name and price columns.
    """
    start, high, low, end = prices = [nan_to_null(col(name)) for name in PRICE_COLUMNS]
    received_date = col("received_at").cast("date")
    volume = col("traded_volume")
    has_missing_price = greatest(*[price.isNull() for price in prices])
    checks = {
        "missing_key": ~has_day_keys(),
        "malformed_isin": ~col("isin").rlike(_ISIN_PATTERN),
        "bad_time": col("trade_time").isNull() | ~is_clock_time(col("trade_time")),
        "missing_price": has_missing_price,
        "bad_price": greatest(*[~is_finite_positive(price) for price in prices]),
        "bad_range": ~has_missing_price
        & ((least(start, end) < low) | (greatest(start, end) > high)),
        "bad_volume": volume.isNull() | (volume < 0),
        "late_bars": col("trade_date") < received_date,
    }
    flags = [
        coalesce(condition, lit(False)).alias(name)
        for name, condition in checks.items()
    ]
    distinct_bars = bars.groupBy(
        "received_at", *_fingerprint(bars.columns), *flags
    ).count()
    row_count = col("count")
    return distinct_bars.groupBy(received_date.alias("received_date")).agg(
        F.sum(row_count).alias("bars"),
        *[F.sum(col(name).cast("int") * row_count).alias(name) for name in checks],
        F.sum(row_count - 1).alias("exact_repeats"),
    )


def detect_price_spikes(
    bars: DataFrame,
    factor: float = 2.0,
    min_bars: int = 5,
    window_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Return bars whose price deviates from the instrument's exact daily median by a ratio above ``factor``.

    ``sets_open`` and ``sets_close`` flag prices that match the day's open or close. A cheap first pass rules
    out most days, since a spike requires the maximum price to exceed ``factor`` times the minimum. Remaining
    days with more than ``window_rows`` bars compute their median with a distributed sort instead of a window.
    """
    price = col("start_price")
    median = col("median")
    bar_count = col("count")
    valid_bars = (
        filter_keyed_bars(bars)
        .filter(is_finite(price))
        .select(*DAY_KEYS, "trade_time", price)
    )
    daily_stats = valid_bars.groupBy(*DAY_KEYS).agg(
        count("*").alias("count"),
        (F.max(price) > F.min(price) * factor).alias("is_wide"),
    )
    candidate_days = stage_table(
        daily_stats.filter((bar_count >= min_bars) & col("is_wide")).drop("is_wide"),
        "suspect-days",
    )
    candidate_bars = salted_join(
        valid_bars, candidate_days, DAY_KEYS, "inner", counts=candidate_days
    )

    bar_tick = tick(col("trade_time"), price)
    window = Window.partitionBy(*DAY_KEYS)
    is_skewed = bar_count > window_rows
    tick_aggs = {"first_tick": F.min(bar_tick), "last_tick": F.max(bar_tick)}
    aggs = {**tick_aggs, "median": F.median(price)}
    enriched_bars = candidate_bars.filter(~is_skewed).withColumns(
        {name: agg.over(window) for name, agg in aggs.items()}
    )
    if not candidate_days.filter(is_skewed).isEmpty():
        skewed_bars = with_group_median(
            candidate_bars.filter(is_skewed), DAY_KEYS, "start_price", tick_aggs
        )
        enriched_bars = enriched_bars.unionByName(skewed_bars)
    return enriched_bars.filter(
        (median > 0) & ((price > median * factor) | (price < median / factor))
    ).select(
        *valid_bars.columns,
        median.alias("day_median"),
        (price == col("first_tick.price")).alias("sets_open"),
        (price == col("last_tick.price")).alias("sets_close"),
    )


def _fingerprint(columns: list[str]) -> list[Column]:
    # Spark's hash functions skip nulls, so also hash a null indicator for each column.
    hash_inputs = [*columns, *map(isnull, columns)]
    return [
        xxhash64(lit(seed), *hash_inputs).alias(f"fingerprint_{seed}")
        for seed in (0, 1)
    ]
