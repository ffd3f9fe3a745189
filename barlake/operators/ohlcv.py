"""Open, high, low, close and volume (OHLCV) aggregation of bars.

A *tick* is a price paired with its time of day. Ticks sort by time string with nulls last, then by price.
A *summary* holds a group's first and last tick, minimum and maximum price, volume and bar count.
Partial summaries can be merged in any order, which lets Spark pre-aggregate a heavily traded instrument
before the shuffle and lets streaming jobs update the result one batch at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    rint,
    struct,
    when,
    zeroifnull,
)

from barlake.functions.building import built_once
from barlake.functions.dates import MINUTES_PER_DAY, format_clock_time, minute_of_day
from barlake.functions.numbers import nan_to_null

TICK_TYPE = "struct<untimed:boolean,time:string,price:double>"
PARTIAL_SUMMARY_SCHEMA = (
    f"first_tick {TICK_TYPE}, last_tick {TICK_TYPE}, minimum_price double, maximum_price double, "
    "traded_volume bigint, bars bigint"
)

# Aggregate function used to merge each summary column.
_MERGE_AGGREGATES = {
    "first_tick": "min",
    "last_tick": "max",
    "minimum_price": "min",
    "maximum_price": "max",
    "traded_volume": "sum",
    "bars": "sum",
}

# A packed tick is minute * _MINUTE_MULTIPLIER + price * _PRICE_SCALE: an integer below 2**53, exact in a double.
_PRICE_SCALE = 1e6
_MINUTE_MULTIPLIER = 1e12


@dataclass(frozen=True)
class PriceColumns:
    """The bar columns that supply the opening and closing prices.

    Both default to ``start_price``, so the close is the price at the start of the last minute.
    """

    opening: str = "start_price"
    closing: str = "start_price"


START_PRICES = PriceColumns()


def tick(time: Column, price: Column) -> Column:
    """Build a sortable tick struct, or null if the price is null so that ``min`` and ``max`` skip it."""
    return when(
        price.isNotNull(),
        struct(
            time.isNull().alias("untimed"), time.alias("time"), price.alias("price")
        ),
    )


def summarise(
    bars: DataFrame, keys: Sequence[str], roles: PriceColumns = START_PRICES
) -> DataFrame:
    """Aggregate bars into one summary per group with a single shuffle."""
    return bars.groupBy(*keys).agg(
        *_first_and_last_ticks(roles), *_extremes_and_totals()
    )


def summarise_series(
    bars: DataFrame,
    series_keys: Sequence[str],
    period_col: str,
    roles: PriceColumns = START_PRICES,
    greatest: Sequence[str] = (),
    shuffle_once: bool = False,
) -> DataFrame:
    """Summarise bars per series and period, partitioned by series and sorted by period for a downstream window.

    Equivalent to :func:`summarise` but about twice as fast. Comparing ticks as structs makes Spark sort all
    bars, whereas packing each tick into one number allows a hash aggregate. Bars whose time or price cannot
    be packed are also grouped by time string, so price alone determines their order. The few partial
    summaries per period are then merged in the shuffle that the window needs anyway.
    The columns named in ``greatest`` are aggregated with ``max``.

    If every bar has a valid clock time and no window follows, ``shuffle_once`` replaces that shuffle with a second,
    narrower scan for the prices that cannot be packed. The output is then unordered.
    """
    extra_aggs = [F.max(name).alias(name) for name in greatest]
    if shuffle_once:
        return _summarise_timed(bars, [*series_keys, period_col], roles, extra_aggs)
    partial_summaries = (
        bars.withColumn("_minute", _minute_if_packable(roles))
        .groupBy(*series_keys, period_col, *_partial_group_keys())
        .agg(*_packed_tick_bounds(roles), *_extremes_and_totals(), *extra_aggs)
        .repartition(*series_keys)
    )
    return merge_summaries(
        partial_summaries.withColumns(_unpacked_ticks()),
        [*series_keys, period_col],
        *extra_aggs,
    )


def merge_summaries(
    summaries: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Merge partial summaries by ``keys`` and compute any ``extra_aggs``."""
    merge_aggs = [
        expr(f"{agg_func}({name}) AS {name}")
        for name, agg_func in _MERGE_AGGREGATES.items()
    ]
    return summaries.groupBy(*keys).agg(*merge_aggs, *extra_aggs)


def with_open_and_close(summaries: DataFrame) -> DataFrame:
    """Replace each summary's first and last tick with ``opening_price`` and ``closing_price``."""
    price_exprs = {
        "first_tick": "first_tick.price AS opening_price",
        "last_tick": "last_tick.price AS closing_price",
    }
    return summaries.selectExpr(
        *[price_exprs.get(name, name) for name in summaries.columns]
    )


def total_volume() -> Column:
    """Sum ``traded_volume``, returning 0 if there are no non-null values."""
    return coalesce(F.sum("traded_volume"), lit(0)).alias("traded_volume")


def price_levels(bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first tick, last tick and bar count for each group and distinct ``start_price``."""
    return bars.groupBy(*keys, "start_price").agg(
        *_first_and_last_ticks(START_PRICES), count("*").alias("bars")
    )


def _summarise_timed(
    bars: DataFrame,
    keys: Sequence[str],
    roles: PriceColumns,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    """Summarise bars with valid clock times in one hash aggregate.

    Prices that cannot be packed are pre-aggregated to one row per group. That row's values pass through
    the aggregate unchanged and are then compared with the group's packed ticks.
    """
    bars_with_minute = bars.withColumn("_minute", _minute_if_packable(roles))
    fallback_ticks = _aggregate_packed_ticks(
        bars.filter(~_has_packable_prices(roles)), keys, roles
    )

    first_packed = tick(*_unpack_tick(F.min(_pack_tick(col(roles.opening)))))
    last_packed = tick(*_unpack_tick(F.max(_pack_tick(col(roles.closing)))))
    first_fallback = tick(
        floor(F.max("_minutes") / MINUTES_PER_DAY), F.max("_first_price")
    )
    last_fallback = tick(F.max("_minutes") % MINUTES_PER_DAY, F.max("_last_price"))
    summaries = (
        bars_with_minute.unionByName(fallback_ticks, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            least(first_packed, first_fallback).alias("first_tick"),
            F.greatest(last_packed, last_fallback).alias("last_tick"),
            *_extremes_and_totals("trade_time"),
            *extra_aggs,
        )
    )
    # Format minutes as strings last, so that Spark can prune this step when only the prices are read.
    return summaries.withColumns(
        {
            name: tick(format_clock_time(col(f"{name}.time")), col(f"{name}.price"))
            for name in ("first_tick", "last_tick")
        }
    )


def _aggregate_packed_ticks(
    bars: DataFrame, keys: Sequence[str], roles: PriceColumns
) -> DataFrame:
    """Return each group's first and last tick as numeric columns, since hash aggregates cannot buffer structs."""
    bar_summaries = bars.withColumn(
        "_minute", minute_of_day(col("trade_time"))
    ).withColumns(
        {
            "first_tick": tick(col("_minute"), nan_to_null(col(roles.opening))),
            "last_tick": tick(col("_minute"), nan_to_null(col(roles.closing))),
            "minimum_price": nan_to_null(col("min_price")),
            "maximum_price": nan_to_null(col("max_price")),
            "bars": lit(1),
        }
    )
    first_tick = col("first_tick")
    last_tick = col("last_tick")
    return merge_summaries(
        bar_summaries.filter(first_tick.isNotNull() | last_tick.isNotNull()), keys
    ).select(
        *keys,
        first_tick["price"].alias("_first_price"),
        last_tick["price"].alias("_last_price"),
        # Each column uses aggregation buffer memory in every group, even when null, so pack both minutes into one.
        (
            zeroifnull(first_tick["time"]) * MINUTES_PER_DAY
            + zeroifnull(last_tick["time"])
        ).alias("_minutes"),
    )


@built_once
def _first_and_last_ticks(roles: PriceColumns) -> tuple[Column, Column]:
    opening, closing = (
        tick(col("trade_time"), nan_to_null(col(name)))
        for name in (roles.opening, roles.closing)
    )
    return F.min(opening).alias("first_tick"), F.max(closing).alias("last_tick")


@built_once
def _extremes_and_totals(counted: str = "*") -> tuple[Column, ...]:
    """Aggregate low, high, volume and bar count. If some rows are not bars, set ``counted`` to a bar-only column."""
    return (
        F.min(nan_to_null(col("min_price"))).alias("minimum_price"),
        F.max(nan_to_null(col("max_price"))).alias("maximum_price"),
        total_volume(),
        count(counted).alias("bars"),
    )


@built_once
def _minute_if_packable(roles: PriceColumns) -> Column:
    """Return the minute of day for packable bars: a valid time, and prices null or in range with up to six decimals."""
    return when(_has_packable_prices(roles), minute_of_day(col("trade_time")))


@built_once
def _has_packable_prices(roles: PriceColumns) -> Column:
    is_packable = lit(True)
    for price in map(col, sorted({roles.opening, roles.closing})):
        scaled = rint(price * _PRICE_SCALE)
        is_packable &= price.isNull() | (
            (scaled / _PRICE_SCALE == price)
            & (scaled >= 0)
            & (scaled < _MINUTE_MULTIPLIER)
        )
    return is_packable


@built_once
def _partial_group_keys() -> tuple[Column, Column]:
    is_packed = col("_minute").isNotNull()
    return is_packed.alias("_packed"), when(~is_packed, col("trade_time")).alias(
        "trade_time"
    )


def _pack_tick(price: Column) -> Column:
    return col("_minute") * _MINUTE_MULTIPLIER + rint(price * _PRICE_SCALE)


def _unpack_tick(encoded: Column) -> tuple[Column, Column]:
    minute = floor(encoded / _MINUTE_MULTIPLIER)
    return minute, (encoded - minute * _MINUTE_MULTIPLIER) / _PRICE_SCALE


@built_once
def _packed_tick_bounds(roles: PriceColumns) -> tuple[Column, Column]:
    def pack(price: Column) -> Column:
        return coalesce(_pack_tick(price), nan_to_null(price))

    return F.min(pack(col(roles.opening))).alias("first_tick"), F.max(
        pack(col(roles.closing))
    ).alias("last_tick")


@built_once
def _unpacked_ticks() -> dict[str, Column]:
    def unpack(encoded: Column) -> Column:
        is_packed, (minute, price) = col("_packed"), _unpack_tick(encoded)
        time = when(is_packed, format_clock_time(minute)).otherwise(col("trade_time"))
        return tick(time, when(is_packed, price).otherwise(encoded))

    return {name: unpack(col(name)) for name in ("first_tick", "last_tick")}
