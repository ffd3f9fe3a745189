"""Minute bar filtering and cleaning shared by the other operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, struct, when

from barlake.functions.building import built_once
from barlake.functions.dates import is_clock_time, minute_of_day
from barlake.functions.numbers import is_finite_positive, nan_to_null
from barlake.operators.versions import get_latest_versions
from barlake.schemas import BAR_COLUMNS, BAR_KEYS, PRICE_COLUMNS


@built_once
def has_day_keys() -> Column:
    """Check that ``isin`` and ``trade_date`` are both non-null."""
    return col("isin").isNotNull() & col("trade_date").isNotNull()


def has_primary_key() -> Column:
    """Check that the listing, date and minute keys are non-null, so later corrections can be matched to the row."""
    return least(*[col(name).isNotNull() for name in BAR_KEYS])


def filter_keyed_bars(bars: DataFrame) -> DataFrame:
    """Keep bars with a non-null ``isin`` and ``trade_date``."""
    return bars.filter(has_day_keys())


def filter_priced_bars(bars: DataFrame) -> DataFrame:
    """Keep keyed bars with a finite, positive start price."""
    return bars.filter(has_day_keys() & is_finite_positive(col("start_price")))


def filter_traded_bars(bars: DataFrame) -> DataFrame:
    """Keep keyed bars with a positive volume."""
    return bars.filter(has_day_keys() & (col("traded_volume") > 0))


def filter_timed_bars(bars: DataFrame) -> DataFrame:
    """Keep keyed bars with a valid ``HH:mm`` time and add ``minute``, the minutes since midnight."""
    trade_time = col("trade_time")
    return bars.filter(has_day_keys() & is_clock_time(trade_time)).withColumn(
        "minute", minute_of_day(trade_time)
    )


def nullify_nan_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN prices with null, keeping all rows."""
    return bars.withColumns(
        {name: nan_to_null(col(name)) for name in PRICE_COLUMNS if name in bars.columns}
    )


def corrected(raw_bars: DataFrame) -> DataFrame:
    """Return the latest version of each bar, plus all rows with an incomplete primary key, in a single scan.

    Exact duplicates with an incomplete key are merged into one row with their volumes summed.
    """
    bars = nullify_nan_prices(raw_bars).select(
        "security_id", *BAR_COLUMNS, "received_at"
    )
    with_fallback_key = bars.withColumn(
        "_content", when(~has_primary_key(), struct(*bars.columns))
    )
    summed_volume = F.sum("_content.traded_volume")
    latest = get_latest_versions(
        with_fallback_key, [*BAR_KEYS, "_content"], "received_at", _summed=summed_volume
    )
    return latest.withColumn(
        "traded_volume", coalesce("_summed", "traded_volume")
    ).select(*bars.columns)
