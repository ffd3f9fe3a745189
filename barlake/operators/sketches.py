"""Approximate aggregates using mergeable sketches. Tasks shuffle one bounded-size sketch per group instead of bars."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    get,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    xxhash64,
)

from barlake.functions.dates import explode_periods
from barlake.operators.bars import filter_keyed_bars

# A theta sketch with 2**14 entries is exact up to that many ISINs and has about 0.8% error beyond that.
_THETA_LOG_ENTRIES = 14

# A KLL sketch of this size has a rank error under 0.15%. Unlike percentile_approx, it keeps full 64-bit precision.
_KLL_SIZE = 2048

# A frequent-items sketch that tracks n items has a count error below this factor * total rows / n.
_FREQUENT_ITEMS_ERROR = 3.5


def estimate_active_instruments(bars: DataFrame, *period_kinds: str) -> DataFrame:
    """Count bars exactly and estimate distinct instruments per period. Longer periods merge the daily sketches."""
    # Sketches ignore empty strings, so hash each ISIN first.
    sketch = theta_sketch_agg(xxhash64("isin"), _THETA_LOG_ENTRIES)
    daily_sketches = (
        filter_keyed_bars(bars)
        .groupBy("trade_date")
        .agg(count("*").alias("bars"), sketch.alias("codes"))
    )
    return (
        daily_sketches.select("*", explode_periods(col("trade_date"), *period_kinds))
        .groupBy("period_kind", "period_start")
        .agg(
            F.sum("bars").alias("bars"),
            theta_sketch_estimate(theta_union_agg("codes", _THETA_LOG_ENTRIES)).alias(
                "instruments"
            ),
        )
    )


def estimate_volume_quantiles(
    bars: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate bar volume percentiles per instrument. Each estimate is an observed value near the target rank."""
    volume = col("traded_volume")
    ranks = lit([pct / 100 for pct in percentiles])
    estimates = kll_sketch_get_quantile_bigint(
        kll_sketch_agg_bigint(volume, _KLL_SIZE), ranks
    )
    return (
        bars.filter(col("isin").isNotNull() & (volume >= 0))
        .groupBy("isin")
        .agg(count("*").alias("bars"), estimates.alias("estimates"))
        .select(
            "isin",
            "bars",
            *[
                get("estimates", i).alias(f"p{pct}")
                for i, pct in enumerate(percentiles)
            ],
        )
    )


def find_frequent_instruments(
    bars: DataFrame, min_support: float = 0.002, max_error: float = 0.0005
) -> DataFrame:
    """Find all instruments with at least a ``min_support`` fraction of a week's bars, with estimated bar counts.

    Estimates are within ``max_error`` times the week's bar count, so no instrument below
    ``min_support - 2 * max_error`` is reported.
    """
    threshold = min_support - max_error
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / max_error)
    frequent_items = call_function(
        "approx_top_k", col("isin"), lit(max_items_tracked), lit(max_items_tracked)
    )
    weekly_counts = (
        filter_keyed_bars(bars)
        .groupBy(trunc("trade_date", "week").alias("week_start"))
        .agg(count("*").alias("week_bars"), frequent_items.alias("frequent"))
    )
    return (
        weekly_counts.select("week_start", "week_bars", inline("frequent"))
        .filter(col("count") >= threshold * col("week_bars"))
        .select(
            "week_start",
            col("item").alias("isin"),
            "week_bars",
            col("count").alias("estimated_bars"),
        )
    )
