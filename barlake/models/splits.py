"""Detect stock splits from daily closes and volumes, and compute split-adjusted values."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    get,
    greatest,
    lag,
    least,
    product,
    shiftright,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
)

from barlake.functions.building import array_literal, compute_once
from barlake.functions.numbers import percent_change
from barlake.operators.report import instrument_days
from barlake.schemas import DAY_KEYS

# New shares per old share. Reverse splits use the reciprocals.
SPLIT_RATIOS = (1.5, *range(2, 21), 25, 50, 100)


def adjust_for_splits(
    daily: DataFrame, tolerance: float = 0.05, window_days: int = 5
) -> DataFrame:
    """Back-adjust daily bars with positive prices to the share basis of each instrument's latest day.

    A split is a persistent close-to-close jump within ``tolerance`` of a common split ratio. The median close before
    the jump and the median close from that day on must also differ by the ratio, which rules out bad prints.

    Median volume is used in three ways. A twofold change in the same direction as the price indicates a crash or
    rally, not a split. If volume is flat or moves inversely to the price by about the ratio, the tolerance doubles.
    If either side has only one bar, volume must have moved inversely to the price.

    ``split_ratio`` is set on the first day after a split and is 1 on all others.
    """
    window = instrument_days()
    close = col("closing_price")
    before = window.rowsBetween(-window_days, -1)
    after = window.rowsBetween(0, window_days - 1)
    with_stats = daily.withColumns(
        {
            "jump": lag(close).over(window) / close,
            "fewest_bars": least(F.sum("bars").over(before), F.sum("bars").over(after)),
            **_sorted_values("before", before),
            **_sorted_values("after", after),
        }
    )
    with_step = with_stats.withColumn(
        "step", _median("closes_before") / _median("closes_after")
    )
    with_nearest_ratio = with_step.withColumn("nearest", compute_once(_nearest_ratio()))
    ratio = when(_is_split(tolerance), col("nearest.ratio")).otherwise(1.0)
    return _apply_split_adjustments(with_nearest_ratio.withColumn("split_ratio", ratio))


def _sorted_values(suffix: str, frame: WindowSpec) -> dict[str, Column]:
    columns = {"closes": "closing_price", "volumes": "traded_volume"}
    return {
        f"{name}_{suffix}": sort_array(collect_list(column).over(frame))
        for name, column in columns.items()
    }


def _median(array_col: str) -> Column:
    size = F.size(array_col)
    return (
        get(array_col, shiftright(size - 1, 1)) / 2
        + get(array_col, shiftright(size, 1)) / 2
    )


def _nearest_ratio() -> Column:
    """Return the best-fit ``ratio`` for jump and step and its max relative error ``miss``; null for small jumps."""
    jump, step = col("jump"), col("step")

    def score_ratio(ratio: Column) -> Column:
        relative_error = greatest(F.abs(jump / ratio - 1), F.abs(step / ratio - 1))
        return struct(relative_error.alias("miss"), ratio.alias("ratio"))

    ratios = array_literal(
        [float(ratio) ** power for ratio in SPLIT_RATIOS for power in (1, -1)], "double"
    )
    return when(~jump.between(0.8, 1.25), array_min(transform(ratios, score_ratio)))


def _is_split(tolerance: float) -> Column:
    ratio = col("nearest.ratio")
    before = _median("volumes_before")
    after = _median("volumes_after")
    # Median volume at the lower and the higher price. A real split has more volume at the lower price.
    volume_at_low = when(ratio > 1, after).otherwise(before)
    volume_at_high = when(ratio > 1, before).otherwise(after)
    factor = greatest(ratio, 1 / ratio)
    volume_contradicts = (volume_at_high > 0) & (volume_at_low * 2 <= volume_at_high)
    is_plausible = volume_at_low <= volume_at_high * factor * 2
    volume_confirms = (volume_at_high > 0) & (
        volume_at_low >= volume_at_high * sqrt(factor)
    )
    return (
        (col("nearest.miss") <= when(is_plausible, 2 * tolerance).otherwise(tolerance))
        & ~volume_contradicts
        & ((col("fewest_bars") > 1) | volume_confirms)
    )


def _apply_split_adjustments(days_with_splits: DataFrame) -> DataFrame:
    window = instrument_days()
    adjusted_close = col("adjusted_close")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    adjustment_factor = product("split_ratio").over(full_window) / product(
        "split_ratio"
    ).over(window)
    return days_with_splits.select(
        *DAY_KEYS,
        "closing_price",
        "traded_volume",
        "split_ratio",
        (col("closing_price") / adjustment_factor).alias("adjusted_close"),
        (col("traded_volume") * adjustment_factor).alias("adjusted_volume"),
    ).withColumn(
        "change_pct", percent_change(adjusted_close, lag(adjusted_close).over(window))
    )
