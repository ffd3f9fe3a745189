"""Anomaly scores per instrument and day, for review before the report is published."""

from operator import mul

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    last,
    least,
    lit,
    ln,
    log1p,
    median,
    percentile,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from barlake.functions.numbers import clip, is_finite_positive
from barlake.operators.report import instrument_days
from barlake.schemas import DAY_KEYS, SUMMARY_PRICES
from barlake.workspace import checkpoint

# Lower bound on the spread of each daily feature. All features are on a log scale.
_MIN_SPREADS = {
    "price_move": 0.002,
    "price_range": 0.002,
    "volume": 0.1,
    "activity": 0.1,
}
FEATURE_NAMES = tuple(_MIN_SPREADS)

UNUSABLE_PRICE_SCORE = 1000.0

# 90% of a normal distribution lies within this many standard deviations of the mean.
_Z_SCORE_90 = 1.645

# Weight, in days, of the market-wide spread used as a prior. Stabilises estimates for short histories.
_PRIOR_DAYS = 10

# Z-scores are clipped to this bound when estimating feature correlations, so outliers do not distort the fit.
_TRIM_THRESHOLD = 3.0


def unusual_day_scores(daily: DataFrame, review_threshold: float = 6.0) -> DataFrame:
    """Score daily bars for anomalies, returning ``score``, the top feature as ``main_cause``, and ``needs_review``.

    Each feature is standardised by the instrument's own median and spread, and returned as ``<feature>_z``. The
    score is the Mahalanobis distance of these z-scores under market-wide correlations: high volume over many
    bars is normal, while the same volume in a few bars is not. Typical days score about 2. A day that would
    publish a missing, zero, negative or infinite price gets :data:`UNUSABLE_PRICE_SCORE`.
    """
    deviations = checkpoint(_compute_deviations(_compute_features(daily)))
    scaled = deviations.withColumns(_z_scores(deviations))
    z_cols = [col(f"{feature}_z") for feature in FEATURE_NAMES]
    whitened = [
        sum(map(mul, z_cols, weights))
        for weights in _fit_whitening_matrix(scaled, z_cols).tolist()
    ]
    distance = sqrt(sum(value * value for value in whitened))
    magnitudes = [
        struct(F.abs(f"{feature}_z").alias("size"), lit(feature).alias("trait"))
        for feature in FEATURE_NAMES
    ]

    is_usable = col("is_usable")
    return scaled.select(
        *DAY_KEYS,
        *z_cols,
        when(is_usable, distance).otherwise(UNUSABLE_PRICE_SCORE).alias("score"),
        when(is_usable, greatest(*magnitudes)["trait"])
        .otherwise("unusable_price")
        .alias("main_cause"),
    ).withColumn("needs_review", col("score") > review_threshold)


def _compute_features(daily: DataFrame) -> DataFrame:
    log_prices = {
        name: when(is_finite_positive(col(name)), ln(name)) for name in SUMMARY_PRICES
    }
    log_close = log_prices["closing_price"]
    preceding = instrument_days().rowsBetween(Window.unboundedPreceding, -1)
    prev_close_date = last(
        when(log_close.isNotNull(), col("trade_date")), ignorenulls=True
    ).over(preceding)
    # Returns scale with the square root of the time between closes; a weekend counts as one overnight gap.
    time_scale = sqrt(greatest(datediff("trade_date", prev_close_date) - 2, lit(1)))
    return daily.select(
        *DAY_KEYS,
        least(*[value.isNotNull() for value in log_prices.values()]).alias("is_usable"),
        (
            (log_close - last(log_close, ignorenulls=True).over(preceding)) / time_scale
        ).alias("price_move"),
        (greatest(*log_prices.values()) - least(*log_prices.values())).alias(
            "price_range"
        ),
        log1p(greatest("traded_volume", lit(0))).alias("volume"),
        ln("bars").alias("activity"),
    )


def _compute_deviations(features: DataFrame) -> DataFrame:
    """Centre each feature on its per-instrument median and add a robust estimate of its spread."""
    window = Window.partitionBy("isin")
    centred = features.withColumns(
        {name: col(name) - median(name).over(window) for name in FEATURE_NAMES}
    )
    spreads = {
        f"{name}_spread": percentile(F.abs(name), 0.9).over(window) / _Z_SCORE_90
        for name in FEATURE_NAMES
    }
    return centred.withColumns({**spreads, "days": count("*").over(window)})


def _z_scores(deviations: DataFrame) -> dict[str, Column]:
    market_spreads = deviations.agg(
        *[
            percentile_approx(f"{name}_spread", 0.5).alias(name)
            for name in FEATURE_NAMES
        ]
    ).first()
    instrument_weight = col("days") / (col("days") + _PRIOR_DAYS)
    scores = {}
    for name, min_spread in _MIN_SPREADS.items():
        observed = greatest(f"{name}_spread", lit(min_spread))
        prior = max(market_spreads[name] or 0.0, min_spread)
        spread = observed**instrument_weight * prior ** (1 - instrument_weight)
        scores[f"{name}_z"] = coalesce(col(name) / spread, lit(0.0))
    return scores


def _fit_whitening_matrix(scaled: DataFrame, z_cols: list[Column]) -> np.ndarray:
    """Fit the matrix that decorrelates the features, using the second moments of their clipped z-scores."""
    clipped = [clip(value, _TRIM_THRESHOLD) for value in z_cols]
    moments = scaled.agg(*[avg(x * y) for x in clipped for y in clipped]).first()
    moment_matrix = np.array([moment or 0.0 for moment in moments]).reshape(
        len(z_cols), len(z_cols)
    )
    # Shrink towards the identity so the matrix stays invertible when a feature is constant.
    return np.linalg.inv(
        np.linalg.cholesky(0.8 * moment_matrix + 0.2 * np.eye(len(z_cols)))
    )
