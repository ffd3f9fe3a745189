"""Next-day volume and price direction forecasts for each instrument.

To avoid look-ahead bias, feature windows end on the previous day and models are trained only on days
before the first forecast date.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    lit,
    ln,
    row_number,
    tanh,
    try_divide,
)

from barlake.models.regression import fit_weights, fitted
from barlake.operators.bars import filter_traded_bars
from barlake.operators.report import instrument_days
from barlake.operators.trends import daily_return
from barlake.schemas import DAY_KEYS
from barlake.workspace import checkpoint

MIN_HISTORY = 5

# Strength of the L2 regularisation towards the prior, roughly equivalent to a few hundred examples.
PRIOR_STRENGTH = 25.0

_MONDAY_TO_THURSDAY = range(4)


def forecast_volume(bars: DataFrame, forecast_from: date) -> DataFrame:
    """Return ``actual_volume`` and ``predicted_volume`` per instrument and day, starting at ``forecast_from``.

    A ridge regression pooled across instruments predicts the deviation of log volume from the instrument's
    trailing mean, using recent deviations and day-of-week effects. The prior predicts no deviation.
    """
    log_volume = ln("actual_volume")
    baseline = _trailing_mean(ln("actual_volume"), 20)
    volumes = (
        filter_traded_bars(bars)
        .groupBy(*DAY_KEYS)
        .agg(F.sum("traded_volume").alias("actual_volume"))
    )
    features = [
        lit(1.0),
        *[
            _trailing_mean(log_volume, lookback) - baseline
            for lookback in (1, 3, 8, None)
        ],
        *[
            (F.weekday("trade_date") == weekday).cast("double")
            for weekday in _MONDAY_TO_THURSDAY
        ],
    ]
    train, test = _train_test_split(
        volumes.withColumn("level", baseline),
        features,
        log_volume - baseline,
        forecast_from,
    )

    predicted = exp(
        col("level") + fitted(fit_weights(train, [0.0] * len(features), PRIOR_STRENGTH))
    )
    return test.select(*DAY_KEYS, "actual_volume", predicted.alias("predicted_volume"))


def forecast_direction(closes: DataFrame, forecast_from: date) -> DataFrame:
    """Return ``went_up`` and the predicted ``probability_up`` for each close, starting at ``forecast_from``.

    Fits a logistic regression on lagged returns. These are scaled by the instrument's mean absolute return and
    bounded with tanh, so that one model fits both low- and high-volatility instruments and a bad print cannot
    dominate it. The prior assumes partial reversal of the last return, as seen with bid-ask bounce.
    """
    returns, window = col("move"), instrument_days()
    mean_abs_return = _trailing_mean(F.abs(returns), None)
    lagged_returns = [
        tanh(try_divide(F.lag(returns, lag).over(window), 2 * mean_abs_return))
        for lag in (1, 2)
    ]
    zero_return_rate = _trailing_mean((returns == 0).cast("double"), None)
    features = [
        *[coalesce(lagged, lit(0.0)) for lagged in lagged_returns],
        zero_return_rate,
        lit(1.0),
    ]
    labelled = closes.withColumns(
        {
            "move": daily_return(),
            "went_up": col("closing_price") > col("previous_close"),
        }
    )
    train, test = _train_test_split(
        labelled, features, col("went_up").cast("double"), forecast_from
    )

    weights = fit_weights(train, [-0.5, 0.0, 0.0, 0.0], PRIOR_STRENGTH, logistic=True)
    return test.select(
        *DAY_KEYS, "went_up", fitted(weights, logistic=True).alias("probability_up")
    )


def _trailing_mean(value: Column, lookback: int | None) -> Column:
    """Average ``value`` over the instrument's previous ``lookback`` rows, or all previous rows if ``None``."""
    return avg(value).over(
        instrument_days().rowsBetween(
            -lookback if lookback else Window.unboundedPreceding, -1
        )
    )


def _train_test_split(
    df: DataFrame, features: list[Column], label: Column, split_date: date
) -> tuple[DataFrame, DataFrame]:
    """Add ``features`` and ``label``, then split rows with enough history into train (before ``split_date``) and test."""
    history_days = row_number().over(instrument_days()) - 1
    with_features = df.withColumns(
        {"features": array(*features), "label": label, "history": history_days}
    )
    examples = checkpoint(with_features.filter(col("history") >= MIN_HISTORY))
    is_train = col("trade_date") < split_date
    return examples.filter(is_train), examples.filter(~is_train)
