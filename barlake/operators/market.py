"""Market-wide metrics across all instruments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    lit,
    product,
    row_number,
    stddev_pop,
    substring,
    trunc,
    try_divide,
    var_pop,
    when,
)

from barlake.functions.numbers import percent_change
from barlake.operators.bars import filter_priced_bars, filter_traded_bars
from barlake.operators.skew import join_by_date
from barlake.operators.trends import daily_return


def movers(closes: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` gainers and ``top_n`` losers for each day.

    Spark applies the rank limit within each task before the shuffle, so no single task has to process
    all instruments for a date.
    """
    change = col("change_pct")
    rank_window = Window.partitionBy("trade_date", "side").orderBy(
        F.abs(change).desc(), "isin"
    )
    return (
        closes.withColumn(
            "change_pct", percent_change(col("closing_price"), col("previous_close"))
        )
        .filter(change != 0)
        .withColumn("side", when(change > 0, "gainer").otherwise("loser"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "trade_date",
            "side",
            "place",
            "isin",
            "closing_price",
            "previous_close",
            change,
        )
    )


def compute_breadth(closes: DataFrame) -> DataFrame:
    """Compute daily advancer and decliner counts, the advance-decline line and an equal-weight index."""
    close = col("closing_price")
    prev_close = col("previous_close")
    daily_breadth = closes.groupBy("trade_date").agg(
        count_if(close > prev_close).alias("advancers"),
        count_if(close < prev_close).alias("decliners"),
        count_if(close == prev_close).alias("unchanged"),
        count_if(prev_close.isNull()).alias("newcomers"),
        (1 + coalesce(avg(daily_return()), lit(0.0))).alias("growth"),
    )
    # The aggregation leaves one row per date, so an unpartitioned window is safe.
    cumulative_window = Window.orderBy("trade_date")
    return daily_breadth.withColumns(
        {
            "advance_decline_line": F.sum(col("advancers") - col("decliners")).over(
                cumulative_window
            ),
            "index_level": 100 * product("growth").over(cumulative_window),
        }
    ).drop("growth")


def compute_betas(returns: DataFrame, min_days: int = 20) -> DataFrame:
    """Compute each instrument's beta and correlation against the equal-weight market return on the same days."""
    instrument_return = col("daily_return")
    market_return = col("market_return")
    market_returns = returns.groupBy("trade_date").agg(
        avg(instrument_return).alias("market_return")
    )
    both_vary = (F.min(instrument_return) < F.max(instrument_return)) & (
        F.min(market_return) < F.max(market_return)
    )
    covariance = when(both_vary, covar_pop(instrument_return, market_return))
    return (
        join_by_date(returns, market_returns)
        .groupBy("isin")
        .agg(
            count("*").alias("return_days"),
            try_divide(covariance, var_pop(market_return)).alias("beta"),
            try_divide(
                covariance, stddev_pop(instrument_return) * stddev_pop(market_return)
            ).alias("correlation"),
        )
        .filter(col("return_days") >= min_days)
    )


def turnover(bars: DataFrame) -> DataFrame:
    """Roll up traded value by currency, security type and month. Subtotals never span currencies.

    Bars are pre-aggregated to one row per instrument and month before the grouping sets expand the rows.
    """
    dimensions = ["currency", "security_type", "trade_month"]
    measures = ["bars", "traded_volume", "turnover"]
    monthly_totals = (
        filter_traded_bars(filter_priced_bars(bars))
        .fillna("unknown", dimensions[:2])
        .groupBy(*dimensions[:2], trunc("trade_date", "month").alias("month"), "isin")
        .agg(
            count("*").alias("bars"),
            F.sum("traded_volume").alias("traded_volume"),
            F.sum(col("start_price") * col("traded_volume")).alias("turnover"),
        )
        .withColumn("trade_month", substring(col("month").cast("string"), 1, 7))
    )
    subtotals = monthly_totals.groupingSets(
        [dimensions[:depth] for depth in (3, 2, 1)], *dimensions
    ).agg(
        count_distinct("isin").alias("instruments"),
        *[F.sum(name).alias(name) for name in measures]
    )
    depth = sum(col(dimension).isNotNull().cast("int") for dimension in dimensions)
    return subtotals.select(depth.alias("group_depth"), "*").fillna("all", dimensions)
