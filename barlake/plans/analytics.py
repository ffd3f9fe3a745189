"""Queries for per-instrument trends, market-wide metrics and sketch-based estimates."""

from pyspark.sql import DataFrame, SparkSession

from barlake.operators import market, sketches, trends
from barlake.plans.house import closes, price_bars


def filled_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a close for every calendar day, forward-filled over weekends and gaps."""
    return trends.forward_fill_closes(closes(spark, data_dir))


def rolling_close_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages over the last 5 and 20 closes, and range and volatility over the last 20."""
    return trends.compute_rolling_stats(closes(spark, data_dir))


def smoothed_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 12- and 26-day exponential moving averages of the closes, with a signal line."""
    return trends.compute_ema_trend(closes(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's maximum drawdown and recovery date."""
    return trends.compute_max_drawdowns(closes(spark, data_dir))


def price_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive rising or falling closes."""
    return trends.find_streaks(closes(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day."""
    return market.movers(closes(spark, data_dir))


def market_breadth_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advancer and decliner counts, the advance-decline line and a chained equal-weight index."""
    return market.compute_breadth(closes(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's beta and correlation against the market return."""
    return market.compute_betas(trends.daily_returns(closes(spark, data_dir)))


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traded value by currency, security type and month, with subtotals."""
    return market.turnover(price_bars(spark, data_dir))


def approx_active_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct instruments traded per day, week and month."""
    return sketches.estimate_active_instruments(
        price_bars(spark, data_dir), "day", "week", "month"
    )


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 bar volume for each instrument."""
    return sketches.estimate_volume_quantiles(price_bars(spark, data_dir))


def approx_busiest_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which instruments account for at least 0.2% of a week's bars."""
    return sketches.find_frequent_instruments(price_bars(spark, data_dir))
