"""Queries that apply statistical and machine learning models to the bars."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import greatest, lit

from barlake.models.factor import factor_loadings
from barlake.models.forecasts import forecast_direction, forecast_volume
from barlake.models.profiles import cluster_profiles, build_trading_profiles
from barlake.models.similarity import find_similar_pairs
from barlake.models.splits import adjust_for_splits
from barlake.models.unusual_days import unusual_day_scores
from barlake.operators.bars import filter_priced_bars
from barlake.operators.report import daily_bars
from barlake.operators.trends import daily_returns
from barlake.plans.house import closes, price_bars
from barlake.sources.tables import read_table

FORECAST_FROM = date(2022, 5, 16)


def approx_similar_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of instruments whose daily returns have a cosine similarity of at least 0.8."""
    return find_similar_pairs(daily_returns(closes(spark, data_dir)))


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's loading on the dominant common factor of all returns."""
    return factor_loadings(daily_returns(closes(spark, data_dir)))


def cluster_trading_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group instruments into four clusters by intraday trading profile."""
    return cluster_profiles(build_trading_profiles(price_bars(spark, data_dir)))


def forecast_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual daily volumes from :data:`FORECAST_FROM` onward, with forecasts based on earlier days."""
    return forecast_volume(price_bars(spark, data_dir), FORECAST_FROM)


def predict_close_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each close from :data:`FORECAST_FROM` onward rose, with the predicted probability of a rise."""
    return forecast_direction(closes(spark, data_dir), FORECAST_FROM)


def score_unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score, a reason and a pre-publication review flag per instrument and day."""
    return unusual_day_scores(daily_bars(price_bars(spark, data_dir)))


def adjust_closes_for_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return split-adjusted closes for both market segments, so that stock splits do not appear as price drops."""
    bars_df = filter_priced_bars(
        price_bars(spark, data_dir).unionByName(
            read_table(spark, data_dir, "venture_bars")
        )
    )
    clamped_volume_df = bars_df.withColumn(
        "traded_volume", greatest("traded_volume", lit(0))
    )
    return adjust_for_splits(daily_bars(clamped_volume_df)).drop(
        "traded_volume", "adjusted_volume"
    )
