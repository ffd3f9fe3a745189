"""Replays of the recorded feed through the streaming jobs. Each job is stopped and resumed during its replay."""

from pyspark.sql import DataFrame, SparkSession

from barlake.plans.house import SETTINGS, price_bars, get_source_bucket
from barlake.streaming.alerts import PriceAlertsStream
from barlake.streaming.bursts import TradingBurstsStream
from barlake.streaming.daily_report import DailyReportStream
from barlake.streaming.dedupe import DistinctBarsStream
from barlake.streaming.feed_delays import FeedDelaysStream
from barlake.streaming.hourly_bars import HourlyBarsStream
from barlake.streaming.job import StreamJob
from barlake.streaming.quotes import QuoteBoardStream
from barlake.streaming.replay import replay
from barlake.workspace import new_scratch_path


def stream_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report table after streaming all source files, including late-arriving ones."""
    job = DailyReportStream(spark, new_scratch_path(spark, "stream"), SETTINGS)
    return replay(job, get_source_bucket(spark, data_dir).files, "last_modified", 3)


def stream_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed into hourly bars, counting the bars that arrived after their window closed."""
    return _replay_bar_stream(HourlyBarsStream, spark, data_dir)


def stream_dedupe_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the bars in the feed."""
    return _replay_bar_stream(DistinctBarsStream, spark, data_dir)


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's latest price with that day's low, high and volume."""
    return _replay_bar_stream(QuoteBoardStream, spark, data_dir)


def stream_trading_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each instrument's trading into bursts that end after more than 30 minutes of inactivity."""
    return _replay_bar_stream(TradingBurstsStream, spark, data_dir)


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per instrument and day when the price moves more than 5% from the previous close."""
    return _replay_bar_stream(PriceAlertsStream, spark, data_dir)


def stream_feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feed latency relative to trade time, per arrival hour."""
    return _replay_bar_stream(FeedDelaysStream, spark, data_dir)


def _replay_bar_stream(
    job_class: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    return replay(
        job_class(spark, new_scratch_path(spark, "stream")),
        price_bars(spark, data_dir),
        "received_at",
    )
