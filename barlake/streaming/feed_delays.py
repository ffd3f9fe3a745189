"""Latency metrics for the live feed: the delay between trade time and arrival time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from barlake.functions.dates import timestamp_at_minute, minutes_between, slot_start
from barlake.operators.bars import filter_timed_bars
from barlake.schemas import DAY_KEYS
from barlake.streaming.job import StreamJob

_TOTALS_SCHEMA = (
    "received_date date, received_hour timestamp_ntz, bars bigint, delayed_bars bigint, "
    "delay_minutes bigint, max_delay_minutes bigint"
)


class FeedDelaysStream(StreamJob):
    """Compute the bar count, delayed bar count, and mean and maximum delay per arrival hour.

    A bar counts as delayed if its delay exceeds ``delay_threshold_minutes``. Each micro-batch stores its own
    hourly partial aggregates, so every bar is counted regardless of batch order.
    """

    columns = (*DAY_KEYS, "trade_time", "received_at")

    def __init__(
        self, spark: SparkSession, job_dir: str, delay_threshold_minutes: int = 5
    ) -> None:
        super().__init__(spark, job_dir)
        self.delayed_after = delay_threshold_minutes
        self.totals = self.journal("feed_delays", _TOTALS_SCHEMA, "received_date")

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        day = col("received_at").cast("date")
        minute = F.hour("received_at") * 60 + F.minute("received_at")
        delay = minutes_between(col("trade_date"), col("minute"), day, minute)
        hour = timestamp_at_minute(day, slot_start(minute, 60))
        by_hour = filter_timed_bars(batch_df).groupBy(
            day.alias("received_date"), hour.alias("received_hour")
        )
        totals_df = by_hour.agg(
            count("*").alias("bars"),
            count_if(delay > self.delayed_after).alias("delayed_bars"),
            F.sum(delay).alias("delay_minutes"),
            F.max(delay).alias("max_delay_minutes"),
        )
        self.totals.add(totals_df, batch_id)

    def result(self) -> DataFrame:
        by_hour = self.totals.read().groupBy("received_hour")
        return by_hour.agg(
            F.sum("bars").alias("bars"),
            F.sum("delayed_bars").alias("delayed_bars"),
            (F.sum("delay_minutes") / F.sum("bars")).alias("mean_delay_minutes"),
            F.max("max_delay_minutes").alias("max_delay_minutes"),
        )
