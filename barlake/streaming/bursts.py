"""Sessionize bars into trading bursts separated by inactivity gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit, timestamp_add

from barlake.functions.dates import timestamp_at_minute, slot_start
from barlake.operators.bars import filter_timed_bars
from barlake.operators.ohlcv import total_volume
from barlake.schemas import DAY_KEYS
from barlake.sources.date_table import collect_distinct_dates
from barlake.streaming.job import StreamJob

_SPAN_SCHEMA = (
    "isin string, trade_date date, burst_start timestamp_ntz, burst_end timestamp_ntz, "
    "bars bigint, traded_volume bigint"
)


class TradingBurstsStream(StreamJob):
    """Group each instrument's bars into bursts in which consecutive bars are at most ``gap_minutes`` apart.

    Bars in the same time slot of that length always share a burst, so each batch is pre-aggregated to one span per
    slot. Bursts are then recomputed for each affected date, which lets a late-arriving bar merge two of them.
    """

    columns = (*DAY_KEYS, "trade_time", "traded_volume")

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30) -> None:
        super().__init__(spark, folder)
        self.gap_minutes = gap_minutes
        self.spans = self.journal("spans", f"{_SPAN_SCHEMA}, slot int")
        self.bursts = self.table("bursts", _SPAN_SCHEMA)

    def take(self, batch: DataFrame, batch_id: int) -> None:
        minute = col("minute")
        bar_ts = timestamp_at_minute(col("trade_date"), minute)
        bars = filter_timed_bars(batch).withColumns(
            {
                "slot": slot_start(minute, self.gap_minutes),
                "burst_start": bar_ts,
                "burst_end": bar_ts,
                "bars": lit(1),
            }
        )
        if dates := collect_distinct_dates(bars):
            self.spans.add(_aggregate_by_slot(bars), batch_id)
            self.bursts.replace_dates(
                merge_spans(
                    _aggregate_by_slot(self.spans.read(dates)),
                    DAY_KEYS,
                    self.gap_minutes,
                )
            )

    def result(self) -> DataFrame:
        """Return all bursts, merging those that cross midnight since they are stored per day."""
        return merge_spans(self.bursts.read(), ["isin"], self.gap_minutes)


def merge_spans(spans: DataFrame, keys: Sequence[str], gap_minutes: int) -> DataFrame:
    """Merge each key's consecutive spans that are at most ``gap_minutes`` apart. A key's spans must not overlap."""
    window = Window.partitionBy(*keys).orderBy("burst_start")
    merge_cutoff = timestamp_add(
        "MINUTE", lit(gap_minutes), lag("burst_end").over(window)
    )
    return (
        spans.withColumn("starts_burst", col("burst_start") > merge_cutoff)
        .withColumn("burst_no", count_if("starts_burst").over(window))
        .groupBy(*keys, "burst_no")
        .agg(*_span_aggregates())
        .drop("burst_no")
    )


def _aggregate_by_slot(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*DAY_KEYS, "slot").agg(*_span_aggregates())


def _span_aggregates() -> list[Column]:
    return [
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("bars").alias("bars"),
        total_volume(),
    ]
