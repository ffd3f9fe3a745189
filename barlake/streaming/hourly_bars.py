"""Streaming aggregation of the live feed into hourly bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from barlake.functions.dates import timestamp_at_minute, slot_start
from barlake.operators.bars import filter_timed_bars
from barlake.operators.ohlcv import (
    PARTIAL_SUMMARY_SCHEMA,
    merge_summaries,
    summarise_series,
    with_open_and_close,
)
from barlake.schemas import BAR_COLUMNS, BAR_SCHEMA, DAY_KEYS, SUMMARY_SCHEMA
from barlake.session import run_concurrently
from barlake.sources.date_table import collect_distinct_dates
from barlake.streaming.job import StreamJob

_HOUR_KEYS = (*DAY_KEYS, "hour_start")
_HOUR_SCHEMA = "isin string, trade_date date, hour_start timestamp_ntz"


class HourlyBarsStream(StreamJob):
    """Aggregate bars into hourly windows that close ``grace_minutes`` after the hour ends.

    Late bars are counted and stored separately, but excluded from the OHLCV values. Lateness is based on each
    bar's ``received_at`` timestamp, so it does not depend on processing time.
    """

    columns = (*BAR_COLUMNS, "received_at")

    def __init__(
        self, spark: SparkSession, job_dir: str, grace_minutes: int = 30
    ) -> None:
        super().__init__(spark, job_dir)
        self.grace_minutes = grace_minutes
        self.late = self.journal(
            "late_bars", f"{BAR_SCHEMA}, received_at timestamp_ntz"
        )
        self.summaries = self.journal(
            "summaries", f"{_HOUR_SCHEMA}, is_late boolean, {PARTIAL_SUMMARY_SCHEMA}"
        )
        self.hours = self.table(
            "hourly_bars",
            f"{_HOUR_SCHEMA}, {SUMMARY_SCHEMA}, bars bigint, late_bars bigint",
        )

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        day = col("trade_date")
        hour = slot_start(col("minute"), 60)
        is_late = col("received_at") > timestamp_at_minute(
            day, hour + 60 + self.grace_minutes
        )
        df = filter_timed_bars(batch_df).withColumns(
            {"hour_start": timestamp_at_minute(day, hour), "is_late": is_late}
        )
        dates, *_ = run_concurrently(
            self.spark,
            lambda: collect_distinct_dates(df),
            lambda: self.summaries.add(
                summarise_series(df, _HOUR_KEYS, "is_late"), batch_id
            ),
            lambda: self.late.add(df.filter("is_late"), batch_id),
        )
        if dates:
            self.hours.replace_dates(
                _merge_hourly_summaries(self.summaries.read(dates))
            )

    def result(self) -> DataFrame:
        return self.hours.read().drop("trade_date")


def _merge_hourly_summaries(df: DataFrame) -> DataFrame:
    on_time = ~col("is_late")
    price_columns = ("first_tick", "last_tick", "minimum_price", "maximum_price")
    prices = {name: when(on_time, col(name)) for name in price_columns}
    totals = {
        name: when(on_time, col(name)).otherwise(0)
        for name in ("traded_volume", "bars")
    }
    masked_df = df.withColumns(
        {**prices, **totals, "late_bars": when(on_time, 0).otherwise(col("bars"))}
    )
    return with_open_and_close(
        merge_summaries(masked_df, _HOUR_KEYS, F.sum("late_bars").alias("late_bars"))
    )
