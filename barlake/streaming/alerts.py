"""Alerts on large price moves relative to the previous close."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from barlake.functions.building import is_in_dates
from barlake.operators.bars import filter_priced_bars
from barlake.operators.ohlcv import TICK_TYPE, price_levels
from barlake.operators.report import with_previous_close_since
from barlake.operators.skew import salted_join
from barlake.schemas import DAY_KEYS
from barlake.sources.close_history import CloseHistory
from barlake.sources.date_table import collect_distinct_dates
from barlake.sources.storage import join_path
from barlake.streaming.job import StreamJob
from barlake.workspace import checkpoint

_DAY_SCHEMA = "isin string, trade_date date"
_LEVEL_SCHEMA = f"{_DAY_SCHEMA}, start_price double, first_tick {TICK_TYPE}, last_tick {TICK_TYPE}, bars bigint"
_CLOSE_SCHEMA = f"{_DAY_SCHEMA}, closing_price double, count bigint"
_ALERT_SCHEMA = f"{_DAY_SCHEMA}, previous_close double, alert_time string, alert_price double, breaches bigint"


class PriceAlertsStream(StreamJob):
    """Emit one alert per instrument and day with a price outside ``lower`` to ``upper`` times the previous close.

    A late-arriving bar can change a close, which shifts the next day's price band. The job therefore stores each
    day's distinct prices and re-evaluates them whenever their previous close may have changed. Alerts that no
    longer apply are retracted.
    """

    columns = (*DAY_KEYS, "trade_time", "start_price")

    def __init__(
        self, spark: SparkSession, folder: str, lower: float = 0.95, upper: float = 1.05
    ) -> None:
        super().__init__(spark, folder)
        self.lower = lower
        self.upper = upper
        self.levels = self.journal("price_levels", _LEVEL_SCHEMA)
        self.closes = CloseHistory(spark, join_path(folder, "closes"), _CLOSE_SCHEMA)
        self.alerts = self.table("alerts", _ALERT_SCHEMA)

    def take(self, batch: DataFrame, batch_id: int) -> None:
        bars = filter_priced_bars(batch)
        batch_dates = collect_distinct_dates(bars)
        if not batch_dates:
            return
        self.levels.add(price_levels(bars, DAY_KEYS), batch_id)
        self._update_closes(batch_dates)
        start_date = min(batch_dates)
        recent_closes = self.closes.read(
            [day for day in self.closes.dates() if day >= start_date]
        )
        history = recent_closes.unionByName(
            self.closes.closes_before(start_date), allowMissingColumns=True
        )
        daily_closes = checkpoint(with_previous_close_since(history, start_date))
        affected_dates = batch_dates | collect_distinct_dates(
            daily_closes.filter(is_in_dates("previous_date", batch_dates))
        )
        self.alerts.replace_dates(
            checkpoint(self._breaches(self.levels.read(affected_dates), daily_closes)),
            also_empty=affected_dates,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _update_closes(self, dates: set[date]) -> None:
        levels_by_day = self.levels.read(dates).groupBy(*DAY_KEYS)
        close = F.max("last_tick")["price"]
        self.closes.replace_dates(
            levels_by_day.agg(close.alias("closing_price"), count("*").alias("count"))
        )

    def _breaches(self, levels: DataFrame, daily_closes: DataFrame) -> DataFrame:
        price = col("start_price")
        previous_close = col("previous_close")
        first_tick = F.min("first_tick")
        return (
            salted_join(
                levels,
                daily_closes.select(*DAY_KEYS, previous_close),
                DAY_KEYS,
                "inner",
                counts=daily_closes,
            )
            .filter(
                (price > previous_close * self.upper)
                | (price < previous_close * self.lower)
            )
            .groupBy(*DAY_KEYS, previous_close)
            .agg(
                first_tick["time"].alias("alert_time"),
                first_tick["price"].alias("alert_price"),
                F.sum("bars").alias("breaches"),
            )
        )
