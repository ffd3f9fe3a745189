"""Streaming quote board with each instrument's latest price and daily low, high and volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from barlake.functions.dates import timestamp_at_minute
from barlake.operators.bars import filter_priced_bars, filter_timed_bars
from barlake.operators.versions import get_latest_versions
from barlake.schemas import DAY_KEYS
from barlake.sources.formats import read_by_extension, write_by_extension
from barlake.sources.storage import has_data, join_path
from barlake.sources.tables import create_local_dataframe
from barlake.streaming.job import StreamJob

_BOARD_SCHEMA = (
    "isin string, trade_date date, latest struct<minute:int,received_at:timestamp_ntz,start_price:double>, "
    "day_low double, day_high double, day_volume bigint, batch_id bigint"
)


class QuoteBoardStream(StreamJob):
    """Maintain one quote per instrument. No other state is needed, as bars from earlier dates cannot change it.

    The board is double-buffered: each micro-batch reads the previous batch's snapshot and overwrites the
    other one, so a retried batch starts from the same state and does not double-count volume.
    """

    columns = (*DAY_KEYS, "trade_time", "start_price", "traded_volume", "received_at")

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        price = col("start_price")
        quotes_df = filter_timed_bars(filter_priced_bars(batch_df)).select(
            *DAY_KEYS,
            struct("minute", "received_at", price).alias("latest"),
            price.alias("day_low"),
            price.alias("day_high"),
            coalesce("traded_volume", lit(0)).alias("day_volume"),
        )
        daily_df = (
            quotes_df.unionByName(self._board(batch_id - 1).drop("batch_id"))
            .groupBy(*DAY_KEYS)
            .agg(
                F.max("latest").alias("latest"),
                F.min("day_low").alias("day_low"),
                F.max("day_high").alias("day_high"),
                F.sum("day_volume").alias("day_volume"),
            )
        )
        board_df = get_latest_versions(daily_df, ["isin"], "trade_date")
        write_by_extension(
            board_df.withColumn("batch_id", lit(batch_id).cast("bigint")),
            self._path(batch_id),
        )

    def result(self) -> DataFrame:
        return get_latest_versions(
            self._board(0).unionByName(self._board(1)), ["isin"], "batch_id"
        ).select(
            "isin",
            timestamp_at_minute(col("trade_date"), col("latest.minute")).alias(
                "quoted_at"
            ),
            col("latest.start_price").alias("last_price"),
            "day_low",
            "day_high",
            "day_volume",
        )

    def _path(self, batch_id: int) -> str:
        return join_path(self.folder, f"board_{batch_id % 2}.parquet")

    def _board(self, batch_id: int) -> DataFrame:
        path = self._path(batch_id)
        if not has_data(self.spark, path):
            return create_local_dataframe(self.spark, _BOARD_SCHEMA)
        return read_by_extension(self.spark, path, _BOARD_SCHEMA)
