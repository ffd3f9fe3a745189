"""Base class and journal table shared by the streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from barlake.sources.date_table import DateTable
from barlake.sources.storage import join_path


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``job_dir``, so a new process can resume it.

    On restart, Spark replays the uncommitted micro-batch with the same batch ID, so :meth:`take` must
    be idempotent.
    """

    columns: tuple[str, ...]

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self.spark = spark
        self.folder = job_dir

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream before micro-batch processing. By default, select the job's :attr:`columns`."""
        return stream_df.select(*self.columns)

    @abstractmethod
    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and update the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for the micro-batches processed so far."""

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query with an optional trigger, such as ``processingTime="5 minutes"``."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.take)
        )
        writer = writer.option("checkpointLocation", join_path(self.folder, "position"))
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data available since the last checkpoint, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def table(
        self, name: str, schema: str, date_column: str = "trade_date"
    ) -> DateTable:
        """Return the named :class:`DateTable` in the job directory."""
        return DateTable(self.spark, join_path(self.folder, name), schema, date_column)

    def journal(
        self, name: str, schema: str, date_column: str = "trade_date"
    ) -> "Journal":
        """Return the named :class:`Journal` in the job directory."""
        path = join_path(self.folder, name)
        return Journal(
            self.spark, path, f"{schema}, batch_id bigint", date_column, ("batch_id",)
        )


class Journal(DateTable):
    """A table partitioned by date and batch ID, so a retried micro-batch overwrites only its own rows."""

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's rows under its batch ID."""
        self.replace_dates(df.withColumn("batch_id", lit(batch_id)))
