"""Streaming deduplication of repeated and redelivered bars in the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from barlake.operators.bars import nullify_nan_prices
from barlake.schemas import BAR_COLUMNS, BAR_SCHEMA
from barlake.sources.date_table import collect_distinct_dates
from barlake.streaming.job import StreamJob


class DistinctBarsStream(StreamJob):
    """Append the first occurrence of each bar. A correction differs in some value, so it counts as a distinct bar.

    The output table is the job's only state. Duplicates share a trade date, so each micro-batch is compared
    only with the stored bars for its own dates, regardless of their age.
    """

    columns = ("security_id", *BAR_COLUMNS)

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        super().__init__(spark, job_dir)
        self.bars = self.journal("bars", f"security_id bigint, {BAR_SCHEMA}")

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self.bars.read(collect_distinct_dates(batch_df)).filter(
            col("batch_id") < batch_id
        )
        combined_df = (
            nullify_nan_prices(batch_df)
            .withColumn("batch_id", lit(batch_id))
            .unionByName(existing_df)
        )
        first_seen_df = combined_df.groupBy(*self.columns).agg(
            F.min("batch_id").alias("batch_id")
        )
        self.bars.add(first_seen_df.filter(col("batch_id") == batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.bars.read().drop("batch_id")
