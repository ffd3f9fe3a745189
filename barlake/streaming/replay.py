"""Replay historical rows through a streaming job in arrival order."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from barlake.functions.dates import timestamp_literal
from barlake.sources.storage import join_path, literal_glob
from barlake.streaming.job import StreamJob


def split_into_batches(
    df: DataFrame, arrival_column: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` consecutive batches of roughly equal size by a non-null arrival time."""
    percentiles = [i / num_batches for i in range(1, num_batches)]
    cutoffs = (
        df.agg(percentile_approx(arrival_column, percentiles, 100)).first()[0]
        if percentiles
        else None
    )
    if cutoffs is None:
        return [df]
    predicates = [
        lit(False),
        *[col(arrival_column) <= timestamp_literal(ts) for ts in cutoffs],
        lit(True),
    ]
    return [
        df.filter(arrived_by_end & ~arrived_by_start)
        for arrived_by_start, arrived_by_end in pairwise(predicates)
    ]


def replay(
    job: StreamJob, df: DataFrame, arrival_column: str, num_batches: int = 2
) -> DataFrame:
    """Replay ``df`` through the job in ``num_batches`` input batches and return the job's result.

    The query stops after each input batch and resumes from its checkpoint for the next. Each micro-batch is
    limited to 1 GiB per core.
    """
    max_batch_bytes = job.spark.sparkContext.defaultParallelism << 30
    input_dir = join_path(job.folder, "inbox")
    for batch_df in split_into_batches(df, arrival_column, num_batches):
        input_df = batch_df.select(*job.columns)
        input_df.write.parquet(input_dir, mode="append")
        reader = job.spark.readStream.schema(input_df.schema).option(
            "maxBytesPerTrigger", max_batch_bytes
        )
        job.catch_up(reader.parquet(literal_glob(input_dir)))
    return job.result()
