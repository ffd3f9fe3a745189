"""Skew-resistant joins for adding group-level values to rows when one group may dominate the data.

A window would process a skewed group in a single task. So would a plain join to the group's aggregate, which
adaptive query execution cannot split because the aggregate side is not reshuffled. Salts are derived
deterministically from a row's content and partition, so a retried task sends its rows to the same partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from barlake.functions.building import compute_once

ROWS_PER_SALT = 50_000

# Minimum target size of a salt bucket as a fraction of all rows, which is less than a task's share on any cluster.
# Fewer than 100,000 keys can exceed this size, which bounds the broadcast list of hot keys.
_MIN_SALT_FRACTION = 1e-5
_NUM_SALTS = 1024

MAX_BROADCAST_ROWS = 1_000_000


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    counts: DataFrame | None = None,
    rows_per_slice: int = ROWS_PER_SALT,
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Left- or inner-join a large DataFrame to a lookup table with one row per key, salting hot keys.

    ``counts`` holds the join keys and their row ``count``. Pass it if already available to avoid an extra
    scan of ``df``; it only affects salting and cannot change the result. The rows of a hot key are
    distributed by the hash of ``spread_by``, which defaults to all columns.
    """
    keys = list(keys)
    counts = df.groupBy(*keys).count() if counts is None else counts
    total_rows = counts.agg(F.sum("count")).scalar()
    bucket_size = greatest(lit(rows_per_slice), total_rows * _MIN_SALT_FRACTION)
    hot_keys = (
        counts.filter(col("count") > bucket_size)
        .select(
            xxhash64(*keys).alias("_key"),
            ceil(col("count") / bucket_size).alias("_slices"),
        )
        .groupBy("_key")
        .agg(F.max("_slices").alias("_slices"))
        .toArrow()
    )
    row_hash = xxhash64(spark_partition_id(), *(spread_by or df.columns))
    # Rows with a null join key never match, so they can go to any partition.
    null_key_salt = when(
        greatest(lit(False), *[col(key).isNull() for key in keys]), row_hash
    )

    if hot_keys.num_rows == 0:
        salted_df = df.withColumn("_salt", coalesce(null_key_salt, lit(0)))
        salted_lookup_df = lookup_df.withColumn("_salt", compute_once(lit(0)))
    else:
        hot_keys_df = broadcast(df.sparkSession.createDataFrame(hot_keys))
        is_hot_key = xxhash64(*keys) == col("_key")
        num_salts = coalesce("_slices", lit(1))
        salted_df = df.join(hot_keys_df, is_hot_key, "left").select(
            *df.columns,
            coalesce(null_key_salt, pmod(row_hash, num_salts)).alias("_salt"),
        )
        salted_lookup_df = lookup_df.join(hot_keys_df, is_hot_key, "left").select(
            *lookup_df.columns, explode(sequence(lit(0), num_salts - 1)).alias("_salt")
        )
    return salted_df.join(salted_lookup_df, [*keys, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] | None = None,
    most_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join to a materialised lookup table with a few fixed-width columns.

    The lookup table is counted first. If it is small, it is broadcast to avoid shuffling the wide rows
    of ``df``; otherwise this falls back to :func:`salted_join`.
    """
    if lookup_df.count() <= most_broadcast_rows:
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how, spread_by=spread_by)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], spread_by: str, *aggs: Column
) -> DataFrame:
    """Add group-level aggregates to each row. Rows with a null key are dropped.

    Every group is salted by the hash of ``spread_by``, which should vary within the group. This avoids
    hot key detection but can double the rows shuffled, so it suits lists of files, jobs or codes;
    for bars use :func:`salted_join`.
    """
    salted_df = df.withColumn("_salt", pmod(xxhash64(spread_by), lit(_NUM_SALTS)))
    aggregated_df = salted_df.groupBy(*keys).agg(
        *aggs, collect_set("_salt").alias("_salt")
    )
    return salted_df.join(
        aggregated_df.withColumn("_salt", explode("_salt")), [*keys, "_salt"]
    ).drop("_salt")


def join_by_date(
    df: DataFrame, lookup_df: DataFrame, on: str = "trade_date", how: str = "inner"
) -> DataFrame:
    """Broadcast-join a lookup table with one narrow row per date. The number of dates bounds its size."""
    return df.join(broadcast(lookup_df), on, how)
