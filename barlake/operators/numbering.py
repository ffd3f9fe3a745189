"""Global row numbers and exact medians that avoid windowing a whole table or a large group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    median,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from barlake.operators.skew import salted_join
from barlake.workspace import checkpoint, stage_table

# monotonically_increasing_id stores the row index within a partition in this many low bits.
_ROW_INDEX_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str = "row_no"
) -> DataFrame:
    """Prepend a consecutive, 1-based row number column, ascending by ``order_by`` with nulls last.

    Range partitions are sorted and numbered in parallel, then offset by the row count of the preceding
    partitions. Range boundaries are sampled, so the rows are materialised before they are counted.
    """
    return _assign_global_row_numbers(
        stage_table(_with_partition_positions(df, order_by), "numbered"), output_col
    )


def number_and_sort(
    df: DataFrame, order_by: Sequence[str], output_col: str = "row_no"
) -> DataFrame:
    """Number rows like :func:`number_rows`, preserving the sort order across and within partitions.

    Writing the result directly produces files that are in row order when read by file name, without a second sort.
    """
    return _assign_global_row_numbers(
        checkpoint(_with_partition_positions(df, order_by)), output_col
    )


def with_group_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    extra_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add each group's exact ``median``, and any ``extra_aggs``, to its rows.

    Groups may be of any size. Keys and values must not be null.
    """
    numbered = number_rows(df, [*keys, value_col])
    bounds_sum = F.min("row_no") + F.max("row_no")
    median_positions = array(shiftright(bounds_sum, 1), shiftright(bounds_sum + 1, 1))
    aggs = [
        agg.alias(name)
        for name, agg in {"_middle": median_positions, **(extra_aggs or {})}.items()
    ]
    groups = stage_table(numbered.groupBy(*keys).agg(*aggs), "groups")
    median_rows = numbered.join(
        groups.select(explode("_middle").alias("row_no")), "row_no", "left_semi"
    )
    medians = median_rows.groupBy(*keys).agg(median(value_col).alias("median"))
    return salted_join(
        numbered.drop("row_no"),
        stage_table(medians.join(groups.drop("_middle"), list(keys)), "medians"),
        keys,
    )


def _with_partition_positions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows, adding the partition ID (``_range``) and the index within it (``_place``)."""
    sort_exprs = [col(column).asc_nulls_last() for column in order_by]
    # Break ties by source partition ID so that a skewed sort key can span several range partitions.
    partitioned = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *sort_exprs, "_origin"
    )
    return partitioned.sortWithinPartitions(*sort_exprs).select(
        *df.columns,
        spark_partition_id().alias("_range"),
        monotonically_increasing_id()
        .bitwiseAND(2**_ROW_INDEX_BITS - 1)
        .alias("_place"),
    )


def _assign_global_row_numbers(indexed: DataFrame, output_col: str) -> DataFrame:
    # One row per shuffle partition, regardless of table size.
    sizes = indexed.groupBy("_range").count()
    offsets = sizes.select(
        "_range",
        (F.sum("count").over(Window.orderBy("_range")) - col("count")).alias("_before"),
    )
    row_number = (col("_before") + col("_place") + 1).alias(output_col)
    return (
        indexed.join(broadcast(offsets), "_range")
        .select(row_number, "*")
        .drop("_range", "_place", "_before")
    )
