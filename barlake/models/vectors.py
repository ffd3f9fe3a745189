"""Dense return vectors per instrument, aligned to the market calendar."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    collect_list,
    concat,
    count_if,
    flatten,
    lag,
    lit,
    sort_array,
    struct,
)

from barlake.operators.instruments import market_days
from barlake.operators.report import instrument_days
from barlake.operators.skew import join_by_date


def build_return_vectors(returns: DataFrame) -> DataFrame:
    """Build a ``vector`` per instrument with one element per market date, filling missing returns with 0.

    ``return_days`` counts the instrument's returns and ``moves`` counts the non-zero ones.
    """
    daily_return = col("daily_return")
    day_no = col("day_no")
    gap_days = day_no - lag(day_no, default=-1).over(instrument_days()) - 1
    segments = sort_array(collect_list(struct(day_no, "piece")))["piece"]
    return (
        join_by_date(returns, market_days(returns))
        .withColumn("piece", concat(_zeros(gap_days), array(daily_return)))
        .groupBy("isin")
        .agg(
            F.count("*").alias("return_days"),
            count_if(daily_return != 0).alias("moves"),
            concat(
                flatten(segments), _zeros(F.max("market_days") - F.max(day_no) - 1)
            ).alias("vector"),
        )
    )


def array_sum(values: Column) -> Column:
    """Sum an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _zeros(count: Column) -> Column:
    return array_repeat(lit(0.0), count.cast("int"))
