"""Deduplication and change detection for versioned rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "unchanged"


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], version_col: str, **extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest ``version_col`` for each key, plus any ``extra_aggs`` over all the key's rows.

    Ties are broken by the highest values of the remaining columns in schema order, with nulls lowest.
    The row is selected by an aggregate, so the result does not depend on input order or batching.
    """
    value_cols = [name for name in df.columns if name not in (*keys, version_col)]
    aggs = {"_winner": F.max(struct(version_col, *value_cols)), **extra_aggs}
    latest = df.groupBy(*keys).agg(*[agg.alias(name) for name, agg in aggs.items()])
    return latest.select(*keys, "_winner.*", *extra_aggs).select(
        *df.columns, *extra_aggs
    )


def compare_versions(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``after`` and those deleted from ``before``, with the change type in ``action``.

    Both inputs must have unique, non-null keys. Value comparison is null-safe.
    """
    values = struct(*[name for name in after.columns if name not in keys])
    old, new = col("_old"), col("_new")
    action = (
        when(old.isNull(), INSERTED)
        .when(new.isNull(), DELETED)
        .when(old == new, UNCHANGED)
        .otherwise(UPDATED)
    )
    return (
        after.select(*keys, values.alias("_new"))
        .join(before.select(*keys, values.alias("_old")), list(keys), "full")
        .select(*keys, coalesce(new, old).alias("_values"), action.alias("action"))
        .select(*keys, "_values.*", "action")
    )
