"""Helpers for passing input columns through operators without name collisions and binding values in expressions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    regexp_replace,
    split,
    transform,
)


def pack_row(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct so that ``extra_columns`` can be added without name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in extra_columns.items()]
    )


def unpack_row(df: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns packed by :func:`pack_row` and add ``results``, replacing columns of the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    columns.update(
        {name.lower(): result.alias(name) for name, result in results.items()}
    )
    return df.select(*columns.values())


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    packed = pack_row(df, result=struct)
    return unpack_row(
        packed,
        **{name: col("result")[name] for name in packed.schema["result"].dataType.names}
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would recompute it per element."""
    return transform(array(value), body)[0]


def split_words(text: Column) -> Column:
    """Split on ASCII whitespace and drop empty tokens. Splitting on one literal character is much faster than regex."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def document_key() -> dict[str, Column]:
    """Return a non-null composite key that identifies documents even if ``doc_id`` is null or duplicated.

    Rows with the same id and text count as one document. Null ids sort last.
    """
    return {
        "owner": coalesce(col("doc_id").cast("long"), lit(2**63 - 1)),
        "version": F.hash("text"),
    }
