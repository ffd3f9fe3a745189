"""Infer CSV schemas from all lines, and union files with different headers into one table."""

from collections.abc import Collection
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    count_if,
    forall,
    get,
    lit,
    nullif,
    posexplode,
    when,
    zip_with,
)

from barlake.functions.building import compute_once
from barlake.functions.csv_text import MISSING_VALUES, field_text, unique_names
from barlake.functions.numbers import are_decimals, parse_decimal, parse_integer
from barlake.sources.lines import with_fields, with_named_fields

# Ordered from narrowest to widest. A column is promoted to the widest type that any of its values requires.
_TYPES = ("bigint", "double", "string")
_BIGINT, _DOUBLE, _STRING = range(len(_TYPES))


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Return the name, inferred type, value count and null count of each column in each file.

    ``lines`` must be read with ``mark_headers``. Malformed lines are skipped. As in pandas, a missing value
    promotes an integer column to ``double``, and a column with no records is ``string``.
    """
    value = col("value")
    is_record = col("is_record")
    type_index = when(is_record, coalesce(_infer_type_index(value), lit(_DOUBLE)))
    return (
        _explode_fields(with_fields(lines))
        .groupBy("object_key", "column_no", "column_name")
        .agg(
            _type_name(F.max(type_index)).alias("inferred_type"),
            F.count(value).alias("value_count"),
            count_if(is_record & value.isNull()).alias("null_count"),
        )
    )


def union_files_by_name(
    lines: DataFrame,
    expected_names: Collection[str] = (),
    max_non_numeric_ratio: float = 0.1,
) -> tuple[DataFrame, DataFrame]:
    """Union files by column name, returning a typed table and the rejected lines, each with its ``reason``.

    ``lines`` must be read with ``mark_headers``. The table has ``object_key`` followed by all header columns, ordered
    by their earliest position in any header; a column is null for files that lack it. Duplicate names, ignoring case,
    become ``name.1`` and so on. A column is numeric unless its fraction of non-numeric values exceeds
    ``max_non_numeric_ratio``, and missing values do not promote integers to ``double``.

    Every data line appears in exactly one of the results. It is rejected as ``foreign_file`` if its header has none of
    the ``expected_names``, as ``bad_shape`` or ``repeated_header``, or as ``bad_value`` if it has a non-numeric value
    in a numeric column.
    """
    header, reason = col("header"), col("reason")
    is_foreign_file = (
        ~arrays_overlap(header, lit(sorted(expected_names)))
        if expected_names
        else lit(False)
    )
    first_field_matches = get("fields", 0) == get(header, 0)
    repeats_header = first_field_matches & forall(
        zip_with("fields", header, _matches_header_name), lambda x: x
    )
    error = when(is_foreign_file, "foreign_file").when(col("misshapen"), "bad_shape")
    split_df = with_fields(lines).withColumn(
        "reason", compute_once(error.when(repeats_header, "repeated_header"))
    )
    split_df = split_df.withColumns(
        {"header": unique_names(header), "misshapen": reason.isNotNull()}
    )

    type_index = col("needed")
    is_numeric = (
        count_if(type_index == _STRING) <= F.count(type_index) * max_non_numeric_ratio
    )
    column_type = _type_name(
        when(is_numeric, F.max(when(type_index < _STRING, type_index)))
    )
    columns = (
        _explode_fields(split_df.where(~is_foreign_file))
        .select(
            "column_name",
            "column_no",
            compute_once(_infer_type_index(col("value"))).alias("needed"),
        )
        .groupBy("column_name")
        .agg(F.min("column_no").alias("column_no"), column_type.alias("type"))
        .orderBy("column_no", "column_name")
        .collect()
    )
    columns_by_alias = {f"_{index}": column for index, column in enumerate(columns)}
    names = {alias: column.column_name for alias, column in columns_by_alias.items()}
    has_valid_numbers = are_decimals(
        *[
            alias
            for alias, column in columns_by_alias.items()
            if column.type != "string"
        ]
    )
    records = with_named_fields(split_df.where(col("line_text").isNotNull()), names)
    records = records.withColumn(
        "reason", compute_once(coalesce(reason, when(~has_valid_numbers, "bad_value")))
    )

    typed_cols = [
        _cast_field(col(alias), column.type)
        for alias, column in columns_by_alias.items()
    ]
    valid_df = records.where(reason.isNull()).select("object_key", *typed_cols)
    rejected_df = records.where(reason.isNotNull()).select(
        "object_key", "line_no", "reason", "line_text"
    )
    return (
        valid_df.toDF(*_deduplicate_ignoring_case(["object_key", *names.values()])),
        rejected_df,
    )


def _deduplicate_ignoring_case(names: list[str]) -> list[str]:
    """Add numeric suffixes to duplicate names, since Spark cannot write columns whose names differ only in case."""
    reserved = {name.lower() for name in names}
    assigned = {}
    for name in names:
        if name.lower() in assigned:
            candidates = (f"{name}.{suffix}" for suffix in count(1))
            name = next(
                c
                for c in candidates
                if c.lower() not in reserved and c.lower() not in assigned
            )
        assigned[name.lower()] = name
    return list(assigned.values())


def _explode_fields(split_df: DataFrame) -> DataFrame:
    """Explode to one row per line and header field. Only well-formed lines count as records and have values."""
    return (
        split_df.withColumn("is_record", ~col("misshapen"))
        .select("*", posexplode("header").alias("place", "column_name"))
        .withColumn("value", when(col("is_record"), get("fields", "place")))
        .withColumns({"value": nullif("value", lit("")), "column_no": col("place") + 1})
    )


def _matches_header_name(field: Column, name: Column) -> Column:
    return field_text(field).eqNullSafe(
        when(name.isin(*MISSING_VALUES), "").otherwise(name)
    )


def _cast_field(field: Column, dtype: str) -> Column:
    return field_text(field) if dtype == "string" else field.cast(dtype)


def _infer_type_index(value: Column) -> Column:
    return (
        when(parse_integer(value).isNotNull(), _BIGINT)
        .when(parse_decimal(value).isNotNull(), _DOUBLE)
        .when(value.isNotNull(), _STRING)
    )


def _type_name(type_index: Column) -> Column:
    return get(lit(list(_TYPES)), coalesce(type_index, lit(_STRING)))
