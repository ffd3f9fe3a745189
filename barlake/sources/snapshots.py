"""Read published reports, written as folders by this library or as single Parquet files by the legacy job."""

import re
from collections import defaultdict
from collections.abc import Collection, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    lit,
    regexp_replace,
    replace,
    substr,
    url_decode,
    when,
)

from barlake.errors import require_columns
from barlake.functions.building import array_literal
from barlake.functions.numbers import nan_to_null
from barlake.schemas import REPORT_SCHEMA
from barlake.sources import storage
from barlake.sources.formats import infer_format, quote_identifier, read_paths
from barlake.sources.tables import create_local_dataframe

# Column names exactly as spelled in legacy reports.
LEGACY_COLUMNS = (
    "ISIN",
    "Date",
    "opening_price_eur",
    "closing_price_eur",
    "minimun_price_eur",
    "maxmun_price_eur",
    "daily_traded_volumne",
    "change_prev_closing_%",
)
_LEGACY_KEY_PATTERN = re.compile(
    r"daily_report_(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\.parquet", re.ASCII
)


def is_legacy_key(key: str) -> bool:
    """Return whether a key matches ``daily_report_<yyyyMMdd_HHmmss>.parquet`` with a valid timestamp."""
    match = _LEGACY_KEY_PATTERN.fullmatch(key)
    try:
        return bool(match and datetime(*map(int, match.groups())))
    except ValueError:
        return False


def list_legacy_keys(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted keys of the legacy reports in a folder, one per run."""
    keys = filter(is_legacy_key, storage.list_names(spark, folder))
    return sorted(
        key for key in keys if storage.is_file(spark, storage.join_path(folder, key))
    )


def read_reports(
    spark: SparkSession, folder: str, keys: Collection[str], column_names: Sequence[str]
) -> DataFrame:
    """Read reports into the standard report schema, adding a ``snapshot_key`` column.

    A Parquet report must have all of ``column_names`` or all of :data:`LEGACY_COLUMNS`; otherwise this raises instead
    of returning nulls. Dates may be stored as strings and volumes as doubles. Reports with the same schema are read in
    a single scan.
    """
    empty_df = create_local_dataframe(spark, REPORT_SCHEMA)
    paths_by_schema = defaultdict(list)
    for path in (storage.join_path(folder, key) for key in keys):
        parquet_df = (
            spark.read.parquet(storage.literal_glob(path))
            if infer_format(path) == "parquet"
            else None
        )
        schema = (
            empty_df.toDF(*column_names) if parquet_df is None else parquet_df
        ).schema
        source_names = (
            LEGACY_COLUMNS
            if set(LEGACY_COLUMNS) <= set(schema.names)
            else tuple(column_names)
        )
        require_columns(schema.names, source_names, path)
        paths_by_schema[schema, source_names].append(path)

    def cast_column(name: str, target_type: str, source_type: str) -> Column:
        value = col(quote_identifier(name))
        return (
            nan_to_null(value)
            if (source_type, target_type) == ("double", "bigint")
            else value
        ).cast(target_type)

    dfs = [empty_df.select(lit("").alias("snapshot_key"), "*")]
    for (schema, source_names), paths in paths_by_schema.items():
        column_pairs = zip(source_names, empty_df.dtypes, strict=True)
        columns = [
            cast_column(name, dtype, schema[name].dataType.simpleString())
            for name, (_, dtype) in column_pairs
        ]
        dfs.append(
            read_paths(spark, paths, schema).select(
                _input_snapshot_key(spark, folder, keys), *columns
            )
        )
    return reduce(DataFrame.union, dfs)


def _input_snapshot_key(
    spark: SparkSession, folder: str, keys: Collection[str]
) -> Column:
    """Return the key in ``keys`` that matches a row's input file or its parent folder. Requires a file scan."""
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    relative_path = substr(
        path, lit(len(storage.join_path(storage.qualify_path(spark, folder), "")) + 1)
    )
    is_single_file = array_contains(array_literal(list(keys), "string"), relative_path)
    return when(is_single_file, relative_path).otherwise(
        regexp_replace(relative_path, "/[^/]*$", "")
    )
