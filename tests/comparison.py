"""Helpers for comparing Spark results with DuckDB and Python reference results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from barlake.plans.definitions import expand_shared_ctes


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return pa.table(connection.sql(expand_shared_ctes(statement)).arrow())


def python_decode(data: bytes, encoding: str) -> str | None:
    """Decode with Python's strict codecs, returning ``None`` on failure. UTF-16 must start with a byte-order mark."""
    if encoding == "utf-16" and data[:2] not in (b"\xff\xfe", b"\xfe\xff"):
        return None
    try:
        return data.decode(encoding)
    except UnicodeDecodeError:
        return None


def sorted_table_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, ordered by :func:`sort_rows`."""
    columns = (table.toArrow() if isinstance(table, DataFrame) else table).columns
    return sort_rows(zip(*[column.to_pylist() for column in columns], strict=True))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, in an order that tolerates small floating-point differences."""
    return sorted(rows, key=_sort_key)


def assert_same_table(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing doubles with a tolerance."""
    result = actual.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert (result.schema.names, result.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    ), result.schema
    assert (
        result.num_rows == expected.num_rows
    ), f"{result.num_rows} rows instead of {expected.num_rows}"
    for row, expected_row in zip(
        sorted_table_rows(result), sorted_table_rows(expected), strict=True
    ):
        assert row == expected_row or all(
            map(_is_close, row, expected_row)
        ), f"{row} instead of {expected_row}"


def _is_close(value, wanted) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-10, abs_tol=1e-11) or (
            math.isnan(value) and math.isnan(wanted)
        )
    return value == wanted


def _sort_key(row: tuple) -> tuple:
    def make_key(value, digits):
        if value is None or value != value:
            return (1 if value is None else 2,)
        return (0, float(f"{value:.{digits}g}") if isinstance(value, float) else value)

    return [make_key(value, 8) for value in row], [
        make_key(value, 17) for value in row if isinstance(value, float)
    ]
