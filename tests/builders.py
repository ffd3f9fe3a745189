"""Builders for small test inputs."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from barlake.schemas import BAR_SCHEMA
from barlake.sources.tables import create_local_dataframe
from tests.awkward_tables import HEADER


def march(day: int) -> date:
    return date(2022, 3, day)


def make_flat_bars(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build bars from ``(isin, date, time, price, volume)`` tuples, using the price for all four OHLC values."""
    return create_local_dataframe(
        spark, BAR_SCHEMA, [(*row[:3], *[row[3]] * 4, row[4]) for row in rows]
    )


def make_daily_series(
    spark: SparkSession, column: str, series: Mapping[str, Sequence[float | None]]
) -> DataFrame:
    """Build one row per instrument for consecutive days from 1 March 2022. A ``None`` value skips that day."""
    rows = [
        (isin, march(1) + timedelta(days=offset), float(value))
        for isin, values in series.items()
        for offset, value in enumerate(values)
        if value is not None
    ]
    return create_local_dataframe(
        spark, f"isin string, trade_date date, {column} double", rows
    )


def make_bar_csv(
    day: date, prices: Mapping[str, float | str], time: str = "09:00"
) -> str:
    """Build the CSV text of a source file with one bar of volume 1 per instrument."""
    lines = [
        f"{isin},{day},{time},{price},{price},{price},{price},1"
        for isin, price in prices.items()
    ]
    return "\n".join([HEADER, *lines]) + "\n"


def write_files(root: Path, contents_by_key: Mapping[str, str]) -> str:
    """Write UTF-8 files under ``root`` and return its path."""
    root.mkdir(parents=True, exist_ok=True)
    for key, text in contents_by_key.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(text.encode())
    return str(root)


def list_files_recursively(root: Path | str) -> set[Path]:
    """Return all files under ``root``. Spark gives new files unique names, so equal sets mean none was rewritten."""
    return {path for path in Path(root).rglob("*") if path.is_file()}
