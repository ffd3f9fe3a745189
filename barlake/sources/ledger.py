"""A CSV ledger that tracks which dates a job has processed, and when."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from barlake.errors import require_columns
from barlake.sources import storage
from barlake.sources.formats import read_csv, write_csv
from barlake.sources.tables import create_local_dataframe

LEDGER_COLUMNS = ("source_date", "datetime_of_processing")
LEDGER_SCHEMA = "source_date string, datetime_of_processing string"


@dataclass(frozen=True)
class Ledger:
    """An append-only folder of CSV files, so a failure cannot lose earlier entries.

    A single-file ledger written by another tool is treated as read-only; new entries are appended to
    the sibling folder ``<path>.d``.
    """

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether the ledger exists, even if it has no entries. Storage errors propagate."""
        return bool(self._places())

    def lines(self) -> DataFrame:
        """Return all entries as unparsed strings, or an empty DataFrame if the ledger does not exist."""
        dfs = [read_csv(self.spark, [path]) for path in self._places()]
        for df in dfs:
            require_columns(df.columns, ["source_date"], f"the ledger {self.path}")
        empty_df = create_local_dataframe(self.spark, LEDGER_SCHEMA)
        combined_df = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            dfs,
            empty_df,
        )
        return combined_df.select(*LEDGER_COLUMNS)

    def append(self, entries: DataFrame) -> None:
        """Append entries, creating the ledger if it does not exist."""
        target_path = (
            self._overflow() if storage.is_file(self.spark, self.path) else self.path
        )
        write_csv(entries.select(*LEDGER_COLUMNS), target_path, mode="append")

    def record(self, dates: Iterable[date], processed_at: datetime) -> None:
        """Append one entry per date with the run's timestamp, in a single file so the write is atomic."""
        timestamp = processed_at.isoformat(sep=" ", timespec="seconds")
        entries = [(day.isoformat(), timestamp) for day in sorted(dates)]
        if entries:
            self.append(
                create_local_dataframe(self.spark, LEDGER_SCHEMA, entries).coalesce(1)
            )

    def _places(self) -> list[str]:
        return [
            path
            for path in (self.path, self._overflow())
            if storage.has_data(self.spark, path)
        ]

    def _overflow(self) -> str:
        return f"{self.path}.d"
