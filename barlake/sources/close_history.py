"""A table of daily closes that supports previous-close lookups without scanning the full history."""

import uuid
from datetime import date

from pyspark.sql import DataFrame

from barlake.operators.report import get_latest_closes
from barlake.sources import storage
from barlake.sources.date_table import Dates, DateTable, collect_distinct_dates
from barlake.sources.tables import create_local_dataframe

_CARRY_FORWARD_SCHEMA = "isin string, trade_date date, closing_price double"
_VALID_MARKER = ".valid"


class CloseHistory(DateTable):
    """A table with ``isin``, ``trade_date`` and ``closing_price`` columns and one row per instrument and day.

    Alongside its date partitions, it stores carry-forward snapshots in ``_balances``, each holding every instrument's
    last close before a given date. A new snapshot is built incrementally from the latest one and the days since.
    A snapshot is used only once it is marked valid, and is invalidated before any earlier partition changes,
    so a failure at any point cannot leave an incorrect snapshot in use.
    """

    def closes_before(self, cutoff_date: date) -> DataFrame:
        """Return ``isin``, ``trade_date`` and ``closing_price`` of each instrument's last row before ``cutoff_date``."""
        snapshot_date, snapshot_path = max(
            (snapshot for snapshot in self._balances() if snapshot[0] <= cutoff_date),
            default=(date.min, None),
        )
        snapshot_df = (
            self._read_balance(snapshot_path)
            if snapshot_path
            else create_local_dataframe(self.spark, _CARRY_FORWARD_SCHEMA)
        )
        new_dates = [day for day in self.dates() if snapshot_date <= day < cutoff_date]
        if not new_dates:
            return snapshot_df
        snapshot_path = storage.join_path(
            self.path, f"_balances/{cutoff_date}-{uuid.uuid4().hex}"
        )
        get_latest_closes(
            snapshot_df.unionByName(self.read(new_dates).select(*snapshot_df.columns))
        ).write.parquet(snapshot_path)
        storage.touch(self.spark, snapshot_path + _VALID_MARKER)
        return self._read_balance(snapshot_path)

    def replace_dates(self, df: DataFrame, also_empty: Dates = ()) -> None:
        if snapshots := self._balances():
            first_changed_date = min(
                {*collect_distinct_dates(df), *also_empty}, default=date.max
            )
            for stale_path in (
                path for day, path in snapshots if day > first_changed_date
            ):
                storage.rename(
                    self.spark, stale_path + _VALID_MARKER, f"{stale_path}.stale"
                )
        super().replace_dates(df, also_empty)

    def _balances(self) -> list[tuple[date, str]]:
        """Return each valid snapshot's date and path. The markers share a directory, so one listing finds them all."""
        parent = storage.join_path(self.path, "_balances")
        names = [
            name.removesuffix(_VALID_MARKER)
            for name in storage.list_names(self.spark, parent)
            if name.endswith(_VALID_MARKER)
        ]
        return [
            (date.fromisoformat(name[:10]), storage.join_path(parent, name))
            for name in names
        ]

    def _read_balance(self, path: str) -> DataFrame:
        return self.spark.read.schema(_CARRY_FORWARD_SCHEMA).parquet(
            storage.literal_glob(path)
        )
