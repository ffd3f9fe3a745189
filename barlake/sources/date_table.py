"""A date-partitioned Parquet table that lets a run read and overwrite only the partitions it needs."""

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barlake.operators.versions import get_latest_versions
from barlake.session import overridden
from barlake.sources import storage
from barlake.sources.tables import create_local_dataframe

Dates = Collection[date | None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Custom marker files. Hadoop's _SUCCESS marker is unreliable because a cluster can disable it.
_COMPLETE = "_COMPLETE"
_READY = "_READY"
_DONE = "_DONE"
_UPSERTS = "_upserts"


def collect_distinct_dates(
    df: DataFrame, column: str = "trade_date"
) -> set[date | None]:
    """Collect a date column's distinct values. The result size is bounded by the date range, not the row count."""
    return {row[0] for row in df.select(column).distinct().collect()}


@dataclass(frozen=True)
class DateTable:
    """A date-partitioned table with overwrite and upsert operations. Concurrent writers are not supported.

    Every write is a Spark job that commits its files only after all tasks succeed, so a lost
    executor never leaves a partially written partition. Writes are idempotent.
    """

    spark: SparkSession
    path: str
    schema: str
    date_column: str = "trade_date"
    inner_partitions: tuple[str, ...] = ()

    def is_complete(self) -> bool:
        """Return whether :meth:`replace_all` has ever completed."""
        return storage.is_file(self.spark, storage.join_path(self.path, _COMPLETE))

    def dates(self, candidate_dates: Dates | None = None) -> set[date | None]:
        """Return the dates of the existing partitions, optionally restricted to ``candidate_dates``."""
        partition_values = [
            path.rpartition("=")[2]
            for path in storage.matching_paths(
                self.spark, self._folders(candidate_dates)
            )
        ]
        return {
            None if value == _NULL_PARTITION else date.fromisoformat(value)
            for value in partition_values
        }

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for ``dates`` without listing files in the others."""
        if not storage.matches_any(self.spark, self._folders(dates)):
            return create_local_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        with storage.skip_stream_metadata_check(self.spark):
            return reader.parquet(self._folders(dates)).selectExpr(*self._columns())

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``. Fail if the directory contains anything but its date partitions."""
        for name in storage.list_names(self.spark, self.path):
            if not name.startswith(f"{self.date_column}="):
                raise FileExistsError(
                    f"{self.path} holds {name}, which replacing the table would destroy"
                )
        self._write(df, "static")
        storage.touch(self.spark, storage.join_path(self.path, _COMPLETE))

    def replace_dates(self, df: DataFrame, also_empty: Dates = ()) -> None:
        """Overwrite the date partitions present in ``df`` and leave the others unchanged.

        Partitions in ``also_empty`` are truncated if ``df`` has no rows for them. Finding those takes another
        pass over ``df``, so it should already be materialized in that case.
        """
        self.recover()
        existing_dates = self.dates(also_empty) if also_empty else set()
        dates_to_truncate = (
            existing_dates - collect_distinct_dates(df, self.date_column)
            if existing_dates
            else set()
        )
        self._write(df, "dynamic")
        for day in dates_to_truncate:
            self._clear(day)

    def upsert(self, df: DataFrame, keys: Sequence[str], version: str) -> None:
        """Upsert ``df``, keeping the highest ``version`` per key. ``keys`` must include the date column.

        Merged rows are written to a staging directory before existing partitions are overwritten, so
        :meth:`recover` can complete an interrupted upsert.
        """
        self.recover()
        affected_dates = (
            self.dates(collect_distinct_dates(df, self.date_column))
            if self.dates()
            else set()
        )
        existing_df = self.read(affected_dates)
        merged_df = get_latest_versions(
            existing_df.unionByName(df.select(*existing_df.columns)), keys, version
        )
        if affected_dates:
            staging_path = storage.join_path(
                self.path, f"{_UPSERTS}/{uuid.uuid4().hex}"
            )
            merged_df.write.parquet(staging_path)
            storage.touch(self.spark, storage.join_path(staging_path, _READY))
            self.recover()
            storage.remove(self.spark, staging_path)
        else:
            self._write(merged_df, "dynamic")

    def recover(self) -> None:
        """Commit the staged rows of any unfinished upsert. Called before every upsert and partition overwrite."""
        for ready_marker in storage.matching_paths(
            self.spark, f"{storage.literal_glob(self.path)}/{_UPSERTS}/*/{_READY}"
        ):
            staging_path = ready_marker.removesuffix(_READY)
            self._write(
                self.spark.read.schema(self.schema).parquet(
                    storage.literal_glob(staging_path)
                ),
                "dynamic",
            )
            storage.rename(self.spark, ready_marker, staging_path + _DONE)

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        # Rebalancing writes one file for a small date partition and splits a large one across tasks. Opening files is
        # slow, so lower minPartitionSize to keep AQE from coalescing small inputs into one task that writes all dates.
        writer = (
            df.selectExpr(*self._columns()).hint("rebalance", self.date_column).write
        )
        writer = writer.partitionBy(self.date_column, *self.inner_partitions)
        with overridden(
            df.sparkSession,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize",
            "4k",
        ):
            writer.option("partitionOverwriteMode", overwrite_mode).parquet(
                self.path, mode="overwrite"
            )

    def _clear(self, day: date | None) -> None:
        empty_df = create_local_dataframe(self.spark, self.schema).drop(
            self.date_column
        )
        empty_df.write.parquet(
            storage.join_path(self.path, self._folder(day)), mode="overwrite"
        )

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _folder(self, day: date | None) -> str:
        return f"{self.date_column}={day or _NULL_PARTITION}"

    def _folders(self, dates: Dates | None) -> str:
        partition_glob = (
            f"{self.date_column}=*"
            if dates is None
            else storage.build_literal_glob(map(self._folder, dates))
        )
        return storage.join_path(storage.literal_glob(self.path), partition_glob)
