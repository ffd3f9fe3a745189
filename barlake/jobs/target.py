"""The outputs and state that a report job persists in its target folder."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from barlake.functions.building import is_in_dates
from barlake.functions.dates import date_literal
from barlake.jobs.settings import ReportSettings
from barlake.operators.ledgers import get_pending_days, get_initial_load_days
from barlake.operators.report import (
    get_first_daily_bars,
    report_rows,
    with_previous_close_since,
)
from barlake.operators.versions import DELETED, INSERTED, UNCHANGED, compare_versions
from barlake.schemas import DAILY_SCHEMA, DAY_KEYS, REPORT_COLUMNS, REPORT_SCHEMA
from barlake.sources.bar_files import get_quarantine_table
from barlake.sources.close_history import CloseHistory
from barlake.sources.date_table import DateTable, collect_distinct_dates
from barlake.sources.formats import write_by_extension
from barlake.sources.ledger import Ledger
from barlake.sources.snapshots import read_reports
from barlake.sources.storage import has_data, join_path, list_names
from barlake.workspace import checkpoint


class ReportTarget:
    """Manages a job's snapshots, ledger and tables.

    Attributes:
        ledger: The log of processed dates.
        quarantine: Rejected source lines.
        daily: Unrounded daily bars. Later runs look up previous closes here, because a previous close can be
            arbitrarily old and published closes are rounded.
        report: The cumulative report table covering all dates, if enabled.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: ReportSettings
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.settings = settings
        self.ledger = Ledger(spark, join_path(folder, settings.ledger_key))
        self.quarantine = get_quarantine_table(spark, join_path(folder, "quarantine"))
        self.daily = CloseHistory(spark, join_path(folder, "daily_bars"), DAILY_SCHEMA)
        self.report = DateTable(spark, join_path(folder, "report"), REPORT_SCHEMA)

    def next_dates(self, run_at: datetime) -> list[date]:
        """Return the dates pending at ``run_at``, or the three initial load dates if no ledger exists yet."""
        schedule_args = self.settings.first_date, run_at, self.settings.months_behind
        if self.ledger.exists():
            days_df = get_pending_days(self.ledger.lines(), *schedule_args)
        else:
            days_df = get_initial_load_days(self.spark, *schedule_args)
        return sorted(row.source_date for row in days_df.collect())

    def write_snapshot(self, report_df: DataFrame, run_at: datetime) -> str:
        """Write the report as this run's snapshot and return its key. Raise if the snapshot already exists."""
        key = self.settings.snapshot_key(run_at)
        path = join_path(self.folder, key)
        # A failed write can leave an empty folder behind, which must not block a retry.
        write_by_extension(
            self._as_published(report_df),
            path,
            "errorifexists" if has_data(self.spark, path) else "append",
        )
        return key

    def snapshot_keys(self) -> list[str]:
        """List the published snapshot keys. Snapshots share one folder unless the time pattern contains a slash."""
        parent, separator, prefix = self.settings.snapshot_prefix.rpartition("/")
        names = list_names(self.spark, join_path(self.folder, parent))
        return sorted(
            parent + separator + name
            for name in names
            if name.startswith(prefix) and name.endswith(self.settings.extension)
        )

    def read_snapshots(self, keys: Collection[str]) -> DataFrame:
        """Read the given snapshots for auditing or merging, tagging each row with its ``snapshot_key``.

        Legacy reports are mapped to the job's column names. A snapshot with any other columns raises an error.
        """
        snapshots_df = read_reports(
            self.spark, self.folder, keys, self.settings.published_names
        )
        # CSV cannot distinguish an empty instrument code from null, but reports never contain null codes.
        return snapshots_df.fillna("").toDF(
            "snapshot_key", *self.settings.published_names
        )

    def read_snapshot(self, key: str | None) -> DataFrame:
        """Read one snapshot, or return an empty DataFrame if ``key`` is ``None`` (no snapshot was written)."""
        return self.read_snapshots([key] if key else []).drop("snapshot_key")

    def publish(
        self, report_df: DataFrame, dates: Collection[date], run_at: datetime
    ) -> str | None:
        """Write a snapshot, recording its dates only after the write succeeds. No-op if ``dates`` is empty."""
        key = self.write_snapshot(report_df, run_at) if dates else None
        self.ledger.record(dates, run_at)
        return key

    def history_with(
        self, new_daily_df: DataFrame, dates: Collection[date]
    ) -> DataFrame:
        """Combine the new daily bars for ``dates`` with the stored history needed to compute the report.

        Earlier dates are reduced to each instrument's last close, which avoids scanning the full history. Later
        dates are reduced to its next daily bar, the only one whose percent change can be affected. The full history
        is read only if the report table has not been completely written yet.
        """
        other_dates = self.daily.dates() - set(dates)
        min_date = min(dates)
        max_date = max(dates)
        if self.settings.keep_report_table and not self.report.is_complete():
            return self.daily.read(other_dates).unionByName(new_daily_df)
        history_df = self.daily.read(
            [day for day in other_dates if min_date < day < max_date]
        ).unionByName(new_daily_df)
        if self.settings.keep_report_table and (
            later_dates := [day for day in other_dates if day > max_date]
        ):
            history_df = history_df.unionByName(
                get_first_daily_bars(self.daily.read(later_dates))
            )
        return history_df.unionByName(
            self.daily.closes_before(min_date), allowMissingColumns=True
        )

    def report_since(self, history_df: DataFrame, start_date: date) -> DataFrame:
        """Build report rows starting at the later of ``start_date`` and the configured ``first_date``.

        ``history_df`` must include the earlier daily bars that supply previous closes.
        """
        return report_rows(
            with_previous_close_since(
                history_df, max(start_date, self.settings.first_date)
            )
        )

    def merge_report(self, history_df: DataFrame, dates: Collection[date]) -> DataFrame:
        """Merge the changes for ``dates`` into the report table, given the output of :meth:`history_with`.

        Backfilling a gap also affects the percent change on each instrument's next trading day, however much
        later that is, so those days are compared too. Only changed date partitions are rewritten. Returns the
        changed rows, each with its ``action``.
        """
        if not self.report.is_complete():
            report_df = checkpoint(
                self.report_since(history_df, self.settings.first_date)
            )
            self.report.replace_all(report_df)
            return report_df.withColumn("action", lit(INSERTED))

        min_date, max_date = min(dates), max(dates)
        report_df, stored_dates = self.report_since(history_df, min_date), {
            day for day in self.report.dates() if day >= min_date
        }
        if later_dates := {day for day in stored_dates if day > max_date}:
            report_df = checkpoint(report_df)
            stored_dates -= later_dates - collect_distinct_dates(report_df)
        is_out_of_scope = (col("action") == DELETED) & (
            col("trade_date") > date_literal(max_date)
        )
        action = when(is_out_of_scope, UNCHANGED).otherwise(col("action"))
        diff_df = checkpoint(
            compare_versions(
                self.report.read(stored_dates), report_df, DAY_KEYS
            ).withColumn("action", action)
        )
        changes_df = diff_df.filter(col("action") != UNCHANGED)
        if affected_dates := collect_distinct_dates(changes_df):
            report_df = diff_df.filter(
                is_in_dates("trade_date", affected_dates) & (col("action") != DELETED)
            )
            self.report.replace_dates(report_df, also_empty=affected_dates)
        return changes_df

    def _as_published(self, report_df: DataFrame) -> DataFrame:
        return report_df.selectExpr(*REPORT_COLUMNS).toDF(
            *self.settings.published_names
        )
