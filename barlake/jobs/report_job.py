"""Scheduled incremental job: find pending dates, read their bars, publish the report and update the ledger.

Regardless of how dates are batched across runs, each published row matches a full recompute over the
dates processed so far. The ledger is written last and all earlier steps are safe to retry, so a run that
fails at any point can be recovered by rerunning the job.
"""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set

from barlake.functions.building import is_in_dates
from barlake.jobs.extract import BarSource, ExtractResult
from barlake.jobs.target import ReportTarget
from barlake.operators.files import flag_late_files
from barlake.operators.ledgers import get_due_days
from barlake.schemas import REPORT_SCHEMA
from barlake.session import run_concurrently
from barlake.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunResult:
    """The result of a single job run.

    Attributes:
        dates: The processed dates in ascending order, including those without bars.
        snapshot_key: The key of the written snapshot; ``None`` if there were no rows or snapshots are disabled.
        changes: The rows changed in the report table, each with its ``action``.
    """

    dates: tuple[date, ...]
    snapshot_key: str | None
    changes: DataFrame


class ReportJob:
    """Publishes reports from one source to one target. All state is persisted in the target folder."""

    def __init__(self, source: BarSource, target: ReportTarget) -> None:
        self.source = source
        self.target = target
        self.settings = target.settings

    def run(self, run_at: datetime) -> RunResult:
        """Process all pending dates. Nothing is written if the job is up to date."""
        return self.process(self.target.next_dates(run_at), run_at)

    def process(self, dates: Collection[date], run_at: datetime) -> RunResult:
        """Publish the given dates, even if already processed, then record them in the ledger.

        Dates without bars are also recorded; otherwise weekends would stay pending indefinitely.
        """
        result = self.write_outputs(dates, run_at)
        self.target.ledger.record(result.dates, run_at)
        log.info(
            "recorded %d dates; snapshot: %s", len(result.dates), result.snapshot_key
        )
        return result

    def write_outputs(self, dates: Collection[date], run_at: datetime) -> RunResult:
        """Write the outputs of :meth:`process` without updating the ledger, so the dates stay pending."""
        if not dates:
            return RunResult((), None, self._no_changes())
        target = self.target
        if target.daily.is_complete():
            extract = self.source.extract(dates, self.settings)
            history_df, write_tasks = target.history_with(
                extract.daily, dates
            ), self._stores(extract, dates)
        else:
            # A ledger without daily bars was migrated from elsewhere. Backfill its dates once to get their closes.
            extract_dates = (
                {*dates, *self.dates_in_scope(run_at)}
                if target.ledger.exists()
                else dates
            )
            extract = self.source.extract(extract_dates, self.settings)
            history_df, write_tasks = extract.daily, self._stores(extract)

        snapshot_key, changes_df, *_ = run_concurrently(
            target.spark,
            lambda: self._snapshot(history_df, extract.daily, dates, run_at),
            lambda: (
                target.merge_report(history_df, dates)
                if self.settings.keep_report_table
                else self._no_changes()
            ),
            *write_tasks,
        )
        return RunResult(tuple(sorted(dates)), snapshot_key, changes_df)

    def restate_late_files(self, listing_df: DataFrame, run_at: datetime) -> RunResult:
        """Reprocess dates that received late-arriving files since they were last processed.

        If the storage clock is ahead of ``run_at``, the run is timestamped just after the latest of those files,
        so they are not flagged as late again.
        """
        late_files_df = flag_late_files(listing_df, self.target.ledger.lines()).filter(
            "is_late"
        )
        dates, max_modified_at = late_files_df.agg(
            collect_set("source_date"), F.max("last_modified")
        ).first()
        return self.process(
            dates,
            max(run_at, max_modified_at + timedelta(seconds=1)) if dates else run_at,
        )

    def rebuild(self, dates: Collection[date] | None = None) -> None:
        """Overwrite the job's tables with a recompute over ``dates``, or over all bars. The ledger is unchanged."""
        extract = self.source.extract(dates, self.settings)
        report_df = self.target.report_since(extract.daily, self.settings.first_date)
        run_concurrently(
            self.target.spark,
            partial(self.target.report.replace_all, report_df),
            *self._stores(extract),
        )

    def dates_in_scope(self, run_at: datetime) -> set[date]:
        """Return all dates from the day before ``first_date`` through the run's cutoff date."""
        start_date = self.settings.first_date - timedelta(days=1)
        days_df = get_due_days(
            self.target.spark, start_date, run_at, self.settings.months_behind
        )
        return {row.source_date for row in days_df.collect()}

    def _stores(
        self, extract: ExtractResult, dates: Collection[date] | None = None
    ) -> list[Callable[[], None]]:
        """Return tasks that persist an extract, overwriting the ``dates`` partitions, or whole tables if ``None``."""
        dfs_by_table = {
            self.target.daily: extract.daily,
            self.target.quarantine: extract.rejected,
        }
        return [
            (
                partial(table.replace_all, df)
                if dates is None
                else partial(table.replace_dates, df, also_empty=dates)
            )
            for table, df in dfs_by_table.items()
            if df is not None
        ]

    def _snapshot(
        self,
        history_df: DataFrame,
        new_daily_df: DataFrame,
        dates: Collection[date],
        run_at: datetime,
    ) -> str | None:
        is_report_date = is_in_dates(
            "trade_date", [day for day in dates if day >= self.settings.first_date]
        )
        if (
            not self.settings.write_snapshots
            or new_daily_df.filter(is_report_date).isEmpty()
        ):
            return None
        return self.target.write_snapshot(
            self.target.report_since(history_df, min(dates)).filter(is_report_date),
            run_at,
        )

    def _no_changes(self) -> DataFrame:
        return create_local_dataframe(
            self.target.spark, f"{REPORT_SCHEMA}, action string"
        )
