"""Streaming daily report, updated as source files arrive rather than driven by the ledger."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from barlake.jobs.extract import FileBars
from barlake.jobs.settings import ReportSettings
from barlake.jobs.target import ReportTarget
from barlake.operators.ohlcv import (
    PARTIAL_SUMMARY_SCHEMA,
    merge_summaries,
    with_open_and_close,
)
from barlake.schemas import DAY_KEYS
from barlake.session import run_concurrently
from barlake.sources.bar_files import QUARANTINE_SCHEMA
from barlake.sources.buckets import Bucket, FolderBucket, TableBucket
from barlake.sources.date_table import collect_distinct_dates
from barlake.sources.storage import join_path
from barlake.streaming.job import StreamJob
from barlake.workspace import checkpoint


class DailyReportStream(StreamJob):
    """Update the daily report incrementally, parsing each file once.

    A late-arriving file restates its own date and the percent change of subsequent dates.
    """

    columns = ("object_key", "csv_text")

    def __init__(
        self, spark: SparkSession, job_dir: str, settings: ReportSettings
    ) -> None:
        super().__init__(spark, job_dir)
        self.target = ReportTarget(
            spark, job_dir, replace(settings, keep_report_table=True)
        )
        self.summaries = self.journal(
            "summaries", f"isin string, trade_date date, {PARTIAL_SUMMARY_SCHEMA}"
        )
        self.quarantine = self.journal(
            "rejected_lines", QUARANTINE_SCHEMA, "source_date"
        )

    def files_in(self, batch_df: DataFrame) -> Bucket:
        """Return the micro-batch's source files as a bucket."""
        return TableBucket(batch_df)

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        summaries_df, rejected_df = FileBars(self.files_in(batch_df)).summaries(
            None, self.target.settings
        )
        run_concurrently(
            self.spark,
            lambda: self.quarantine.add(rejected_df, batch_id),
            lambda: self._add(summaries_df, batch_id),
        )

    def result(self) -> DataFrame:
        return self.target.report.read()

    def _add(self, summaries_df: DataFrame, batch_id: int) -> None:
        if dates := collect_distinct_dates(summaries_df):
            self.summaries.add(summaries_df, batch_id)
            daily_df = checkpoint(
                with_open_and_close(
                    merge_summaries(self.summaries.read(dates), DAY_KEYS)
                )
            )
            history = self.target.history_with(daily_df, dates)
            run_concurrently(
                self.spark,
                lambda: self.target.daily.replace_dates(daily_df),
                lambda: self.target.merge_report(history, dates),
            )


class FolderReportStream(DailyReportStream):
    """Daily report stream over files in a directory.

    The input stream carries only file metadata, so files of any size are read as in a scheduled run.
    """

    columns = ("object_key", "size_bytes")

    def __init__(
        self, bucket: FolderBucket, job_dir: str, settings: ReportSettings
    ) -> None:
        super().__init__(bucket.spark, job_dir, settings)
        self.bucket = bucket

    def arrivals(self) -> DataFrame:
        """Discover new files and return the input stream."""
        return self.bucket.arrivals(join_path(self.folder, "arrivals"))

    def files_in(self, batch_df: DataFrame) -> Bucket:
        return replace(self.bucket, listed=batch_df)
