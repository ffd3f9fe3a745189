"""End-to-end runs of the report job, one for each production scenario."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from barlake.functions.building import is_in_dates
from barlake.jobs.extract import FileBars, TableBars
from barlake.jobs.report_job import ReportJob
from barlake.jobs.target import ReportTarget
from barlake.operators.files import flag_late_files
from barlake.operators.ledgers import get_processed_days, parse_ledger_lines
from barlake.operators.ohlcv import total_volume
from barlake.operators.report import daily_bars
from barlake.operators.skew import join_by_date
from barlake.operators.versions import UNCHANGED
from barlake.plans.house import (
    RUN_AT,
    SETTINGS,
    create_empty_target,
    price_bars,
    get_source_bucket,
    create_target_with_ledger,
)
from barlake.schemas import BAR_HEADERS, DAY_KEYS, REPORT_COLUMNS
from barlake.sources.buckets import Bucket, TableBucket
from barlake.sources.date_table import collect_distinct_dates
from barlake.sources.tables import create_local_dataframe

ALL_COLUMNS_SETTINGS = replace(SETTINGS, required_columns=tuple(BAR_HEADERS.values()))
REPORT_TABLE_SETTINGS = replace(SETTINGS, keep_report_table=True, write_snapshots=False)
RESTART_AT = datetime(2023, 6, 3, 7)

# In order: an initial run, a catch-up, a no-op, a run up to a holiday, a holidays-only run and a long catch-up.
SCHEDULE = (
    datetime(2023, 3, 27, 6),
    datetime(2023, 3, 27, 7),
    datetime(2023, 3, 27, 8),
    datetime(2023, 4, 15, 6),
    datetime(2023, 4, 18, 6),
    datetime(2023, 6, 3, 6),
)


def incremental_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the source files for dates missing from the ledger and return the published snapshot."""
    return _run_and_read_snapshot(
        get_source_bucket(spark, data_dir),
        create_target_with_ledger(spark, data_dir, ALL_COLUMNS_SETTINGS),
    )


def first_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job without a ledger, processing the three days around the first date, and return the snapshot."""
    return _run_and_read_snapshot(
        get_source_bucket(spark, data_dir), create_empty_target(spark)
    )


def publish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report for the pending dates and return each new ledger line with its snapshot totals."""
    target = create_target_with_ledger(spark, data_dir)
    dates = target.next_dates(RUN_AT)
    start_date = min(dates, default=SETTINGS.first_date)
    end_date = max(dates, default=SETTINGS.first_date)
    daily_df = daily_bars(
        price_bars(spark, data_dir).filter(col("trade_date") <= end_date)
    )
    report_df = target.report_since(daily_df, start_date).filter(
        is_in_dates("trade_date", dates)
    )
    snapshot_key = target.publish(report_df, dates, RUN_AT)

    recorded_df = parse_ledger_lines(target.ledger.lines()).filter(
        is_in_dates("source_date", dates)
    )
    ledger_df = recorded_df.select(
        "source_date",
        col("processed_at").alias("datetime_of_processing"),
        lit(snapshot_key).cast("string").alias("snapshot_key"),
    )
    totals_df = _aggregate_totals(
        target.read_snapshot(snapshot_key).withColumnRenamed(
            "trade_date", "source_date"
        ),
        "source_date",
    )
    return ledger_df.join(totals_df, "source_date", "left").fillna(0)


def resume_interrupted_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a run before its ledger update, restart it, and return its report rows with their ledger timestamps."""
    source = TableBars(price_bars(spark, data_dir))
    target = create_target_with_ledger(spark, data_dir, REPORT_TABLE_SETTINGS)
    ReportJob(source, target).write_outputs(target.next_dates(RUN_AT), RUN_AT)
    restarted_run = ReportJob(source, target).run(RESTART_AT)

    recorded_df = get_processed_days(target.ledger.lines()).select(
        col("source_date").alias("trade_date"),
        col("last_processed").alias("recorded_at"),
    )
    return join_by_date(target.report.read(restarted_run.dates), recorded_df).select(
        *REPORT_COLUMNS, "recorded_at"
    )


def scheduled_runs_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job at each time in :data:`SCHEDULE`, starting from an empty target, and return the run log."""
    target = create_empty_target(spark)
    job = ReportJob(FileBars(get_source_bucket(spark, data_dir)), target)
    runs = {run_no: job.run(run_at) for run_no, run_at in enumerate(SCHEDULE, start=1)}

    log_df = create_local_dataframe(
        spark,
        "run_no int, dates_recorded bigint, from_date date, to_date date, snapshot_key string",
        [
            (
                run_no,
                len(run.dates),
                min(run.dates, default=None),
                max(run.dates, default=None),
                run.snapshot_key,
            )
            for run_no, run in runs.items()
        ],
    )
    totals_df = _aggregate_totals(
        target.read_snapshots(target.snapshot_keys()), "snapshot_key"
    )
    joined_df = log_df.join(totals_df, "snapshot_key", "left").fillna(0)
    return joined_df.select(
        *log_df.columns[:-1], "report_rows", "traded_volume", "snapshot_key"
    )


def backfill_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the pending dates into the report of processed dates and return all rows with their merge action."""
    target = create_target_with_ledger(spark, data_dir, REPORT_TABLE_SETTINGS)
    job = ReportJob(TableBars(price_bars(spark, data_dir)), target)
    pending_dates = target.next_dates(RUN_AT)
    job.rebuild(job.dates_in_scope(RUN_AT) - set(pending_dates))

    actions_df = job.process(pending_dates, RUN_AT).changes.select(*DAY_KEYS, "action")
    return (
        target.report.read()
        .join(actions_df, list(DAY_KEYS), "left")
        .fillna({"action": UNCHANGED})
    )


def restate_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest files that arrived after their date was processed and return the inserted or updated report rows."""
    bucket = get_source_bucket(spark, data_dir)
    target = create_target_with_ledger(spark, data_dir, REPORT_TABLE_SETTINGS)
    ledger_df = target.ledger.lines()
    on_time_bucket = TableBucket(
        flag_late_files(bucket.files, ledger_df).filter(~col("is_late"))
    )
    ReportJob(FileBars(on_time_bucket), target).rebuild(
        collect_distinct_dates(get_processed_days(ledger_df), "source_date")
    )
    return (
        ReportJob(FileBars(bucket), target)
        .restate_late_files(bucket.listing(), RUN_AT)
        .changes
    )


def rebuild_report_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of the report table from all dated files and read it back."""
    target = create_empty_target(spark, REPORT_TABLE_SETTINGS)
    ReportJob(FileBars(get_source_bucket(spark, data_dir)), target).rebuild()
    return target.report.read()


def _run_and_read_snapshot(bucket: Bucket, target: ReportTarget) -> DataFrame:
    return target.read_snapshot(
        ReportJob(FileBars(bucket), target).run(RUN_AT).snapshot_key
    )


def _aggregate_totals(report_df: DataFrame, key: str) -> DataFrame:
    return report_df.groupBy(key).agg(count("*").alias("report_rows"), total_volume())
