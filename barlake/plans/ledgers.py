"""Queries over the in-house report's ledger and the ledgers and configs of the other report jobs."""

from pyspark.sql import DataFrame, SparkSession

from barlake.jobs.compaction import compact_ledger_lines
from barlake.operators.fleet import (
    compute_backlog,
    validate_configs,
    plan_next_snapshots,
    get_planned_days,
)
from barlake.operators.ledgers import (
    find_interior_gaps,
    number_days,
    get_pending_days,
    parse_ledger_lines,
)
from barlake.plans.house import FIRST_DATE, RUN_AT, create_target_with_ledger
from barlake.sources.tables import read_table
from barlake.workspace import new_scratch_path


def pending_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-house report's pending calendar dates, each with a row number and the earliest pending date."""
    return number_days(
        get_pending_days(
            create_target_with_ledger(spark, data_dir).ledger.lines(),
            FIRST_DATE,
            RUN_AT,
        )
    )


def ledger_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pending dates and read back the full ledger. Existing lines are unchanged."""
    target = create_target_with_ledger(spark, data_dir)
    target.ledger.record(target.next_dates(RUN_AT), RUN_AT)
    return target.ledger.lines()


def parse_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every job's ledger lines into typed columns, with a status that flags malformed lines."""
    return parse_ledger_lines(read_table(spark, data_dir, "job_ledgers"), ["meta_key"])


def compact_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each ledger's distinct dates with their processing counts and timestamps."""
    lines_df = read_table(spark, data_dir, "job_ledgers")
    return compact_ledger_lines(
        lines_df, "meta_key", new_scratch_path(spark, "ledgers")
    )


def ledger_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps within each ledger as date ranges to backfill."""
    return find_interior_gaps(read_table(spark, data_dir, "job_ledgers"), "meta_key")


def plan_job_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates that each job will process in its next run."""
    return get_planned_days(
        read_table(spark, data_dir, "job_configs"),
        read_table(spark, data_dir, "job_ledgers"),
    )


def job_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's lag and its counts of due, processed and pending days."""
    return compute_backlog(
        read_table(spark, data_dir, "job_configs"),
        read_table(spark, data_dir, "job_ledgers"),
    )


def validate_job_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each job's settings, so that no job marks a date as processed without writing its report."""
    return validate_configs(read_table(spark, data_dir, "job_configs"))


def job_snapshot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's next snapshot key and the timestamp that its ledger will record."""
    return plan_next_snapshots(read_table(spark, data_dir, "job_configs"))
