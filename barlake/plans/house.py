"""Settings for the in-house report, and the inputs and targets shared by its queries."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from barlake.jobs.settings import ReportSettings
from barlake.jobs.target import ReportTarget
from barlake.operators.trends import compute_daily_closes
from barlake.sources.buckets import TableBucket
from barlake.sources.tables import read_table
from barlake.workspace import new_scratch_path

FIRST_DATE = date(2022, 3, 22)
RUN_AT = datetime(2023, 6, 3, 6, 30)
SETTINGS = ReportSettings(FIRST_DATE, snapshot_prefix="data_daily_report_1_")


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed minute bars, one row per received record, including duplicates and corrections."""
    return read_table(spark, data_dir, "price_bars")


def closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's daily closing prices."""
    return compute_daily_closes(price_bars(spark, data_dir))


def get_source_bucket(spark: SparkSession, data_dir: str) -> TableBucket:
    """Return a table-backed bucket of the CSV bar files, one file per row."""
    return TableBucket(read_table(spark, data_dir, "source_files"))


def create_empty_target(
    spark: SparkSession, settings: ReportSettings = SETTINGS
) -> ReportTarget:
    """Create an empty report target at a new scratch path."""
    return ReportTarget(spark, new_scratch_path(spark, "target"), settings)


def create_target_with_ledger(
    spark: SparkSession, data_dir: str, settings: ReportSettings = SETTINGS
) -> ReportTarget:
    """Create a target seeded with a CSV copy of the in-house report's ledger. The input table is never modified."""
    target = create_empty_target(spark, settings)
    target.ledger.append(read_table(spark, data_dir, "report_ledger"))
    return target
