"""Import reports published by the legacy job that this library replaced."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from barlake.operators.archive import published_at
from barlake.schemas import DAY_KEYS, REPORT_SCHEMA
from barlake.sources.date_table import DateTable
from barlake.sources.snapshots import LEGACY_COLUMNS, list_legacy_keys, read_reports

IMPORTED_SCHEMA = f"snapshot_key string, published_at timestamp_ntz, {REPORT_SCHEMA}"


def import_reports(spark: SparkSession, folder: str, table_path: str) -> DateTable:
    """Upsert legacy reports from ``folder`` into a date-partitioned table keyed by report, instrument and day.

    Values are imported unchanged, overlapping reports are all retained, and source files are not modified. A file
    with a missing column fails the import before anything is written. The import is idempotent.
    """
    reports_df = read_reports(
        spark, folder, list_legacy_keys(spark, folder), LEGACY_COLUMNS
    )
    table = DateTable(spark, table_path, IMPORTED_SCHEMA)
    timestamped_df = reports_df.withColumn(
        "published_at", published_at(col("snapshot_key"))
    )
    table.upsert(timestamped_df, ["snapshot_key", *DAY_KEYS], version="published_at")
    return table
