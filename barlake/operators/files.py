"""Source bucket audits: duplicate upload detection and reconciliation against the ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    sha2,
    struct,
    when,
)

from barlake.functions.csv_text import has_second_line
from barlake.functions.dates import parse_key_date
from barlake.operators.ledgers import get_processed_days
from barlake.operators.skew import join_by_date, with_group_aggregates
from barlake.workspace import checkpoint


def filter_dated_files(files: DataFrame) -> DataFrame:
    """Keep the rows whose ``object_key`` starts with a valid date, and add it as ``source_date``."""
    return files.withColumn("source_date", parse_key_date(col("object_key"))).filter(
        "source_date IS NOT NULL"
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find files that duplicate an earlier upload for the same date and would double-count its volume.

    Contents are read once and compared by SHA-256, so only digests are shuffled. Empty and header-only files
    are trivially identical and are ignored.
    """
    text, key = col("csv_text"), col("object_key")
    digests = checkpoint(
        filter_dated_files(files)
        .filter(has_second_line(text))
        .select(
            key,
            "last_modified",
            "source_date",
            sha2(text, 256).alias("digest"),
            octet_length(text).cast("bigint").alias("size_bytes"),
        )
    )
    original = F.min(struct("last_modified", key))["object_key"].alias("original_key")
    return (
        with_group_aggregates(
            digests,
            ["source_date", "digest"],
            "object_key",
            original,
            count("*").alias("copies"),
        )
        .filter(key != col("original_key"))
        .select(key, "source_date", "original_key", "copies", "size_bytes")
    )


def flag_late_files(files: DataFrame, ledger_lines: DataFrame) -> DataFrame:
    """Return dated files with an ``is_late`` flag for those uploaded after their date was last processed."""
    processed_days = get_processed_days(ledger_lines).select(
        "source_date", "last_processed"
    )
    is_late = coalesce(col("last_modified") > col("last_processed"), lit(False))
    joined = join_by_date(
        filter_dated_files(files), processed_days, "source_date", "left"
    )
    return joined.withColumn("is_late", is_late).drop("last_processed")


def reconcile(files: DataFrame, ledger_lines: DataFrame) -> DataFrame:
    """Return one row per date in the bucket or the ledger, with counts from both sides and a ``status``."""
    file_counts = (
        flag_late_files(files, ledger_lines)
        .groupBy("source_date")
        .agg(count("*").alias("files"), count_if("is_late").alias("late_files"))
    )
    status = (
        when(col("ledger_entries") == 0, "unprocessed")
        .when(col("files") == 0, "no_files")
        .when(col("last_processed").isNull(), "time_unknown")
        .when(col("late_files") > 0, "stale")
        .otherwise("done")
    )
    return (
        file_counts.join(get_processed_days(ledger_lines), "source_date", "full")
        .select(
            "source_date",
            "files",
            col("entries").alias("ledger_entries"),
            "last_processed",
            "late_files",
        )
        .fillna(0)
        .withColumn("status", status)
    )
