"""Jobs that compact raw, redundant inputs into persisted tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from barlake.operators.bars import has_primary_key, nullify_nan_prices
from barlake.operators.files import filter_dated_files
from barlake.operators.ledgers import get_processed_days, filter_undated_lines
from barlake.schemas import BAR_KEYS, BAR_SCHEMA
from barlake.sources.bar_files import (
    select_valid_bars,
    date_prefixes,
    get_quarantine_table,
    read_bar_lines,
    rejected_lines,
    materialize_parsed_lines,
)
from barlake.sources.buckets import Bucket
from barlake.sources.date_table import DateTable
from barlake.sources.formats import read_by_extension, write_by_extension
from barlake.sources.storage import join_path

_DELIVERY_SCHEMA = f"security_id bigint, {BAR_SCHEMA}, received_at timestamp_ntz"


def compact_files(spark: SparkSession, bucket: Bucket, folder: str) -> DataFrame:
    """Compact all dated CSV files into the Parquet table ``bars`` in ``folder`` and return control totals.

    Totals are computed from the file listing, the quarantined lines and a read-back of the table, so every
    line for a date can be reconciled as either a bar or a rejected line.
    """
    table = DateTable(
        spark,
        join_path(folder, "bars"),
        f"source_date date, {BAR_SCHEMA}",
        "source_date",
    )
    quarantine = get_quarantine_table(spark, join_path(folder, "quarantine"))
    parsed_df = materialize_parsed_lines(read_bar_lines(bucket))
    quarantine.replace_all(rejected_lines(parsed_df))
    table.replace_all(select_valid_bars(parsed_df))

    file_counts_df = (
        filter_dated_files(bucket.listing(date_prefixes(None)))
        .groupBy("source_date")
        .agg(count("*").alias("files"))
    )
    rejected_counts_df = (
        rejected_lines(parsed_df)
        .groupBy("source_date")
        .agg(count("*").alias("rejected_lines"))
    )
    bars_by_date = table.read().groupBy("source_date")
    bar_totals_df = bars_by_date.agg(
        count("*").alias("bars"),
        count_distinct("isin").alias("instruments"),
        F.sum("traded_volume").alias("traded_volume"),
    )
    return (
        file_counts_df.join(rejected_counts_df, "source_date", "left")
        .join(bar_totals_df, "source_date", "left")
        .fillna(0)
    )


def compact_ledger_lines(
    lines_df: DataFrame, key_column: str, folder: str
) -> DataFrame:
    """Write and return each ledger's distinct processed dates, quarantining unparseable lines."""
    path = join_path(folder, "ledgers.parquet")
    processed_days_df = get_processed_days(lines_df, [key_column])
    write_by_extension(
        filter_undated_lines(lines_df), join_path(folder, "quarantine.parquet")
    )
    write_by_extension(processed_days_df, path)
    return read_by_extension(lines_df.sparkSession, path, processed_days_df.schema)


class CorrectedBars:
    """A persisted table that keeps only the latest delivered bar per listing and minute."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = DateTable(spark, join_path(folder, "bars"), _DELIVERY_SCHEMA)
        self.quarantine_path = join_path(folder, "quarantine.parquet")

    def upsert(self, deliveries_df: DataFrame) -> None:
        """Upsert bars, rewriting only the affected date partitions. The merge is idempotent and order-independent.

        Rows with an incomplete primary key are appended to the quarantine each time they are received.
        """
        self.table.upsert(
            nullify_nan_prices(deliveries_df.filter(has_primary_key())),
            BAR_KEYS,
            "received_at",
        )
        write_by_extension(
            deliveries_df.filter(~has_primary_key()),
            self.quarantine_path,
            mode="append",
        )
