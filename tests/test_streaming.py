"""Streaming results must be independent of arrival order and consistent after crash recovery."""

import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from barlake.plans.house import SETTINGS
from barlake.sources.buckets import FolderBucket
from barlake.sources.tables import create_local_dataframe, read_table
from barlake.streaming.alerts import PriceAlertsStream
from barlake.streaming.bursts import TradingBurstsStream
from barlake.streaming.daily_report import DailyReportStream, FolderReportStream
from barlake.streaming.dedupe import DistinctBarsStream
from barlake.streaming.feed_delays import FeedDelaysStream
from barlake.streaming.hourly_bars import HourlyBarsStream
from barlake.streaming.quotes import QuoteBoardStream
from tests.builders import (
    make_bar_csv,
    list_files_recursively,
    make_flat_bars,
    march,
    write_files,
)
from tests.comparison import sorted_table_rows

JOBS = {
    "stream_daily_report": lambda spark, folder: DailyReportStream(
        spark, folder, SETTINGS
    ),
    "stream_hourly_bars": HourlyBarsStream,
    "stream_dedupe_bars": DistinctBarsStream,
    "stream_latest_quotes": QuoteBoardStream,
    "stream_trading_bursts": TradingBurstsStream,
    "stream_price_alerts": PriceAlertsStream,
    "stream_feed_delays": FeedDelaysStream,
}


def test_late_bar_retracts_next_day_alert(spark, tmp_path):
    job = PriceAlertsStream(spark, str(tmp_path))
    job.take(
        make_flat_bars(
            spark,
            [("A", march(1), "09:00", 100.0, 1), ("A", march(7), "09:00", 110.0, 1)],
        ),
        0,
    )
    assert sorted_table_rows(job.result()) == [
        ("A", march(7), 100.0, "09:00", 110.0, 1)
    ]

    job.take(make_flat_bars(spark, [("A", march(1), "16:00", 109.0, 1)]), 1)
    assert job.result().isEmpty()


def test_price_alerts_handle_minimum_trade_date(spark, tmp_path):
    job = PriceAlertsStream(spark, str(tmp_path))
    job.take(
        make_flat_bars(
            spark, [("A", date.min, "09:00", 1.0, 1), ("A", march(1), "09:00", 2.0, 1)]
        ),
        0,
    )
    assert job.result().count() == 1


def test_late_bar_merges_bursts_across_midnight(spark, tmp_path):
    job = TradingBurstsStream(spark, str(tmp_path))
    job.take(
        make_flat_bars(
            spark, [("A", march(1), "23:30", 1.0, 1), ("A", march(2), "00:30", 1.0, 2)]
        ),
        0,
    )
    assert job.result().count() == 2

    job.take(make_flat_bars(spark, [("A", march(2), "00:00", 1.0, None)]), 1)
    assert sorted_table_rows(job.result().select("bars", "traded_volume")) == [(3, 3)]


def test_replaying_bars_writes_no_new_files(spark, awkward_dir, tmp_path):
    job = DistinctBarsStream(spark, str(tmp_path))
    bars_df = read_table(spark, awkward_dir, "price_bars").select(*job.columns)
    job.take(bars_df, 0)
    files_before = list_files_recursively(tmp_path)
    job.take(bars_df, 1)
    assert list_files_recursively(tmp_path) == files_before


def test_late_table_row_count_matches_late_bar_total(spark, awkward_dir, tmp_path):
    job = HourlyBarsStream(spark, str(tmp_path))
    job.take(read_table(spark, awkward_dir, "price_bars"), 0)
    assert (
        0 < job.late.read().count() == job.result().agg(F.sum("late_bars")).first()[0]
    )


def test_feed_delays_include_batch_arriving_weeks_out_of_order(spark, tmp_path):
    schema = (
        "isin string, trade_date date, trade_time string, received_at timestamp_ntz"
    )
    job = FeedDelaysStream(spark, str(tmp_path))
    for batch_id, (day, minute) in enumerate([(1, 2), (30, 0), (1, 10)]):
        job.take(
            create_local_dataframe(
                spark,
                schema,
                [("A", march(day), "09:00", datetime(2022, 3, day, 9, minute))],
            ),
            batch_id,
        )
    assert sorted_table_rows(job.result()) == [
        (datetime(2022, 3, 1, 9), 2, 1, 6.0, 10),
        (datetime(2022, 3, 30, 9), 1, 0, 0.0, 0),
    ]


def test_folder_report_ingests_files_regardless_of_age_name_or_size(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"2022-03-23/_a b.csv": make_bar_csv(march(23), {"A": 3.0})}
    )
    job = FolderReportStream(
        FolderBucket(spark, input_dir, block_bytes=120), str(tmp_path / "out"), SETTINGS
    )
    job.catch_up(job.arrivals())
    write_files(
        tmp_path / "in",
        {"2022-03-21_09:00.csv": make_bar_csv(march(21), {"A": 2.0, "B": "halted"})},
    )
    os.utime(tmp_path / "in" / "2022-03-21_09:00.csv", (0, 1_000_000_000))
    job.catch_up(job.arrivals())

    assert sorted_table_rows(job.result()) == [
        ("A", march(23), 3.0, 3.0, 3.0, 3.0, 1, 50.0)
    ]
    rejected_df = job.quarantine.read().select("object_key", "line_no", "reason")
    assert sorted_table_rows(rejected_df) == [("2022-03-21_09:00.csv", 3, "bad_price")]
