"""Test ledger persistence and how a run selects dates to process from the ledger."""

from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from barlake.errors import MissingColumnsError
from barlake.jobs.settings import ReportSettings
from barlake.jobs.target import ReportTarget
from tests.builders import march, write_files
from tests.comparison import sorted_table_rows

HEADER = "source_date,datetime_of_processing\n"
RUN_AT = datetime(2023, 3, 27, 6, 30, 15)


@pytest.fixture
def target(spark, tmp_path):
    return ReportTarget(spark, str(tmp_path), ReportSettings(march(22)))


@pytest.mark.parametrize(
    ("recorded", "run_at", "taken"),
    [
        ([26, 24, 24], RUN_AT, [22, 23, 25, 27]),
        ([], RUN_AT, [22, 23, 24, 25, 26, 27]),
        ([22, 23, 24, 25, 26, 27], RUN_AT, []),
        ([21, 22, 23, 24, 25, 26, 27, 28], RUN_AT, []),
        ([24], datetime(2023, 3, 1), []),
        (None, RUN_AT, [21, 22, 23]),
        (None, datetime(2023, 3, 22), [21, 22]),
        (None, datetime(2023, 3, 1), []),
    ],
)
def test_next_dates_returns_pending_dates_or_up_to_three_on_first_run(
    target, tmp_path, recorded, run_at, taken
):
    if recorded is not None:
        lines = "".join(f"{march(day)}, 2023-03-26 12:00:00\n" for day in recorded)
        write_files(tmp_path, {"ledger.csv": HEADER + lines})
    assert target.next_dates(run_at) == list(map(march, taken))


def test_record_creates_ledger_and_preserves_time_of_day(target):
    assert not target.ledger.exists()
    target.ledger.record([march(22)], RUN_AT)
    assert sorted_table_rows(target.ledger.lines()) == [
        ("2022-03-22", "2023-03-27 06:30:15")
    ]


def test_external_ledger_file_is_read_by_column_name_and_left_unchanged(
    target, tmp_path
):
    text = "note,datetime_of_processing,source_date\r\nx,2023-03-25,2022-03-24\r\n"
    write_files(tmp_path, {"ledger.csv": text})
    target.ledger.record([march(22)], RUN_AT)
    assert sorted_table_rows(target.ledger.lines()) == [
        ("2022-03-22", "2023-03-27 06:30:15"),
        ("2022-03-24", "2023-03-25"),
    ]
    assert (tmp_path / "ledger.csv").read_bytes() == text.encode()


def test_missing_date_column_raises_instead_of_starting_first_run(target, tmp_path):
    write_files(
        tmp_path, {"ledger.csv": "day,datetime_of_processing\n2022-03-22,2023-03-23\n"}
    )
    with pytest.raises(MissingColumnsError, match="source_date"):
        target.next_dates(RUN_AT)


def test_failed_write_leaves_ledger_unchanged(spark, target):
    failing_df = spark.range(1).select(
        raise_error("disk full").cast("string").alias("source_date")
    )
    failing_df = failing_df.withColumn("datetime_of_processing", lit(""))

    with pytest.raises((PySparkException, Py4JJavaError), match="disk full"):
        target.ledger.append(failing_df)
    assert not target.ledger.exists()

    target.ledger.record([march(22)], RUN_AT)
    with pytest.raises((PySparkException, Py4JJavaError), match="disk full"):
        target.ledger.append(failing_df)
    assert target.ledger.lines().count() == 1
