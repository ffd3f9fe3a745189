"""Test the report job end to end on real files, including failure recovery and late-arriving data."""

import os
import random
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PythonException

from barlake.errors import MissingColumnsError
from barlake.jobs.extract import FileBars, TableBars
from barlake.jobs.report_job import ReportJob
from barlake.jobs.settings import ReportSettings
from barlake.jobs.target import ReportTarget
from barlake.operators.report import price_report
from barlake.sources.buckets import FolderBucket
from barlake.sources.date_table import DateTable, collect_distinct_dates
from barlake.sources.ledger import Ledger
from barlake.sources.tables import read_table
from tests.builders import (
    make_bar_csv,
    list_files_recursively,
    make_flat_bars,
    march,
    write_files,
)
from tests.comparison import assert_same_table, sorted_table_rows

SETTINGS = ReportSettings(march(22), keep_report_table=True)
PRICES = {
    21: {"A": 8.0},
    22: {"A": 10.0, "B": 0.125},
    23: {"A": 5.0},
    24: {"A": 20.0},
    25: {"A": 15.0, "B": 0.25},
}
FILES = {
    f"{march(day)}/bars.csv": make_bar_csv(march(day), prices)
    for day, prices in PRICES.items()
}

# B's last change depends on the unrounded close from three days earlier.
EXPECTED_CHANGES = [
    ("A", march(22), 25.0),
    ("A", march(23), -50.0),
    ("A", march(24), 300.0),
    ("A", march(25), -25.0),
    ("B", march(22), None),
    ("B", march(25), 100.0),
]


def at(hour: int) -> datetime:
    return datetime(2023, 3, 27, hour)


def changes(report_df) -> list[tuple]:
    return sorted_table_rows(
        report_df.select("isin", "trade_date", "change_prev_close_pct")
    )


@pytest.fixture
def table_job(spark, tmp_path):
    rows = [
        (isin, march(day), "09:00", price, 1)
        for day, prices in PRICES.items()
        for isin, price in prices.items()
    ]
    return ReportJob(
        TableBars(make_flat_bars(spark, rows)),
        ReportTarget(spark, str(tmp_path / "target"), SETTINGS),
    )


@pytest.fixture
def file_job(spark, tmp_path):
    def build_job(files, settings=SETTINGS, uploaded=datetime(2022, 4, 1)):
        root = write_files(tmp_path / "source", files)
        for key in files:
            os.utime(Path(root, key), (0, uploaded.replace(tzinfo=UTC).timestamp()))
        return ReportJob(
            FileBars(FolderBucket(spark, root)),
            ReportTarget(spark, str(tmp_path / "target"), settings),
        )

    return build_job


def test_incremental_runs_match_full_recompute_and_publish_rows_exactly_once(
    file_job, tmp_path
):
    job = file_job(FILES)
    first_run = job.run(at(6))
    # Later runs must read previous closes from the target, not from the source files.
    write_files(tmp_path / "source", {"2022-03-22/bars.csv": ""})
    second_run = job.run(at(7))

    assert first_run.dates == tuple(map(march, range(21, 24)))
    assert second_run.dates == tuple(map(march, range(24, 28)))
    snapshots_df = job.target.read_snapshots(job.target.snapshot_keys())
    assert (
        changes(snapshots_df) == changes(job.target.report.read()) == EXPECTED_CHANGES
    )
    assert sorted_table_rows(snapshots_df.groupBy("snapshot_key").count()) == [
        (first_run.snapshot_key, 3),
        (second_run.snapshot_key, 3),
    ]

    written_files = list_files_recursively(job.target.folder)
    assert job.run(at(8)).dates == ()
    assert list_files_recursively(job.target.folder) == written_files


def test_out_of_order_batches_match_full_recompute(spark, awkward_dir, tmp_path):
    bars = read_table(spark, awkward_dir, "price_bars").filter(
        "trade_date BETWEEN '2022-03-18' AND '2022-04-10'"
    )
    job = ReportJob(
        TableBars(bars),
        ReportTarget(spark, str(tmp_path), replace(SETTINGS, write_snapshots=False)),
    )
    dates = sorted(collect_distinct_dates(bars))
    random.Random(8).shuffle(dates)
    job.rebuild([])

    for hour, batch in enumerate([dates[:6], dates[6:8], dates[5:]]):
        job.process(batch, at(hour))

    assert_same_table(job.target.report.read(), price_report(bars, SETTINGS.first_date))


def test_backfill_updates_next_day_without_rewriting_other_partitions(table_job):
    table_job.process([march(21), march(22), march(24), march(25)], at(6))
    report_dir = Path(table_job.target.report.path)
    unaffected_files = list_files_recursively(
        report_dir / "trade_date=2022-03-22"
    ) | list_files_recursively(report_dir / "trade_date=2022-03-25")

    run = table_job.run(at(7))

    assert sorted_table_rows(run.changes.select("trade_date", "action")) == [
        (march(23), "inserted"),
        (march(24), "updated"),
    ]
    assert changes(table_job.target.report.read()) == EXPECTED_CHANGES
    assert unaffected_files <= list_files_recursively(report_dir)


@pytest.mark.parametrize(
    "failing_step",
    [
        (DateTable, "replace_dates"),
        (ReportTarget, "merge_report"),
        (ReportTarget, "write_snapshot"),
        (Ledger, "append"),
    ],
    ids=lambda step: step[1],
)
def test_retry_recovers_from_failed_run(table_job, monkeypatch, failing_step):
    def raise_storage_error(*_, **__):
        raise OSError("storage is gone")

    target = table_job.target
    table_job.run(at(6))
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is gone"
    ):
        patch.setattr(*failing_step, raise_storage_error)
        table_job.run(at(7))
    retry_run = table_job.run(at(8))

    assert changes(target.report.read()) == EXPECTED_CHANGES
    assert target.read_snapshot(retry_run.snapshot_key).count() == 3
    assert [entry[0] for entry in sorted_table_rows(target.ledger.lines())] == [
        str(march(day)) for day in range(21, 28)
    ]


def test_failed_snapshot_write_leaves_ledger_unchanged(table_job):
    target = table_job.target
    report_df = price_report(table_job.source.table, SETTINGS.first_date)
    target.publish(report_df, [march(22)], at(6))
    failing_df = report_df.selectExpr(
        *report_df.columns[:-1],
        "double(raise_error('no space left')) AS change_prev_close_pct",
    )
    with pytest.raises(Exception, match="no space left"):
        target.publish(failing_df, [march(23)], at(7))
    assert sorted_table_rows(target.ledger.lines()) == [
        ("2022-03-22", "2023-03-27 06:00:00")
    ]


def test_incremental_run_reads_one_stored_file_regardless_of_history_length(
    spark, tmp_path, monkeypatch
):
    original_read = DateTable.read
    files_read = {10: [], 200: []}
    for history_days, files in files_read.items():
        days = [
            march(22) + timedelta(days=offset) for offset in range(history_days + 1)
        ]
        rows = [("A", day, "09:00", float(day.day), 1) for day in days]
        bars = make_flat_bars(
            spark,
            [*rows, ("B", days[0], "09:00", 2.0, 1), ("B", days[-1], "09:00", 3.0, 1)],
        )
        job = ReportJob(
            TableBars(bars),
            ReportTarget(spark, str(tmp_path / str(history_days)), SETTINGS),
        )
        job.rebuild(days[:-2])
        job.process([days[-2]], at(6))

        def spy_read(table, dates=None, files=files):
            files.extend((stored_df := original_read(table, dates)).inputFiles())
            return stored_df

        with monkeypatch.context() as patch:
            patch.setattr(DateTable, "read", spy_read)
            job.process([days[-1]], at(7))
        assert_same_table(
            job.target.report.read(), price_report(bars, SETTINGS.first_date)
        )
    assert len(files_read[10]) == len(files_read[200]) == 1


def test_corrections_propagate_to_subsequent_runs(file_job):
    job = file_job(
        {**FILES, "2022-03-22/bars.csv": make_bar_csv(march(22), {"A": 1.0, "B": 7.0})}
    )
    job.process([march(21), march(22), march(23)], at(6))
    job.process([march(24)], at(7))
    file_job(FILES).process([march(22)], at(8))
    job.process([march(25)], at(9))
    assert changes(job.target.report.read()) == EXPECTED_CHANGES


def test_runs_do_not_depend_on_hadoop_success_marker(table_job, setting):
    setting("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    table_job.run(at(6))
    assert sorted_table_rows(
        table_job.run(at(7)).changes.groupBy("action").count()
    ) == [("inserted", 3)]
    assert not list(Path(table_job.target.folder).rglob("_SUCCESS"))


def test_ingests_files_regardless_of_name_and_fails_on_unreadable_file(
    file_job, tmp_path
):
    keys = [
        "2022-03-22/a.csv",
        "2022-03-22/_b.csv",
        "2022-03-22/_late/c.csv",
        "2022-03-22/.d.csv",
        "2022-03-22_9:00",
    ]
    job = file_job(dict.fromkeys(keys, make_bar_csv(march(22), {"A": 1.0})))
    (tmp_path / "source" / "2022-03-22" / "e.csv").symlink_to(
        tmp_path / "elsewhere.csv"
    )
    with pytest.raises(PythonException, match="e.csv"):
        job.run(at(6))
    assert not job.target.ledger.exists()

    write_files(tmp_path, {"elsewhere.csv": make_bar_csv(march(22), {"A": 1.0})})
    assert sorted_table_rows(
        job.target.read_snapshot(job.run(at(6)).snapshot_key).select("traded_volume")
    ) == [(6,)]


def test_null_markers_are_configurable(file_job):
    csv_text = make_bar_csv(
        march(22), {"A": "#N/A N/A", "B": '"1.#IND"', "C": "NA", "D": "10#IND"}
    )
    job = file_job(
        {"2022-03-22.csv": csv_text},
        replace(SETTINGS, missing_values=("#N/A N/A", "1.#IND")),
    )
    job.run(at(6))
    assert sorted_table_rows(
        job.target.report.read().select("isin", "closing_price")
    ) == [("A", None), ("B", None)]


def test_existing_snapshot_is_never_overwritten(table_job):
    table_job.run(at(6))
    with pytest.raises(AnalysisException, match="already exists"):
        table_job.run(at(6))
    assert table_job.target.next_dates(at(6))[0] == march(24)


def test_stale_temporary_directory_does_not_block_snapshot(table_job):
    key = SETTINGS.snapshot_key(at(6))
    Path(table_job.target.folder, key, "_temporary").mkdir(parents=True)
    assert table_job.run(at(6)).snapshot_key == key
    assert table_job.target.read_snapshot(key).count() == 3


def test_dates_without_files_are_recorded_without_a_snapshot(file_job):
    job = file_job({}, replace(SETTINGS, required_columns=("ISIN",)))
    run = job.run(at(6))
    assert run.snapshot_key is None
    assert job.target.ledger.lines().count() == 3


def test_required_column_must_appear_in_at_least_one_file_header(file_job):
    settings = replace(SETTINGS, required_columns=("ISIN", "Currency"))
    job = file_job(FILES, settings)
    with pytest.raises(MissingColumnsError, match="Currency"):
        job.run(at(6))
    assert not list_files_recursively(job.target.folder)

    assert (
        file_job({"2022-03-22/empty.csv": "Currency\n"}, settings)
        .run(at(6))
        .snapshot_key
    )


def test_late_and_corrected_files_are_restated_once(file_job):
    job = file_job(
        {
            **FILES,
            "2022-03-22/faulty.csv": make_bar_csv(march(22), {"C": "halted", "D": 1.0}),
        }
    )
    job.run(at(6))
    assert job.target.quarantine.read().count() == 1

    corrected_files = {
        "2022-03-22/faulty.csv": make_bar_csv(march(22), {"A": 4.0, "C": 2.0}, "17:00")
    }
    job = file_job(corrected_files, uploaded=at(9))
    run = job.restate_late_files(job.source.bucket.listing(), at(8))

    assert sorted_table_rows(
        run.changes.select("isin", "trade_date", "change_prev_close_pct", "action")
    ) == [
        ("A", march(22), -50.0, "updated"),
        ("A", march(23), 25.0, "updated"),
        ("C", march(22), None, "inserted"),
        ("D", march(22), None, "deleted"),
    ]
    assert job.target.report.read().filter("isin = 'D'").isEmpty()
    assert job.target.quarantine.read().isEmpty()
    assert job.restate_late_files(job.source.bucket.listing(), at(10)).dates == ()


def test_source_columns_and_outputs_use_configured_names(file_job):
    settings = replace(
        SETTINGS,
        source_names={"isin": "Code", "start_price": "Px.First"},
        output_names={"isin": "ISIN", "change_prev_close_pct": "change.prev_%"},
        snapshot_prefix="out/daily_",
        time_pattern="%Y-%m-%d %H:%M",
        file_format="csv",
    )
    job = file_job({"2022-03-22.csv": "Date,Px.First,Code\n2022-03-22,3,A\n"}, settings)
    run = job.run(at(6))

    assert (
        job.target.snapshot_keys()
        == [run.snapshot_key]
        == ["out/daily_2023-03-27 06:00.csv"]
    )
    snapshot_df = job.target.read_snapshot(run.snapshot_key)
    assert (snapshot_df.columns[0], snapshot_df.columns[-1]) == (
        "ISIN",
        "change.prev_%",
    )
    assert sorted_table_rows(snapshot_df) == [
        ("A", march(22), 3.0, 3.0, None, None, 0, None)
    ]


def test_source_table_requires_all_mapped_columns(table_job):
    with pytest.raises(MissingColumnsError, match="Code"):
        table_job.source.bars(replace(SETTINGS, source_names={"isin": "Code"}))
