"""Test the command-line interface."""

import json
from pathlib import Path

import pytest

from barlake import cli
from barlake.errors import UnknownFormatError
from barlake.plans.catalog import get_all_queries
from tests.builders import make_bar_csv, march, write_files


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_run_restate_and_rebuild_from_settings_file(spark, tmp_path):
    settings_path = tmp_path / "job.json"
    output_dir = tmp_path / "out"
    target_config = {
        "trg_key": "r",
        "trg_key_date_format": "%Y%m%d",
        "trg_format": "csv",
    }
    settings_path.write_text(
        json.dumps({"src_file_extract_date": "2022-03-22", "target": target_config})
    )
    files = {
        f"{march(day)}.csv": make_bar_csv(march(day), {"A": 1.0})
        for day in (22, 23, 30)
    }
    job_args = [
        str(settings_path),
        "--source",
        write_files(tmp_path / "in", files),
        "--target",
        str(output_dir),
    ]

    cli.main(["run", *job_args, "--run-at", "2023-03-27 06:00"])
    assert spark.read.csv(str(output_dir / "r20230327.csv"), header=True).count() == 2

    # The source files were just written, so their modification times are later than the first run's --run-at.
    cli.main(["restate", *job_args])
    assert len(list(output_dir.glob("r*.csv"))) == 2

    cli.main(["rebuild", *job_args])
    assert spark.read.parquet(str(output_dir / "report")).count() == 3


def test_query_writes_to_output_path(spark, awkward_dir, tmp_path):
    cli.main(
        [
            "query",
            "job_snapshot_keys",
            awkward_dir,
            "--output",
            str(tmp_path / "keys.parquet"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "keys.parquet")).count() == 120


def test_unknown_output_format_raises_before_query_runs():
    with pytest.raises(UnknownFormatError):
        cli.main(["query", "daily_report", "no such folder", "--output", "report.json"])


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == get_all_queries().keys()


def test_example_settings_are_valid():
    pytest.importorskip("yaml")
    assert cli.load_settings(
        Path(__file__).parents[1] / "examples" / "daily_report.yaml"
    ).keep_report_table
