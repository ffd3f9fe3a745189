"""Command-line interface. See ``python -m barlake --help``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

from barlake.jobs.extract import FileBars
from barlake.jobs.report_job import ReportJob
from barlake.jobs.settings import ReportSettings
from barlake.jobs.target import ReportTarget
from barlake.plans.catalog import get_all_queries
from barlake.session import build_session
from barlake.sources.buckets import FolderBucket
from barlake.sources.formats import infer_format, write_by_extension

_JOB_COMMANDS = {
    "run": "publish the report of every date that is due",
    "restate": "process again the dates that got a file after they were processed",
    "rebuild": "recompute the standing report table from all files",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("barlake").setLevel(logging.INFO)
    options.action(options)


def load_settings(path: Path) -> ReportSettings:
    """Load job settings from a JSON file, or from a YAML file if PyYAML is installed."""
    text = path.read_text(encoding="utf-8")
    if path.suffix == ".json":
        return ReportSettings.from_mapping(json.loads(text))
    try:
        import yaml
    except ImportError:
        raise SystemExit(
            f"reading {path} needs PyYAML; install it or write the settings as JSON"
        ) from None
    return ReportSettings.from_mapping(yaml.safe_load(text))


def _run_job(options: argparse.Namespace) -> None:
    settings = load_settings(options.settings)
    spark = build_session()
    bucket = FolderBucket(spark, options.source)
    job = ReportJob(FileBars(bucket), ReportTarget(spark, options.target, settings))
    if options.command == "run":
        job.run(options.run_at)
    elif options.command == "restate":
        job.restate_late_files(bucket.listing(), options.run_at)
    else:
        job.rebuild()


def _run_query(options: argparse.Namespace) -> None:
    if options.output:
        infer_format(options.output)
    result_df = get_all_queries()[options.name](build_session(), options.data_dir)
    if options.output:
        write_by_extension(result_df, options.output, mode="errorifexists")
    else:
        result_df.show(truncate=False)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in get_all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barlake", description="Daily price reports from one-minute bars."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    now = datetime.now(UTC).replace(tzinfo=None)

    for name, help_text in _JOB_COMMANDS.items():
        job_parser = subparsers.add_parser(name, help=help_text)
        job_parser.add_argument(
            "settings", type=Path, help="the job's settings, as JSON or YAML"
        )
        job_parser.add_argument(
            "--source", required=True, help="folder or URI of the CSV files"
        )
        job_parser.add_argument(
            "--target",
            required=True,
            help="folder or URI of the snapshots, ledger and tables",
        )
        job_parser.add_argument(
            "--run-at",
            type=datetime.fromisoformat,
            default=now,
            help="the run's time (now, in UTC)",
        )
        job_parser.set_defaults(action=_run_job)

    query_parser = subparsers.add_parser(
        "query", help="run one ready-made query over a folder of tables"
    )
    query_parser.add_argument("name", choices=get_all_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output",
        help="a new path ending in .csv or .parquet; without it the first rows are shown",
    )
    query_parser.set_defaults(action=_run_query)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        action=_list_queries
    )
    return parser
