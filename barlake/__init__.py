"""Daily price reports, ledgers and market analytics over one-minute bars, on Spark."""

from barlake.jobs.extract import FileBars, TableBars
from barlake.jobs.report_job import ReportJob
from barlake.jobs.settings import ReportSettings
from barlake.jobs.target import ReportTarget
from barlake.operators.report import price_report
from barlake.session import build_session
from barlake.sources.buckets import FolderBucket, TableBucket

__version__ = "0.1.0"

__all__ = [
    "FileBars",
    "FolderBucket",
    "ReportJob",
    "ReportSettings",
    "ReportTarget",
    "TableBars",
    "TableBucket",
    "build_session",
    "price_report",
]
