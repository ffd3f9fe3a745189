"""Test reading externally produced files: hand-edited CSV and legacy reports. All test data is synthetic."""

import csv
import io
import math
import re
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barlake import ReportSettings, ReportTarget
from barlake.errors import MissingColumnsError
from barlake.jobs.legacy_import import import_reports
from barlake.schemas import DESCRIBED_BAR_HEADERS, REPORT_SCHEMA
from barlake.sources.edited_files import (
    DEFAULT_MISSING_VALUES,
    select_valid_records,
    parse_edited_files,
    select_rejected_records,
)
from barlake.sources.snapshots import LEGACY_COLUMNS
from barlake.sources.tables import create_local_dataframe
from tests.awkward_tables import BOM
from tests.builders import march
from tests.comparison import sorted_table_rows

DECIMAL_PARSER = (r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", float)
PARSERS = {
    "Date": (r"\d{4}-\d\d-\d\d", date.fromisoformat),
    "TradedVolume": (r"[+-]?\d{1,18}", int),
}
FILES_SCHEMA = "object_key string, csv_text string"


def reference_bars(key: str, text: str) -> list[tuple]:
    def parse_field(name, field):
        pattern, convert = (
            DECIMAL_PARSER
            if name.endswith("Price")
            else PARSERS.get(name, ("(?s).*", str))
        )
        return (
            None
            if field in (None, "", *DEFAULT_MISSING_VALUES)
            else convert(re.fullmatch(pattern, field)[0])
        )

    # Mask lone CRs, which csv.reader treats as line ends. Dropping the sentinel line also drops any unclosed record.
    source = io.StringIO(
        re.sub("\r(?!\n)", "\1", text.removeprefix(BOM)) + "\nlast", newline=""
    )
    records = [
        [field.replace("\1", "\r") for field in record]
        for record in csv.reader(source)
        if record
    ][:-1]
    bars = []
    for record_no, fields in enumerate(records):
        if (
            "ISIN" in records[0]
            and fields != records[0]
            and len(fields) <= len(records[0])
        ):
            row = dict(reversed(list(zip(records[0], fields))))
            try:
                bars.append(
                    (
                        key,
                        record_no,
                        *[
                            parse_field(name, row.get(name))
                            for name in DESCRIBED_BAR_HEADERS.values()
                        ],
                    )
                )
            except (TypeError, ValueError):
                continue
    return bars


def test_rejected_records_include_record_number_and_reason(spark):
    text = (
        'ISIN,MinPrice\n\n"a\r\n\n""b"c"",none\nISIN,MinPrice\nA,1,\nA,NA\nA,"open\nB,1'
    )
    files_df = create_local_dataframe(
        spark,
        FILES_SCHEMA,
        [("bars", text), ("note", "Dear all,\nhello"), ("empty", "")],
    )
    parsed_df = parse_edited_files(files_df, missing_values=["none"])
    assert sorted_table_rows(
        select_valid_records(parsed_df).select("record_no", "isin", "min_price")
    ) == [(1, 'a\r\n\n"bc""', None)]
    assert sorted_table_rows(select_rejected_records(parsed_df)) == [
        ("bars", 2, "repeated_header", "ISIN,MinPrice"),
        ("bars", 3, "surplus_fields", "A,1,"),
        ("bars", 4, "bad_min_price", "A,NA"),
        ("bars", 5, "unclosed_quote", 'A,"open\nB,1'),
        ("empty", 0, "foreign_file", ""),
        ("note", 0, "foreign_file", "Dear all,"),
    ]


def test_large_edited_file_and_long_field_are_not_truncated(spark):
    isins = [f"{i}\n" for i in range(1, 10_000)] + ['a"\n' * 300_000]
    text = "\n".join(["ISIN", *['"' + isin.replace('"', '""') + '"' for isin in isins]])
    parsed_df = parse_edited_files(
        create_local_dataframe(spark, FILES_SCHEMA, [("long", text)])
    )
    assert sorted_table_rows(parsed_df.select("record_no", "isin")) == list(
        enumerate(isins, start=1)
    )


def write_legacy_report(directory, name, volume, columns=LEGACY_COLUMNS):
    row = dict(
        zip(
            LEGACY_COLUMNS,
            ["A", "2022-03-22", 1.005, None, 3.0, 4.0, volume, math.inf],
            strict=True,
        )
    )
    directory.mkdir(exist_ok=True)
    pq.write_table(pa.Table.from_pylist([row]).select(columns), directory / name)


def test_legacy_import_preserves_values_and_is_idempotent(spark, tmp_path):
    legacy_dir = tmp_path / "old"
    keys = [
        "daily_report_20230326_023000.parquet",
        "daily_report_20230327_163006.parquet",
    ]
    for name, volume in zip(
        [*keys, "daily_report_20230230_000000.parquet", "notes.parquet"],
        [2**40, 7.0, 1, 1],
    ):
        write_legacy_report(legacy_dir, name, volume)
    original_files = {path: path.read_bytes() for path in legacy_dir.iterdir()}

    for _ in range(2):
        assert sorted_table_rows(
            import_reports(spark, str(legacy_dir), str(tmp_path / "table")).read()
        ) == [
            (
                keys[0],
                datetime(2023, 3, 26, 2, 30),
                "A",
                march(22),
                1.005,
                None,
                3.0,
                4.0,
                2**40,
                math.inf,
            ),
            (
                keys[1],
                datetime(2023, 3, 27, 16, 30, 6),
                "A",
                march(22),
                1.005,
                None,
                3.0,
                4.0,
                7,
                math.inf,
            ),
        ]
    assert {path: path.read_bytes() for path in legacy_dir.iterdir()} == original_files


def test_legacy_report_with_missing_column_is_rejected(spark, tmp_path):
    write_legacy_report(
        tmp_path / "old",
        "daily_report_20230327_163006.parquet",
        1,
        LEGACY_COLUMNS[:4] + LEGACY_COLUMNS[5:],
    )
    with pytest.raises(MissingColumnsError, match="minimun_price_eur"):
        import_reports(spark, str(tmp_path / "old"), str(tmp_path / "table"))
    assert not (tmp_path / "table").exists()


def test_target_reads_both_legacy_reports_and_native_snapshots(spark, tmp_path):
    target = ReportTarget(
        spark, str(tmp_path), ReportSettings(march(22), snapshot_prefix="out/daily_")
    )
    write_legacy_report(tmp_path / "out", "daily_20230327_163006.parquet", 5.0)
    report_df = create_local_dataframe(
        spark, REPORT_SCHEMA, [("B", march(23), *[1.0] * 4, 6, None)]
    )
    target.write_snapshot(report_df, datetime(2023, 4, 1))
    snapshots_df = target.read_snapshots(target.snapshot_keys())
    assert sorted_table_rows(
        snapshots_df.select("snapshot_key", "isin", "trade_date", "traded_volume")
    ) == [
        ("out/daily_20230327_163006.parquet", "A", march(22), 5),
        ("out/daily_20230401_000000.parquet", "B", march(23), 6),
    ]
