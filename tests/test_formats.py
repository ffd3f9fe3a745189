"""Test writing tables, reading external CSV files, and the date-partitioned table."""

import csv
import math
import re
import shutil
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st

from barlake.errors import UnknownFormatError
from barlake.jobs.compaction import CorrectedBars, compact_ledger_lines
from barlake.plans.reports import ordered_report
from barlake.sources.buckets import TableBucket
from barlake.sources.date_table import DateTable
from barlake.sources.formats import read_by_extension, write_by_extension
from barlake.sources.inference import union_files_by_name
from barlake.sources.tables import create_local_dataframe, read_table
from tests.awkward_tables import BOM
from tests.builders import march, write_files
from tests.comparison import assert_same_table, sorted_table_rows

edge_case_text = st.one_of(
    st.text(min_size=1), st.text(f' ,"\\\r\n\t#\0a{BOM}', min_size=1)
)
any_row = st.tuples(
    edge_case_text,
    st.floats(allow_nan=False),
    st.integers(-(2**63), 2**63 - 1),
    st.dates(),
    edge_case_text,
)


@given(st.lists(any_row, min_size=40))
def test_csv_round_trip(spark, tmp_path_factory, rows):
    df = create_local_dataframe(
        spark, "a string, b double, c bigint, d date, e string", [*rows, (None,) * 5]
    )
    path = str(tmp_path_factory.mktemp("csv") / "table.csv")
    write_by_extension(df, path)
    assert sorted_table_rows(
        read_by_extension(spark, path, df.schema)
    ) == sorted_table_rows(df)


def test_single_column_csv_preserves_rows_with_missing_values(spark, tmp_path):
    path = str(tmp_path / "table.csv")
    write_by_extension(
        create_local_dataframe(spark, "a double", [(None,), (math.nan,), (1.0,)]), path
    )
    assert sorted_table_rows(read_by_extension(spark, path, "a double")) == [
        (1.0,),
        (None,),
        (None,),
    ]


@pytest.mark.parametrize(
    "key", ["report", "report.json", "report.CSV", "report.csv.gz"]
)
def test_unknown_extension_raises_and_writes_nothing(spark, tmp_path, key):
    with pytest.raises(UnknownFormatError):
        write_by_extension(spark.range(1), str(tmp_path / key))
    assert not list(tmp_path.iterdir())


def test_ordered_report_row_order_follows_file_name_order(spark, awkward_dir, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    files = sorted(ordered_report(spark, awkward_dir).inputFiles())
    row_numbers = [
        row.row_no for file in files for row in spark.read.parquet(file).collect()
    ]
    assert len(files) > 1
    assert row_numbers == list(range(1, len(row_numbers) + 1))


def reference_records(text: str, separator: str) -> list[dict]:
    """Parse well-formed lines with Python's csv module into dicts keyed by column name, omitting missing values."""
    lines = [line for line in re.split("\r?\n", text.removeprefix(BOM)) if line]
    records = []
    for line in lines:
        try:
            fields = next(
                csv.reader([line.replace("\r", "\0")], delimiter=separator, strict=True)
            )
        except csv.Error:
            continue
        records.append([field.replace("\0", "\r") for field in fields])
    header = [
        f"{name}.1" if name in raw_header[:i] else name
        for raw_header in records[:1]
        for i, name in enumerate(raw_header)
    ]
    rows = [
        dict(zip(header, fields))
        for fields in records[1:]
        if len(fields) <= len(header)
    ]
    return [
        {
            name: value
            for name, value in row.items()
            if value not in ("", "NA", "NaN", "null")
        }
        for row in rows
    ]


def try_convert(convert, text):
    try:
        return convert(text)
    except (TypeError, ValueError):
        return None


def test_union_has_writable_column_names_and_excludes_unrelated_files(spark, tmp_path):
    note_files = [(f"note {i}", f"Notice {i}\ntext") for i in range(2_500)]
    bars_file = (
        "bars",
        "ISIN,isin,ISIN,object_key\n"
        + "A,b,C,1\n" * 10
        + "A,b,C,word\nISIN,isin,ISIN,object_key\n,,,,",
    )
    lines_df = TableBucket(
        create_local_dataframe(
            spark, "object_key string, csv_text string", [bars_file, *note_files]
        )
    ).lines([""], True)
    combined_df, rejected_df = union_files_by_name(lines_df, ["ISIN"])
    combined_df.write.parquet(str(tmp_path / "combined"))
    assert combined_df.columns == [
        "object_key",
        "ISIN",
        "isin.2",
        "ISIN.1",
        "object_key.1",
    ]
    assert sorted_table_rows(combined_df) == [("bars", "A", "b", "C", 1)] * 10
    reason_counts = dict(sorted_table_rows(rejected_df.groupBy("reason").count()))
    assert reason_counts == {
        "bad_shape": 1,
        "bad_value": 1,
        "foreign_file": 2_500,
        "repeated_header": 1,
    }


def test_upsert_interrupted_during_partition_swap_loses_no_data(
    spark, tmp_path, monkeypatch
):
    table = DateTable(
        spark, str(tmp_path / "table"), "trade_date date, key int, version int"
    )

    def upsert(*rows):
        table.upsert(
            create_local_dataframe(spark, table.schema, rows),
            ["trade_date", "key"],
            "version",
        )

    def delete_partition_and_fail(*_):
        shutil.rmtree(tmp_path / "table" / "trade_date=2022-03-01")
        raise OSError("lost between removing the old files and moving in the new")

    upsert((march(1), 1, 1), (march(1), 2, 1), (march(2), 1, 1))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost between"):
        patch.setattr(DateTable, "_write", delete_partition_and_fail)
        upsert((march(1), 2, 2))
    for _ in range(2):
        upsert((march(2), 1, 3))
    assert sorted_table_rows(table.read()) == [
        (march(1), 1, 1),
        (march(1), 2, 2),
        (march(2), 1, 3),
    ]


def test_date_table_overwrites_and_clears_only_specified_partitions(spark, tmp_path):
    table = DateTable(spark, str(tmp_path / "t {1}"), "trade_date date, n int")
    assert not table.is_complete() and table.read().isEmpty()

    table.replace_all(
        create_local_dataframe(
            spark,
            table.schema,
            [(march(1), 1), (march(2), 1), (march(3), 1), (None, 1)],
        )
    )
    table.replace_dates(
        create_local_dataframe(spark, table.schema, [(march(2), 2)]),
        also_empty=[march(2), march(3), march(4)],
    )

    assert table.is_complete()
    assert sorted_table_rows(table.read()) == [(march(1), 1), (march(2), 2), (None, 1)]
    assert sorted_table_rows(table.read([None, march(9)])) == [(None, 1)]
    assert table.read([]).isEmpty()


def test_date_table_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    table = DateTable(
        spark, write_files(tmp_path, {"notes.txt": "keep"}), "trade_date date, n int"
    )
    with pytest.raises(FileExistsError, match="notes.txt"):
        table.replace_all(create_local_dataframe(spark, table.schema))
    assert (tmp_path / "notes.txt").exists()


def test_correction_upserts_are_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    bars_df = read_table(spark, awkward_dir, "price_bars").filter(
        "trade_date < '2022-03-15' OR trade_date IS NULL"
    )
    single_batch, incremental = (
        CorrectedBars(spark, str(tmp_path / name)) for name in ("once", "pieces")
    )
    single_batch.upsert(bars_df)
    for batch_id in (1, 0, 1):
        incremental.upsert(
            bars_df.filter(f"pmod(hash(received_at, start_price), 2) = {batch_id}")
        )

    assert_same_table(incremental.table.read(), single_batch.table.read())
    null_key_df = bars_df.filter(
        "security_id IS NULL OR trade_date IS NULL OR trade_time IS NULL"
    )
    assert_same_table(spark.read.parquet(single_batch.quarantine_path), null_key_df)


def test_ledger_compaction_accounts_for_every_line(spark, awkward_dir, tmp_path):
    lines_df = read_table(spark, awkward_dir, "job_ledgers")
    valid_count = sum(
        row.entries
        for row in compact_ledger_lines(lines_df, "meta_key", str(tmp_path)).collect()
    )
    assert (
        0
        < spark.read.parquet(str(tmp_path / "quarantine.parquet")).count()
        == lines_df.count() - valid_count
    )
