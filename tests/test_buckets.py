"""Test listing and reading files from folder-backed and table-backed buckets."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, spark_partition_id

from barlake.sources.bar_files import read_bar_lines
from barlake.sources.buckets import FolderBucket, TableBucket, list_by_prefix
from barlake.sources.lines import LONG_FILE_BYTES
from barlake.sources.tables import create_local_dataframe, read_table
from tests.builders import make_bar_csv, march, write_files
from tests.comparison import sorted_table_rows

PREFIXES = [
    [""],
    ["2022-03-22/", "2022-03-2", "2022-03-23/deep er/", "2022-03-24x/[e]{", "backup/"],
]


@pytest.fixture(scope="module")
def packed(spark, awkward_dir):
    return TableBucket(read_table(spark, awkward_dir, "source_files"))


@pytest.fixture(scope="module")
def root(packed, tmp_path_factory):
    texts = dict(sorted_table_rows(packed.files.select("object_key", "csv_text")))
    return write_files(tmp_path_factory.mktemp("bucket") / "odd [name] 100%", texts)


@pytest.mark.parametrize("prefixes", PREFIXES)
def test_folder_and_table_buckets_list_same_files(spark, packed, root, prefixes):
    listing = sorted_table_rows(list_by_prefix(FolderBucket(spark, root), prefixes))
    assert listing == sorted_table_rows(list_by_prefix(packed, prefixes))
    assert any(size == 0 for _, _, size in listing)


@pytest.mark.parametrize("prefixes", PREFIXES)
def test_folder_and_table_buckets_return_same_lines(spark, packed, root, prefixes):
    assert sorted_table_rows(
        FolderBucket(spark, root).lines(prefixes)
    ) == sorted_table_rows(packed.lines(prefixes))


@pytest.mark.parametrize("mark_headers", [False, True])
def test_files_split_across_tasks_preserve_headers_and_line_numbers(
    spark, packed, root, mark_headers
):
    lines_df = FolderBucket(spark, root, block_bytes=300 if mark_headers else 29).lines(
        ["2022-03-2"], mark_headers
    )
    assert sorted_table_rows(lines_df) == sorted_table_rows(
        packed.lines(["2022-03-2"], mark_headers)
    )


@pytest.mark.parametrize("partitions", [1, 100])
def test_table_bucket_splits_large_file_across_tasks_without_losing_lines(
    spark, partitions
):
    line_count = LONG_FILE_BYTES // 5
    texts = [("long", "\n".join(map(str, range(1, line_count + 1)))), ("short", "1\n2")]
    files_df = create_local_dataframe(
        spark, "object_key string, csv_text string", texts
    ).repartition(partitions)
    lines_df = TableBucket(files_df).lines().withColumn("task", spark_partition_id())
    aggregates = (
        count_if(col("line_text") == col("line_no")),
        F.sum("line_no"),
        count_distinct("task") > 1,
    )
    expected = [
        ("long", line_count - 1, sum(range(2, line_count + 1)), True),
        ("short", 1, 2, False),
    ]
    assert (
        sorted_table_rows(lines_df.groupBy("object_key").agg(*aggregates)) == expected
    )


def test_keys_that_are_invalid_paths_are_listed_unchanged(spark):
    keys = [
        "2022-03-22",
        "2022-03-22/",
        "2022-03-22//a.csv",
        "2022-03-22/a.csv",
        "2022-03-22/" + "x" * 300,
    ]
    schema = "object_key string, last_modified timestamp_ntz, csv_text string"
    bucket = TableBucket(
        create_local_dataframe(spark, schema, [(key, None, "é") for key in keys])
    )
    assert sorted_table_rows(list_by_prefix(bucket, ["2022"])) == [
        ("2022", key, 2) for key in keys
    ]


@pytest.mark.parametrize("prefixes", [[], ["missing/"]])
def test_unmatched_prefixes_return_no_rows(spark, packed, root, tmp_path, prefixes):
    for bucket in (
        packed,
        FolderBucket(spark, root),
        FolderBucket(spark, str(tmp_path / "absent")),
    ):
        assert bucket.listing(prefixes).isEmpty()
        assert bucket.lines(prefixes).isEmpty()


def test_accesses_only_files_for_requested_dates(spark, tmp_path):
    keys = [
        "2022-03-22/a.csv",
        "2022-03-22/sub/b.csv",
        "2022-03-22_c.csv",
        "2022-03-23/d.csv",
        "old/2022-03-22/e.csv",
    ]
    root = write_files(
        tmp_path, dict.fromkeys(keys, make_bar_csv(march(22), {"A": 1.0}))
    )
    for broken_link in ("2022-03-23/f.csv", "2022-03-24_g.csv", "old/2022-03-22/h.csv"):
        (tmp_path / broken_link).symlink_to(tmp_path / "nowhere")
    parsed_df = read_bar_lines(FolderBucket(spark, root), [march(22), march(26)])
    assert sorted_table_rows(parsed_df.select("object_key")) == list(zip(keys[:3]))
