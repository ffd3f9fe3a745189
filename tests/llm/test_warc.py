"""Test that WARC archives round-trip exactly and are readable by the standard library. All pages are synthetic."""

import base64
import gzip
import hashlib
import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PythonException

from barlake.llm import queries, warc
from barlake.llm.warc import ArchiveLayout, read_archive, read_manifest, write_archive
from barlake.sources.tables import create_local_dataframe, read_table
from tests.comparison import sort_rows, sorted_table_rows
from tests.llm.corpus import generate_prose, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"
FIXED_TIMESTAMP = datetime(2024, 2, 29, 12, 30)
LAYOUT = ArchiveLayout(file_bytes=6_000, least_shards=4)
RECORD_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def expected_records(pages, min_revisit_bytes: int = 0) -> list[tuple]:
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    original_ids = {payloads[page_id]: page_id for page_id in sorted(payloads)}

    def build_record(page_id, payload):
        is_revisit = (
            original_ids[payload] != page_id and len(payload) >= min_revisit_bytes
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            len(payload),
            digest,
            *(("revisit", original_ids[payload]) if is_revisit else ("response", None)),
        )

    return sort_rows(build_record(*item) for item in payloads.items())


def files_in(directory) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes()
        for path in sorted(Path(directory).glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(0)
    edge_cases = [
        None,
        "",
        None,
        "é😀\0",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
        generate_prose(rng, 12_000),
    ]
    bodies = edge_cases + [
        rng.choice(["<p>common</p>", generate_prose(rng), generate_prose(rng)])
        for _ in range(200)
    ]
    urls = [None, "", "http://example.org/a b\r\nX: y", "http://example.org/é"]
    urls += [f"http://example.org/{rng.randrange(150)}" for _ in bodies]
    return list(zip(range(-20, 300), urls, bodies, strict=False))


@pytest.fixture(scope="module")
def archive(spark, pages, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("warc") / "odd name [1]")
    write_archive(
        create_local_dataframe(spark, SCHEMA, pages),
        archive_dir,
        FIXED_TIMESTAMP,
        LAYOUT,
    )
    return archive_dir


def test_round_trip_preserves_every_page(spark, pages, archive):
    records = {row.record_id: row for row in read_archive(spark, archive).collect()}
    assert sort_rows(
        tuple(row[name] for name in RECORD_COLUMNS) for row in records.values()
    ) == expected_records(pages)
    payloads = {
        row.page_id: records[row.refers_to_record or row.record_id].payload
        for row in records.values()
    }
    assert payloads == {page_id: (html or "").encode() for page_id, _, html in pages}
    assert {"about:blank", "http://example.org/a%20b%0D%0AX:%20y"} < {
        row.url for row in records.values()
    }


def test_files_are_sorted_rolled_by_compressed_size_and_seekable(spark, archive):
    files = files_in(archive)
    records = read_archive(spark, archive).orderBy("file", "offset").collect()
    sort_keys = [
        (row.url, row.page_id)
        for row in records
        if row.url[-1].isdigit() and "%" not in row.url
    ]
    assert sort_keys == sorted(sort_keys)
    for row in records:
        header, _, body = gzip.decompress(
            files[row.file][row.offset : row.offset + row.length]
        ).partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"WARC-Date: 2024-02-29T12:30:00Z" in header
        )
        assert header.endswith(b"Content-Length: %d" % (len(body) - 4))

    manifest = {
        (row.shard, row.part): row for row in read_manifest(spark, archive).collect()
    }
    first_record_lengths = {row.file: row.length for row in records if row.offset == 0}
    assert {row.file: row.n_bytes for row in manifest.values()} == {
        name: len(data) for name, data in files.items()
    }
    assert {shard for shard, _ in manifest} == {0, 1, 2, 3}
    for (shard, part), row in manifest.items():
        assert row.n_bytes <= LAYOUT.file_bytes or row.n_records == 1
        if next_part := manifest.get((shard, part + 1)):
            assert (
                row.n_bytes + first_record_lengths[next_part.file] > LAYOUT.file_bytes
            )


def test_rerun_after_failure_is_byte_identical_regardless_of_input_order(
    spark, pages, archive, tmp_path, monkeypatch
):
    df = create_local_dataframe(spark, SCHEMA, pages[::-1] + pages[:30]).repartition(7)
    df = with_conflicting_columns(df, "payload", "shard", "original")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(warc, "rename", lambda *_: 1 / 0)
        write_archive(df, str(tmp_path), FIXED_TIMESTAMP, LAYOUT)
    with pytest.raises(AnalysisException):
        read_archive(spark, str(tmp_path))
    write_archive(df, str(tmp_path), FIXED_TIMESTAMP, LAYOUT)
    assert files_in(tmp_path) == files_in(archive) and not list(tmp_path.glob("*.open"))
    with pytest.raises(FileExistsError):
        write_archive(df, str(tmp_path), FIXED_TIMESTAMP, LAYOUT)


def test_small_payloads_null_ids_and_duplicate_ids(spark, tmp_path):
    pages = [
        (1, "a", "x"),
        (2, "b", "x"),
        (None, "c", "long"),
        (3, "d", "long"),
        (3, "e", "long"),
    ]
    write_archive(
        create_local_dataframe(spark, SCHEMA, pages),
        str(tmp_path),
        FIXED_TIMESTAMP,
        least_revisit_bytes=2,
    )
    actual = sorted_table_rows(
        read_archive(spark, str(tmp_path)).select("url", "page_id", "refers_to")
    )
    assert actual == [
        ("a", 1, None),
        ("b", 2, None),
        ("c", None, 3),
        ("d", 3, 3),
        ("e", 3, None),
    ]

    # Simulate corruption: a flipped bit, a truncated record and an empty file.
    name, data = next(iter(files_in(tmp_path).items()))
    for corrupted in (data[:40] + bytes([data[40] ^ 1]) + data[41:], data[:-9], b""):
        (tmp_path / name).write_bytes(corrupted)
        with pytest.raises(PythonException, match="DamagedArchiveError"):
            read_archive(spark, str(tmp_path)).collect()


def test_round_trip_query_returns_a_record_per_page(spark, sample_dir):
    expected = expected_records(
        sorted_table_rows(read_table(spark, sample_dir, "pages"))
    )
    assert (
        sorted_table_rows(
            queries.warc_round_trip(spark, sample_dir).select(*RECORD_COLUMNS)
        )
        == expected
    )
