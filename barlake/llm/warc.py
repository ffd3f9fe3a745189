"""Write web pages to WARC archives and read them back.

Output is deterministic: the same pages produce byte-identical files regardless of order or partitioning. Records are
sorted by URL and sharded at boundaries taken from a hash-based sample, because Spark's range partitioner samples
randomly. Each shard is written by one task, which rolls over to a new file before exceeding the size limit.

Each file is written under a unique temporary name and renamed once complete. The final name includes its checksum,
so task retries are idempotent. The manifest is renamed into place last, which commits the archive: readers only open
the files it lists, so they never see orphaned files from failed attempts.
"""

import hashlib
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    lpad,
    pmod,
    sha2,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barlake.llm.batches import encode_utf8
from barlake.llm.warc_records import (
    Capture,
    DamagedArchiveError,
    decode,
    encode,
    iter_gzip_members,
)
from barlake.operators.skew import salted_join
from barlake.sources.storage import as_uri, join_path, literal_glob, rename
from barlake.workspace import stage_table

MANIFEST = "manifest"
MANIFEST_SCHEMA = "file string, shard int, part int, n_records long, n_bytes long, sha256 string, first_url string"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, date string, refers_to long, "
    "refers_to_record string, payload_bytes long, payload_digest string, payload binary, "
    "file string, offset long, length long"
)

_MAX_SHARDS = 20_000
_SAMPLES_PER_SHARD = 16
_HEADER_BYTES = 500
_BATCH_ROWS = 256
_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class ArchiveLayout:
    """Shard and file sizing for an archive.

    A file holds at most ``file_bytes`` compressed bytes, unless it contains a single record. Each shard targets
    ``shard_bytes`` uncompressed bytes, with the target shard count clamped between ``least_shards`` and 20,000.
    """

    file_bytes: int = 1 << 30
    shard_bytes: int = 8 << 30
    least_shards: int = 32
    prefix: str = "pages"


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    layout: ArchiveLayout = ArchiveLayout(),
    least_revisit_bytes: int = 0,
) -> DataFrame:
    """Write one record per distinct (``page_id``, ``url``, ``html``) and return the manifest, one row per file.

    Payloads of at least ``least_revisit_bytes`` are deduplicated: the page with the highest id is written as a response
    and the rest as revisit records, with ties broken by the greatest URL. Null HTML becomes an empty payload, a null URL
    becomes ``about:blank``, and a null id is omitted from the headers and ranks lowest. Other columns are ignored.
    Empty input produces an archive with no files.

    ``folder`` must be reachable from every executor and must not contain a committed archive. A naive ``captured_at``
    is treated as UTC. Payloads are shuffled once and are never partitioned by digest.
    """
    spark = pages.sparkSession
    uri = as_uri(spark, folder)
    fs, root = FileSystem.from_uri(uri)
    if fs.get_file_info(f"{root}/{MANIFEST}").type != FileType.NotFound:
        raise FileExistsError(f"{folder} already holds an archive")
    fs.create_dir(root)
    date = (
        captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    ).strftime("%Y-%m-%dT%H:%M:%SZ")
    schema = to_arrow_schema(StructType.fromDDL(MANIFEST_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(_iter_rows(batches), itemgetter("shard")):
            yield pa.RecordBatch.from_pylist(
                list(_write_shard(uri, layout, shard, _encode_records(rows, date))),
                schema,
            )

    temp_manifest_dir = f"_{MANIFEST}-{uuid.uuid4().hex}"
    manifest = _shard_and_sort(pages, layout, least_revisit_bytes).mapInArrow(
        write_partition, MANIFEST_SCHEMA
    )
    manifest.write.json(join_path(folder, temp_manifest_dir))
    rename(spark, join_path(folder, temp_manifest_dir), join_path(folder, MANIFEST))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, one row per file. Raises if ``folder`` contains no committed archive."""
    return spark.read.json(
        literal_glob(join_path(folder, MANIFEST)), MANIFEST_SCHEMA, mode="FAILFAST"
    )


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read every record of a committed archive, with its file, offset and length for random access.

    Files are streamed. Each record is validated against its digests and each file against the manifest; corruption
    fails the job. If ``payloads`` is false, payloads are still validated but not returned.
    """
    uri = as_uri(spark, folder)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for entry in _iter_rows(batches):
            for record in _read_file(uri, entry):
                buffer.append(record if payloads else record | {"payload": None})
                buffered_bytes += record["payload_bytes"] + _HEADER_BYTES
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    manifest = read_manifest(spark, folder)
    n_files, n_bytes = manifest.agg(count("*"), F.sum("n_bytes")).first()
    n_partitions = min(
        n_files, max(spark.sparkContext.defaultParallelism, (n_bytes or 0) >> 27)
    )
    return manifest.repartition(max(n_partitions, 1)).mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def _shard_and_sort(
    pages: DataFrame, layout: ArchiveLayout, least_revisit_bytes: int
) -> DataFrame:
    """Partition pages by shard and sort by ``key``. Each revisit is preceded by a marker row with its ``original``.

    Markers are computed from digests alone and co-located with their pages by the sort, which avoids joining payloads.
    """
    page_id = col("page_id").cast("long")
    url = col("url").cast("string")
    rows = pages.select(page_id, url, encode_utf8("html").alias("payload")).withColumn(
        "content", sha2("payload", 256)
    )
    sortable_id = coalesce(
        lpad(F.hex(col("page_id").bitwiseXOR(-(2**63))), 16, "0"), lit("")
    )
    rows = rows.withColumn(
        "key", concat_ws("\0", coalesce("url", lit("\0")), sortable_id, "content")
    )
    index = stage_table(
        rows.withColumn("size", F.length("payload")).drop("payload").distinct(),
        "page-index",
    )

    candidates = index.where(col("size") >= least_revisit_bytes)
    by_digest = candidates.groupBy("content")
    originals = by_digest.agg(
        F.max(struct("page_id", "key", "url")).alias("original"),
        count("*").alias("count"),
    )
    originals = stage_table(originals.where(col("count") > 1), "originals")
    markers = salted_join(
        candidates.select("content", "key"),
        originals.drop("count"),
        ["content"],
        "inner",
        originals,
    )
    markers = markers.where(col("key") != col("original.key"))
    markers = markers.select("key", col("original").dropFields("key").alias("original"))

    boundaries = _sample_shard_boundaries(index, layout)
    broadcast_boundaries = pages.sparkSession.sparkContext.broadcast(boundaries)

    @arrow_udf("int")
    def get_shard(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(broadcast_boundaries.value, key) for key in keys.to_pylist()],
            pa.int32(),
        )

    combined = (
        rows.drop("content")
        .unionByName(markers, allowMissingColumns=True)
        .withColumn("shard", get_shard("key"))
    )
    partitioned = combined.repartitionById(len(boundaries) + 1, "shard")
    return partitioned.sortWithinPartitions("key", col("original").isNull())


def _sample_shard_boundaries(index: DataFrame, layout: ArchiveLayout) -> list[str]:
    """Return the start key of every shard except the first, based on a size-weighted sample of pages."""
    record_bytes = col("size").cast("long") + _HEADER_BYTES
    total_bytes = index.agg(F.sum(record_bytes)).first()[0] or 0
    n_shards = min(
        max(-(-total_bytes // layout.shard_bytes), layout.least_shards), _MAX_SHARDS
    )
    n_samples = n_shards * _SAMPLES_PER_SHARD
    # Sample by key hash with probability proportional to size. The limit puts a hard cap on the rows collected.
    sampled = index.where(
        pmod(xxhash64("key"), lit(total_bytes // n_samples + 1)) < record_bytes
    ).select("key")
    sampled_keys = sorted(
        sampled.orderBy(xxhash64("key"), "key")
        .limit(2 * n_samples)
        .toArrow()["key"]
        .to_pylist()
    )
    boundary_indices = {
        len(sampled_keys) * shard // n_shards for shard in range(n_shards)
    } - {0}
    return [sampled_keys[i] for i in sorted(boundary_indices)]


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(start, _BATCH_ROWS).to_pylist()


def _encode_records(rows: Iterable[dict], date: str) -> Iterator[tuple[Capture, bytes]]:
    """Yield one capture and compressed record per key from sorted revisit markers and pages."""
    for _, group in groupby(rows, itemgetter("key")):
        original = None
        for row in group:
            if row["original"]:
                original = Capture(**row["original"])
            else:
                capture = Capture(row["page_id"], row["url"])
                yield capture, encode(capture, row["payload"], date, original)
                break


def _write_shard(
    uri: str,
    layout: ArchiveLayout,
    shard: int,
    records: Iterator[tuple[Capture, bytes]],
) -> Iterator[dict]:
    """Write a shard's records to size-limited files and yield a manifest entry for each file."""
    fs, root = FileSystem.from_uri(uri)
    capture, record = next(records, (None, None))
    part = 0
    while record:
        entry = {
            "shard": shard,
            "part": part,
            "n_records": 0,
            "n_bytes": 0,
            "first_url": capture.target,
        }
        temp_path = f"{root}/_{uuid.uuid4().hex}.open"
        checksum = hashlib.sha256()
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            while record and (
                entry["n_records"] == 0
                or entry["n_bytes"] + len(record) <= layout.file_bytes
            ):
                stream.write(record)
                checksum.update(record)
                entry["n_records"] += 1
                entry["n_bytes"] += len(record)
                capture, record = next(records, (None, None))
        file_name = f"{layout.prefix}-{shard:05d}-{part:05d}-{checksum.hexdigest()[:12]}.warc.gz"
        fs.move(temp_path, f"{root}/{file_name}")
        yield entry | {"file": file_name, "sha256": checksum.hexdigest()}
        part += 1


def _read_file(uri: str, entry: dict) -> Iterator[dict]:
    fs, root = FileSystem.from_uri(uri)
    checksum = hashlib.sha256()
    with fs.open_input_stream(
        f"{root}/{entry['file']}", compression=None, buffer_size=1 << 22
    ) as stream:
        for offset, length, content in iter_gzip_members(stream, checksum):
            yield decode(content)._asdict() | {
                "file": entry["file"],
                "offset": offset,
                "length": length,
            }
    if checksum.hexdigest() != entry["sha256"]:
        raise DamagedArchiveError(
            f"{entry['file']} is damaged: it is not the file that the manifest lists"
        )
