"""List and read files on the executors.

Spark's built-in sources skip empty files and names starting with ``_`` or ``.``, fail on colons, and hold the file
listing in a single process. This module uses Arrow file systems inside tasks instead, with credentials from the
executors' environment. The task functions are nested and use nothing else from this package, so it does not need to be
installed on executors.
"""

import os
from collections.abc import Collection, Iterator
from datetime import UTC, datetime
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, lit, sequence

from barlake.sources import storage
from barlake.sources.tables import create_local_dataframe

LISTING_SCHEMA = "object_key string, last_modified timestamp_ntz, size_bytes bigint"

# Folders at this depth below the root are distributed across tasks; each task lists its folders recursively.
_SHARED_LEVELS = 2
_MAX_ENTRIES_PER_BATCH = 10_000
_MAX_BYTES_PER_BATCH = 16 << 20
_BYTES_PER_TASK = 128 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 64 << 10


def list_objects(
    spark: SparkSession, root: str, prefixes: Collection[str]
) -> DataFrame:
    """List the ``object_key``, ``last_modified`` (UTC) and ``size_bytes`` of the files matching the prefixes.

    No files are opened, and folders that cannot match a prefix are pruned. Tasks emit entries in bounded batches.
    Local folders are also scanned lazily; for an object store, Arrow loads one folder's listing at a time.
    """
    file_system, base_path = _resolve_filesystem(spark, root)
    key_prefixes = tuple(prefixes)
    schema = f"{LISTING_SCHEMA}, is_folder boolean"

    def can_match_prefix(key: str) -> bool:
        return key.startswith(key_prefixes) or any(
            prefix.startswith(key + "/") for prefix in key_prefixes
        )

    def list_local(folder: str) -> Iterator[tuple]:
        with os.scandir(base_path + folder) as dir_entries:
            for entry in dir_entries:
                if can_match_prefix(key := folder + entry.name):
                    status = entry.stat()
                    yield key, datetime.fromtimestamp(
                        status.st_mtime, UTC
                    ), status.st_size, entry.is_dir()

    def list_remote(folder: str) -> Iterator[tuple]:
        for info in file_system.get_file_info(fs.FileSelector(base_path + folder)):
            if can_match_prefix(key := info.path.removeprefix(base_path)):
                yield key, info.mtime, info.size, not info.is_file

    def list_entries(folder: str, recursive: bool) -> Iterator[dict]:
        if file_system.get_file_info(base_path + folder).type == fs.FileType.NotFound:
            return
        for key, modified, size, is_folder in (
            list_local if file_system.type_name == "local" else list_remote
        )(folder):
            if is_folder and recursive:
                yield from list_entries(key + "/", recursive)
            elif is_folder:
                yield {"object_key": key + "/", "is_folder": True}
            elif key.startswith(key_prefixes):
                modified = modified.replace(tzinfo=None)
                yield {
                    "object_key": key,
                    "last_modified": modified,
                    "size_bytes": size,
                    "is_folder": False,
                }

    def make_listing_fn(recursive: bool):
        def list_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                is_folder = batch["is_folder"].to_numpy(zero_copy_only=False)
                yield batch.filter(~is_folder)
                folders = batch["object_key"].filter(is_folder).to_pylist()
                entries = (
                    entry
                    for folder in folders
                    for entry in list_entries(folder, recursive)
                )
                while chunk := list(islice(entries, _MAX_ENTRIES_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(chunk, batch.schema)

        return list_partition

    listing = create_local_dataframe(spark, schema, [("", None, None, True)])
    for _ in range(_SHARED_LEVELS):
        listing = listing.mapInArrow(make_listing_fn(recursive=False), schema)
        listing = listing.repartition(
            spark.sparkContext.defaultParallelism, "object_key"
        )
    return listing.mapInArrow(make_listing_fn(recursive=True), schema).drop("is_folder")


def read_whole_files(listing: DataFrame, root: str) -> DataFrame:
    """Return ``object_key`` and ``content`` for each file in a materialized listing. Unreadable files fail the job."""
    file_system, base_path = _resolve_filesystem(listing.sparkSession, root)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for key in (
            key for batch in batches for key in batch["object_key"].to_pylist()
        ):
            with file_system.open_input_stream(
                base_path + key, compression=None
            ) as stream:
                buffer.append({"object_key": key, "content": stream.read()})
            n_bytes += len(buffer[-1]["content"]) + _OPEN_COST_BYTES
            if n_bytes >= _MAX_BYTES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    return _repartition_by_size(listing, col("size_bytes"), "object_key").mapInArrow(
        read_partition, "object_key string, content binary"
    )


def read_blocks(listing: DataFrame, root: str, block_bytes: int) -> DataFrame:
    """Read the files in a materialized listing as blocks: ``object_key``, the byte offset ``block`` and ``content``.

    Each block contains the complete lines that start in its byte range, without the trailing line feed.
    """
    file_system, base_path = _resolve_filesystem(listing.sparkSession, root)

    def find_next_line_start(file: pa.NativeFile, offset: int) -> int:
        while offset and (chunk := file.read_at(_OPEN_COST_BYTES, offset - 1)):
            if (newline_index := chunk.find(b"\n")) >= 0:
                return offset + newline_index
            offset += len(chunk)
        return min(offset, file.size())

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_pylist()):
            with file_system.open_input_file(base_path + block["object_key"]) as file:
                start = find_next_line_start(file, block["block"])
                end = find_next_line_start(
                    file, min(block["block"] + block_bytes, file.size())
                )
                if start < end:
                    content = file.read_at(end - start, start).removesuffix(b"\n")
                    yield pa.RecordBatch.from_pylist([block | {"content": content}])

    offsets = sequence(
        lit(0), greatest(col("size_bytes") - 1, lit(0)), lit(block_bytes)
    )
    blocks = _repartition_by_size(
        listing.withColumn("block", explode(offsets)),
        lit(block_bytes),
        "object_key",
        "block",
    )
    return blocks.mapInArrow(
        read_partition, "object_key string, block bigint, content binary"
    )


def _repartition_by_size(reads: DataFrame, size: Column, *keys: str) -> DataFrame:
    """Repartition the keys of pending reads, choosing the partition count from their total size."""
    n_reads, n_bytes = reads.agg(count("*"), F.sum(size + _OPEN_COST_BYTES)).first()
    n_partitions = max(
        reads.sparkSession.sparkContext.defaultParallelism,
        (n_bytes or 0) // _BYTES_PER_TASK,
    )
    return reads.select(*keys).repartition(max(min(n_partitions, n_reads), 1), *keys)


def _resolve_filesystem(spark: SparkSession, root: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system for ``root`` and the root's path within it, with a trailing slash."""
    file_system, base_path = fs.FileSystem.from_uri(storage.as_uri(spark, root))
    return file_system, storage.join_path(base_path, "")
