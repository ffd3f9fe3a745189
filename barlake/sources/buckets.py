"""Collections of source files, addressed by key prefix.

A prefix is a literal string, not a directory or a glob: ``2022-03-22`` matches ``2022-03-22/a.csv``,
``2022-03-22/late/b.csv`` and ``2022-03-22_c.csv``. The empty prefix matches everything.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    explode,
    lit,
    octet_length,
    substring,
)

from barlake.functions.building import array_literal
from barlake.sources import storage
from barlake.sources.lines import (
    explode_block_lines,
    explode_small_file_lines,
    explode_file_lines,
)
from barlake.sources.object_store import (
    LISTING_SCHEMA,
    read_blocks,
    read_whole_files,
    list_objects,
)
from barlake.workspace import stage_table

ALL_PREFIXES = ("",)


class Bucket(Protocol):
    """Interface for listing and reading source files."""

    def listing(self, prefixes: Collection[str] = ALL_PREFIXES) -> DataFrame:
        """Return ``object_key``, ``last_modified`` and ``size_bytes`` for each file matching any prefix."""

    def lines(
        self, prefixes: Collection[str] = ALL_PREFIXES, mark_headers: bool = False
    ) -> DataFrame:
        """Read the lines of the matching files, as described in :mod:`barlake.sources.lines`."""


@dataclass(frozen=True)
class TableBucket:
    """A bucket backed by a table with one row per file, a common layout for large numbers of small files."""

    files: DataFrame

    def listing(self, prefixes: Collection[str] = ALL_PREFIXES) -> DataFrame:
        size = octet_length("csv_text").cast("bigint")
        return self._under(prefixes).select(
            "object_key", "last_modified", size.alias("size_bytes")
        )

    def lines(
        self, prefixes: Collection[str] = ALL_PREFIXES, mark_headers: bool = False
    ) -> DataFrame:
        return explode_file_lines(self._under(prefixes), mark_headers=mark_headers)

    def _under(self, prefixes: Collection[str]) -> DataFrame:
        return self.files.filter(has_prefix(col("object_key"), prefixes))


@dataclass(frozen=True)
class FolderBucket:
    """A bucket of UTF-8 files under a directory or object store URI. Every listed file is read, regardless of name.

    Files up to ``block_bytes`` are read whole, many per task. Larger files are read in parallel, in blocks of that size.
    If ``listed`` is provided, the bucket contains only those files and does not list the storage itself.
    """

    spark: SparkSession
    root: str
    block_bytes: int = 16 << 20
    listed: DataFrame | None = None

    def listing(self, prefixes: Collection[str] = ALL_PREFIXES) -> DataFrame:
        if self.listed is None:
            return list_objects(self.spark, self.root, prefixes)
        return self.listed.filter(has_prefix(col("object_key"), prefixes))

    def lines(
        self, prefixes: Collection[str] = ALL_PREFIXES, mark_headers: bool = False
    ) -> DataFrame:
        files_df = stage_table(self.listing(prefixes), "listing")
        is_small = col("size_bytes") <= self.block_bytes
        small_files_df = read_whole_files(
            files_df.filter(is_small), self.root
        ).selectExpr("object_key", "string(content) AS csv_text")
        lines_df = explode_small_file_lines(small_files_df, mark_headers)
        if files_df.filter(~is_small).isEmpty():
            return lines_df
        blocks_df = read_blocks(files_df.filter(~is_small), self.root, self.block_bytes)
        return lines_df.unionByName(explode_block_lines(blocks_df, mark_headers))

    def arrivals(self, manifest_path: str) -> DataFrame:
        """Append newly discovered files to the manifest table at ``manifest_path`` and read that table as a stream.

        Each call lists the bucket once. A running stream picks up the entries appended by later calls.
        """
        new_files_df = self.listing()
        manifest_glob = storage.literal_glob(manifest_path)
        if storage.has_data(self.spark, manifest_path):
            new_files_df = new_files_df.join(
                self.spark.read.schema(LISTING_SCHEMA).parquet(manifest_glob),
                "object_key",
                "left_anti",
            )
        new_files_df.write.parquet(manifest_path, mode="append")
        return self.spark.readStream.schema(LISTING_SCHEMA).parquet(manifest_glob)


def has_prefix(key: Column, prefixes: Collection[str]) -> Column:
    """Return whether the key starts with any of the prefixes.

    The range predicate is logically redundant, but it is pushed down to the Parquet scan, which can
    then skip row groups.
    """
    if not prefixes or "" in prefixes:
        return lit(bool(prefixes))
    prefix_array = array_literal(sorted(prefixes), "string")
    matches = [
        array_contains(prefix_array, substring(key, 1, length))
        for length in set(map(len, prefixes))
    ]
    upper_bound = max(prefix[:-1] + chr(ord(prefix[-1]) + 1) for prefix in prefixes)
    return (key >= min(prefixes)) & (key < upper_bound) & reduce(or_, matches)


def list_by_prefix(bucket: Bucket, prefixes: Collection[str]) -> DataFrame:
    """Return one row per prefix and matching file, with the file size."""
    key = col("object_key")
    matching_prefixes = F.filter(
        array_literal(sorted(set(prefixes)), "string"),
        lambda prefix: key.startswith(prefix),
    )
    return bucket.listing(prefixes).select(
        explode(matching_prefixes).alias("key_prefix"), key, "size_bytes"
    )
