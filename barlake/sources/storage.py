"""Inspect and modify individual paths through the Hadoop file system that Spark uses."""

import re
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

from barlake.session import overridden


def join_path(folder: str, key: str) -> str:
    """Return the path of ``key`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{key}"


def literal_glob(path: str) -> str:
    """Escape a path for Spark's readers, which treat every path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def build_literal_glob(names: Iterable[str]) -> str:
    """Build a glob pattern that matches any of the names literally."""
    return "{" + ",".join(map(literal_glob, names)) + "}"


def skip_stream_metadata_check(spark: SparkSession) -> AbstractContextManager:
    """Temporarily disable Spark's lookup of streaming sink metadata, which logs a failure for glob paths."""
    return overridden(
        spark, "spark.sql.streaming.fileStreamSink.ignoreMetadata", "true"
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to an absolute URI accepted by Arrow file systems."""
    file_system, hadoop_path = _resolve(spark, path)
    return (
        file_system.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file. A missing path returns false; other errors propagate."""
    file_system, hadoop_path = _resolve(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def matches_any(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches the glob pattern."""
    return bool(_glob(spark, pattern))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching the glob pattern. Intended for small results, such as a table's date partitions."""
    return [status.getPath().toString() for status in _glob(spark, pattern) or []]


def list_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the names in a folder, skipping marker files and incomplete writes. A missing folder yields nothing.

    Unlike Hadoop globs, this supports colons, which may appear in the timestamp of a snapshot key.
    """
    file_system, hadoop_path = _resolve(spark, folder)
    for status in (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    ):
        name = status.getPath().getName()
        if not name.startswith(("_", ".")):
            yield name


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file or a folder with at least one non-hidden entry."""
    return is_file(spark, path) or any(list_names(spark, path))


def touch(spark: SparkSession, path: str) -> None:
    """Write an empty marker file."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.create(hadoop_path).close()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. The destination must not exist."""
    file_system, destination = _resolve(spark, new_path)
    if file_system.exists(destination):
        raise FileExistsError(new_path)
    if not file_system.rename(_resolve(spark, path)[1], destination):
        raise OSError(f"cannot rename {path} to {new_path}")


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Use only for a uniquely named folder that the caller has just created."""
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.delete(hadoop_path, True)


def _glob(spark: SparkSession, pattern: str):
    file_system, hadoop_path = _resolve(spark, pattern)
    return file_system.globStatus(hadoop_path)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
