"""Materialize intermediate results in the cluster's shared directory so that they survive executor loss."""

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from barlake.sources.storage import remove

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_staged_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it is then given a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="barlake-"))
        shared_dir = sc.getCheckpointDir()
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/barlake/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage. Best for aggregates that are read back in full."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def stage_table(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as a Parquet staging table and read it back.

    Unlike a checkpoint, the table supports column pruning and row group skipping, and gives the
    optimizer accurate size statistics.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    staged_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _staged_paths[staged_df] = path
    return staged_df


def drop_staged_table(df: DataFrame) -> None:
    """Delete the files of a table returned by :func:`stage_table`. This is a no-op for any other DataFrame."""
    if path := _staged_paths.pop(df, None):
        remove(df.sparkSession, path)
