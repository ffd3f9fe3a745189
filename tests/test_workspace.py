"""Test intermediate result storage and concurrent step execution."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from barlake.session import overridden, run_concurrently
from barlake.workspace import (
    SHARED_FOLDER_SETTING,
    checkpoint,
    drop_staged_table,
    get_shared_folder,
    stage_table,
)
from tests.builders import list_files_recursively


def test_intermediate_results_are_written_to_configured_shared_folder(spark):
    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING)
    for materialize in (checkpoint, lambda df: stage_table(df, "test")):
        files_before = list_files_recursively(shared_folder)
        materialized_df = materialize(spark.range(3))
        assert list_files_recursively(shared_folder) - files_before
        assert materialized_df.count() == 3


def test_get_shared_folder_raises_when_unset_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(cluster_session)


def test_config_is_restored_after_overlapping_overrides(spark):
    config_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(config_key)
    first_override = overridden(spark, config_key, "3")
    second_override = overridden(spark, config_key, "3")
    first_override.__enter__()
    with second_override:
        first_override.__exit__(None, None, None)
    assert spark.conf.get(config_key) == original_value


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]


def test_drop_staged_table_deletes_only_staged_tables(spark):
    staged_df = stage_table(spark.range(3), "numbers")
    staging_dir = Path(urlparse(staged_df.inputFiles()[0]).path).parent
    drop_staged_table(spark.read.parquet(str(staging_dir)))
    assert staged_df.count() == 3
    drop_staged_table(staged_df)
    assert not staging_dir.exists()
