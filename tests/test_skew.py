"""Test the skew-handling operators, which spread hot keys across tasks, against their standard equivalents."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from barlake.operators.components import find_component_roots
from barlake.operators.numbering import number_rows, with_group_median
from barlake.operators.quality import detect_price_spikes
from barlake.operators.skew import (
    salted_join,
    broadcast_or_salted_join,
    with_group_aggregates,
)
from barlake.plans.definitions import load_query_sql
from barlake.sources.tables import create_local_dataframe, read_table
from tests.comparison import assert_same_table, sorted_table_rows, run_sql


@pytest.fixture
def lopsided(spark, setting):
    """Return 6,000 skewed rows: a third share one hot key and a third have a null key.

    Disables auto-broadcast and AQE partition coalescing so joins and shuffles run as they would at scale.
    """
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    key_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 500 END AS key"
    return spark.range(6000, numPartitions=8).selectExpr(key_expr, "id")


def max_partition_fraction(df) -> float:
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_standard_join_and_spreads_hot_key(spark, lopsided, how):
    lookup_df = spark.range(-1, 400).selectExpr("id AS key", "id * 2 AS value")
    joined_df = salted_join(lopsided, lookup_df, ["key"], how, rows_per_slice=20)
    assert_same_table(joined_df, lopsided.join(lookup_df, "key", how))
    assert max_partition_fraction(joined_df) < 0.25


def test_salted_join_spreads_every_hot_key_regardless_of_key_count(spark, lopsided):
    df = spark.range(12_000 * 40).selectExpr("id % 12000 AS key", "id")
    joined_df = salted_join(
        df, spark.range(12_000).toDF("key"), ["key"], "inner", rows_per_slice=2
    )
    partitions_per_key = (
        joined_df.select("key", spark_partition_id()).distinct().groupBy("key").count()
    )
    assert partitions_per_key.filter("count > 1").count() == 12_000


@pytest.mark.parametrize("most_broadcast_rows", [400, 401])
def test_lookup_table_is_broadcast_only_within_row_limit(
    spark, lopsided, capsys, most_broadcast_rows
):
    lookup_df = spark.range(-1, 400).selectExpr("id AS key", "id * 2 AS value")
    joined_df = broadcast_or_salted_join(
        lopsided, lookup_df, ["key"], most_broadcast_rows=most_broadcast_rows
    )
    joined_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == (most_broadcast_rows == 401)
    assert_same_table(joined_df, lopsided.join(lookup_df, "key", "left"))


def test_group_aggregates_match_standard_join_and_spread_hot_key(lopsided):
    total = F.sum("id").alias("total")
    actual_df = with_group_aggregates(lopsided, ["key"], "id", total)
    assert_same_table(
        actual_df, lopsided.join(lopsided.groupBy("key").agg(total), "key")
    )
    assert max_partition_fraction(actual_df) < 0.25


def test_row_numbering_spreads_duplicate_rows_across_tasks(spark, lopsided):
    keys_df = lopsided.select("key")
    numbered_df = number_rows(keys_df, ["key"])
    assert sorted_table_rows(numbered_df) == [
        (row_number, *row)
        for row_number, row in enumerate(sorted_table_rows(keys_df), start=1)
    ]
    assert (
        max(spark.read.parquet(file).count() for file in numbered_df.inputFiles())
        < 1500
    )


def test_group_medians_are_exact(spark):
    rng = random.Random(1)
    groups = {
        size: [float(rng.randint(-9, 9)) for _ in range(size)]
        for size in (1, 2, 3, 4, 501, 502)
    }
    df = create_local_dataframe(
        spark,
        "key int, value double",
        [(key, value) for key in groups for value in groups[key]],
    )
    medians = with_group_median(df, ["key"], "value").groupBy("key", "median").count()
    assert sorted_table_rows(medians) == [
        (key, statistics.median(values), len(values)) for key, values in groups.items()
    ]


def test_price_spikes_match_reference_sql_when_days_exceed_window_row_limit(
    spark, awkward_dir
):
    actual_df = detect_price_spikes(
        read_table(spark, awkward_dir, "price_bars"), window_rows=12
    )
    assert_same_table(actual_df, run_sql(load_query_sql("price_spikes"), awkward_dir))


def test_connected_components_handle_long_chains_cycles_and_stars(spark):
    rng = random.Random(2)
    nodes = rng.sample(range(1000), 1000)
    chain = nodes[:500]
    cycle = nodes[500:520]
    star = nodes[520:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *[(star[0], leaf) for leaf in star],
    ]
    roots = find_component_roots(
        create_local_dataframe(spark, "a int, b int", edges + edges[:9])
    )
    expected = [
        (node, min(component))
        for component in (chain, cycle, star)
        for node in component
        if node != min(component)
    ]
    assert sorted_table_rows(roots) == sorted(expected)


def test_connected_components_converge_on_chain_requiring_many_iterations(spark):
    roots = find_component_roots(spark.range(10_000).selectExpr("id", "id + 1 AS next"))
    assert sorted_table_rows(roots.groupBy("root").count()) == [(0, 10_000)]
