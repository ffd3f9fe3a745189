"""Find edges between 64-bit fingerprints within a small Hamming distance, using a self-join of their binary trie.

The trie is traversed in pairs of nodes. Each step adds the bits in which the two paths differ, and a pair that
exceeds the error budget is pruned with its subtrees. Spark traverses the upper levels, several bits per step,
until a pair's nodes fit in one task, which traverses the rest bit by bit. Dense branches are therefore split
further than sparse ones, and no task ever holds a large node.

Near the root every node exists, so a full budget would prune little. However, one half of a matching pair's bits
holds at most half of its errors. Two tries are therefore traversed, one starting with each half, and each allows only
half the budget in its upper 32 levels. Together they find every match.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    when,
)

from barlake.functions.building import array_literal
from barlake.llm.arrays import sizes_to_offsets, offsets_to_row_indices, slice_by_size
from barlake.llm.batches import from_list_array
from barlake.sources.tables import create_local_dataframe
from barlake.workspace import stage_table

KEYS_PER_PAIR = 1 << 16

_HALF_BITS = 32
_SPARK_DEPTHS = range(8, 65, 4)
_PAIR_BATCH_SIZE = 1 << 17


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, keys_per_pair: int = KEYS_PER_PAIR
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` has one long column of distinct values and is read several times. Each task reduces its pairs
    to a spanning forest, so the output for a dense component is linear in its size rather than quadratic.
    """
    if not 0 <= max_distance < 64 or keys_per_pair < 2:
        raise ValueError(
            "max_distance must lie in 0..63 and keys_per_pair be at least 2"
        )
    spark = fingerprints.sparkSession
    value = col(fingerprints.columns[0])
    swapped = shiftleft(value, _HALF_BITS).bitwiseOR(
        shiftrightunsigned(value, _HALF_BITS)
    )
    leaves = fingerprints.select(posexplode(array(value, swapped)).alias("trie", "key"))

    frontier = create_local_dataframe(
        spark,
        "trie int, left long, right long, errors int",
        [(0, 0, 0, 0), (1, 0, 0, 0)],
    )
    ready_dfs, parent_depth = [], 0
    for depth in _SPARK_DEPTHS:
        pairs = stage_table(
            _expand_child_pairs(frontier, leaves, parent_depth, depth, max_distance),
            "node-pairs",
        )
        fits_in_task = col("size") <= keys_per_pair
        n_ready, n_oversized = pairs.agg(
            count_if(fits_in_task), count_if(~fits_in_task)
        ).first()
        if n_ready or not n_oversized:
            ready_dfs.append(_with_keys(pairs.filter(fits_in_task), leaves, depth))
        if not n_oversized:
            break
        frontier = pairs.filter(~fits_in_task).drop("size")
        parent_depth = depth

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(batch["size"].to_numpy(), KEYS_PER_PAIR):
                yield _build_spanning_forest(batch[row_slice], max_distance)

    return reduce(
        DataFrame.union,
        [pairs.mapInArrow(build_edges, "one long, other long") for pairs in ready_dfs],
    )


def _error_budget(depth: int, max_distance: int) -> int:
    """Return the maximum number of differing bits allowed for a node pair at ``depth``."""
    return max_distance // 2 if depth <= _HALF_BITS else max_distance


def _node_prefix(depth: int) -> Column:
    return shiftrightunsigned("key", 64 - depth).alias("node")


def _expand_child_pairs(
    pairs: DataFrame,
    leaves: DataFrame,
    parent_depth: int,
    depth: int,
    max_distance: int,
) -> DataFrame:
    """Expand ``pairs`` to the existing descendant pairs at ``depth`` within budget; ``size`` counts their keys."""
    step = depth - parent_depth
    budget = _error_budget(depth, max_distance)
    nodes = leaves.groupBy("trie", _node_prefix(depth)).count()
    flip_masks = array_literal(
        [mask for mask in range(1 << step) if mask.bit_count() <= budget], "long"
    )
    suffix_bits = col("node").bitwiseAND((1 << step) - 1)
    children = (
        pairs.join(
            nodes.withColumn("left", shiftrightunsigned("node", step)), ["trie", "left"]
        )
        .withColumn("flip", explode(flip_masks))
        .select(
            "trie",
            col("node").alias("left"),
            shiftleft("right", step)
            .bitwiseOR(suffix_bits.bitwiseXOR(col("flip")))
            .alias("right"),
            (col("errors") + bit_count("flip")).alias("errors"),
            "count",
        )
        .filter((col("errors") <= budget) & (col("left") <= col("right")))
        .join(nodes.toDF("trie", "right", "right_count"), ["trie", "right"])
    )
    size = col("count") + when(col("errors") > 0, col("right_count")).otherwise(0)
    return children.select(
        "trie", "left", "right", "errors", size.alias("size")
    ).filter(col("size") > 1)


def _with_keys(pairs: DataFrame, leaves: DataFrame, depth: int) -> DataFrame:
    """Join task-sized pairs to the sorted keys under each node. Self-pairs have keys on the left only."""
    paired_nodes = pairs.select("trie", explode(array("left", "right")).alias("node"))
    node_leaves = leaves.select("*", _node_prefix(depth)).join(
        paired_nodes, ["trie", "node"], "left_semi"
    )
    nodes = node_leaves.groupBy("trie", "node").agg(sort_array(collect_list("key")))
    return (
        pairs.join(nodes.toDF("trie", "left", "left_keys"), ["trie", "left"])
        .join(nodes.toDF("trie", "right", "right_keys"), ["trie", "right"])
        .withColumns(
            {
                "right_keys": when(col("errors") > 0, col("right_keys")),
                "depth": lit(depth),
            }
        )
    )


def _build_spanning_forest(pairs: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Traverse same-depth node pairs to their leaves and link each fingerprint to the smallest in its component."""
    left_keys, left_offsets = from_list_array(pairs["left_keys"])
    right_keys, right_offsets = from_list_array(pairs["right_keys"])
    keys = np.concatenate([left_keys, right_keys]).view(np.uint64)
    is_swapped = (
        pairs["trie"].to_numpy()[
            np.concatenate(
                [
                    offsets_to_row_indices(left_offsets),
                    offsets_to_row_indices(right_offsets),
                ]
            )
        ]
        == 1
    )
    fingerprints, vertex_ids = np.unique(
        np.where(is_swapped, keys << _HALF_BITS | keys >> _HALF_BITS, keys),
        return_inverse=True,
    )

    errors = pairs["errors"].to_numpy()
    right_offsets = right_offsets + len(left_keys)
    right_range = np.where(
        errors > 0,
        [right_offsets[:-1], right_offsets[1:]],
        [left_offsets[:-1], left_offsets[1:]],
    )
    initial_pairs = np.stack(
        [left_offsets[:-1], left_offsets[1:], *right_range, errors]
    ).astype(np.int32)
    roots = np.arange(len(fingerprints))
    for left, right in find_leaf_pairs(
        keys, initial_pairs, pairs["depth"][0].as_py(), max_distance
    ):
        roots = _union_components(roots, vertex_ids[left], vertex_ids[right])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    signed = fingerprints.view(np.int64)
    return pa.record_batch(
        {"one": signed[non_roots], "other": signed[roots[non_roots]]}
    )


def find_leaf_pairs(
    keys: np.ndarray, pairs: np.ndarray, depth: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of indices into ``keys`` for the matching leaves under the given node pairs.

    A node is a range of ascending keys that share their first ``depth`` bits. ``pairs`` has five rows: the start
    and end of the left node, those of the right node, and the accumulated errors. The traversal is depth-first, in
    bounded batches, so memory use does not grow with the number of pairs visited.
    """
    stack = [(depth, pairs)]
    while stack:
        depth, pairs = stack.pop()
        # When both nodes hold a single key the paths no longer branch, so compare all their bits at once.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left = pairs[0, is_leaf_pair]
        right = pairs[2, is_leaf_pair]
        is_match = (left != right) & (
            np.bitwise_count(keys[left] ^ keys[right]) <= max_distance
        )
        yield left[is_match], right[is_match]
        if not is_leaf_pair.all():
            children = _descend_level(
                keys,
                pairs[:, ~is_leaf_pair],
                depth,
                _error_budget(depth + 1, max_distance),
            )
            for start in range(0, children.shape[1], _PAIR_BATCH_SIZE):
                stack.append((depth + 1, children[:, start : start + _PAIR_BATCH_SIZE]))


def _descend_level(
    keys: np.ndarray, pairs: np.ndarray, depth: int, budget: int
) -> np.ndarray:
    """Split both nodes of each pair at the next bit, and keep the child pairs that exist and are within budget."""
    left_start, left_end, right_start, right_end, errors = pairs
    cumulative_ones = sizes_to_offsets((keys >> 63 - depth & 1).view(np.int64)).astype(
        np.int32
    )
    left_split = left_end - (cumulative_ones[left_end] - cumulative_ones[left_start])
    right_split = right_end - (
        cumulative_ones[right_end] - cumulative_ones[right_start]
    )
    # A self-pair would emit its two children in both orders, so push the mirrored duplicate over budget.
    mirrored_errors = np.where(errors == 0, budget + 1, errors + 1)
    children = np.hstack(
        [
            [left_start, left_split, right_start, right_split, errors],
            [left_split, left_end, right_split, right_end, errors],
            [left_start, left_split, right_split, right_end, errors + 1],
            [left_split, left_end, right_start, right_split, mirrored_errors],
        ]
    )
    return children[
        :,
        (children[0] < children[1])
        & (children[2] < children[3])
        & (children[4] <= budget),
    ]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each pair's components. On input and output, ``roots`` maps each vertex to its component's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
