"""Test SimHash and the trie self-join against a brute-force pairwise comparison."""

import random

import numpy as np
import pytest
import xxhash

from barlake.llm import queries
from barlake.llm.hamming_trie import find_leaf_pairs, find_spanning_edges
from barlake.llm.simhash import find_near_duplicate_groups, drop_near_duplicates
from barlake.sources.tables import create_local_dataframe, read_table
from tests.comparison import sort_rows, sorted_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_prose,
    with_conflicting_columns,
    words,
)


def reference_fingerprint(text: str | None) -> int:
    tokens = words(text, lowered=True)
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(edges) -> dict:
    components = {}
    for src, dst in edges:
        if components.setdefault(src, {src}) is not components.setdefault(dst, {dst}):
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_hamming_pairs(values: list[int], distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in values
        for b in values
        if a < b and ((a ^ b) % 2**64).bit_count() <= distance
    ]


def reference_groups(rows) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    roots = reference_connected_components(
        find_hamming_pairs(list({value for _, value in fingerprints}), 3)
    )
    members = {}
    for doc_id, value in fingerprints:
        members.setdefault(roots.get(value, value), []).append(doc_id)

    def build_row(doc_id, value):
        group = members[roots.get(value, value)]
        return (
            doc_id,
            f"{value:016x}",
            min((i for i in group if i is not None), default=None),
            len(group),
        )

    return sort_rows(build_row(*row) for row in fingerprints)


def generate_clustered_values(rng: random.Random, distance: int) -> list[int]:
    """Generate signed 64-bit values: chains with steps of ``distance`` or one more bit, plus a dense cluster."""
    values = {0, 2**63, 2**64 - 1}
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(6):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randrange(2))
            )
            values.add(value)
    centre = rng.getrandbits(64)
    noisy_bits = rng.sample(range(40, 64), 4) + rng.sample(range(40), 4)
    values |= {
        centre ^ sum(1 << bit for bit in noisy_bits if rng.random() < 0.4)
        for _ in range(200)
    }
    return [value - 2**64 * (value >= 2**63) for value in values]


@pytest.mark.parametrize(
    "distance, keys_per_pair", [(3, 1 << 16), (3, 6), (6, 40), (0, 100)]
)
def test_trie_join_components_match_brute_force(spark, distance, keys_per_pair):
    values = generate_clustered_values(random.Random(distance), distance)
    df = create_local_dataframe(
        spark, "fingerprint long", [(value,) for value in values]
    )
    edges = sorted_table_rows(find_spanning_edges(df, distance, keys_per_pair))
    assert reference_connected_components(edges) == reference_connected_components(
        find_hamming_pairs(values, distance)
    )


def test_single_trie_yields_each_pair_within_distance_budget_once():
    keys = np.sort(
        np.array(generate_clustered_values(random.Random(1), 3)).view(np.uint64)
    )
    root = np.array([[0], [len(keys)], [0], [len(keys)], [0]], np.int32)
    actual = [
        tuple(pair)
        for batch in find_leaf_pairs(keys, root, 0, 3)
        for pair in keys[np.column_stack(batch)].tolist()
    ]
    close_pairs = set(find_hamming_pairs(keys.tolist(), 3))
    assert (
        {(a, b) for a, b in close_pairs if ((a ^ b) >> 32).bit_count() <= 1}
        <= set(actual)
        <= close_pairs
    )
    assert len(actual) == len(set(actual))


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(0)
    long_text = generate_prose(rng, 12_000)
    base_text = generate_prose(rng, 300)
    unrelated_text = generate_prose(rng)
    near_duplicates = [base_text + " " + generate_prose(rng, 1) for _ in range(20)]
    rows = enumerate(
        [
            *EDGE_CASE_TEXTS,
            long_text,
            long_text + " more",
            *near_duplicates,
            base_text,
            base_text.swapcase(),
            "one",
            "a b",
        ],
        -3,
    )
    return [
        *rows,
        (100, unrelated_text),
        (100, unrelated_text),
        (100, generate_prose(rng)),
        (None, base_text),
        (None, generate_prose(rng)),
    ]


def test_groups_match_brute_force_on_edge_cases(spark, odd_rows):
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(
            documents(spark, odd_rows), "fingerprint", "component_id"
        )
    )
    assert sorted_table_rows(groups_df) == reference_groups(odd_rows)


def test_deduplication_keeps_one_row_per_group(spark, odd_rows):
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, odd_rows), "leading")
    )
    expected = {row[:2] for row in reference_groups(odd_rows) if row[0] == row[2]}
    actual = [
        (doc_id, f"{reference_fingerprint(text):016x}")
        for doc_id, text in sorted_table_rows(deduplicated_df.select("doc_id", "text"))
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert_columns_preserved(deduplicated_df)


def test_simhash_query_matches_brute_force(spark, sample_dir):
    rows = sorted_table_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    assert sorted_table_rows(
        queries.simhash_groups(spark, sample_dir)
    ) == reference_groups(rows)
