"""Test token budgets against exact iterative redistribution, and document selection against a sequential token scan."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, explode, expr, lit

from barlake.llm import queries
from barlake.llm.mixing import MixtureConfig, mix_documents, plan_budgets
from barlake.sources.tables import create_local_dataframe, read_table
from tests.comparison import sort_rows, sorted_table_rows
from tests.llm.corpus import assert_columns_preserved, with_conflicting_columns, words

SCHEMA = "doc_id long, text string, domain string, lang string, source string"
WEIGHTS = {
    "domain": {"web": 1, "books": 5},
    "lang": {"en": 2, "xx": 0},
    "source": {"a": 7, "b": 0.5},
}


def reference_budgets(
    supply: dict, config: MixtureConfig, budget: Fraction, node: tuple = ()
) -> dict:
    if len(node) == len(config.levels):
        return {node: budget}

    def get_weight(path):
        return Fraction(
            config.weights.get(config.levels[len(path) - 1], {}).get(path[-1], 1)
        )

    capacity = Counter()
    for leaf, n_tokens in supply.items():
        if leaf[: len(node)] == node and all(
            get_weight(leaf[: depth + 1]) for depth in range(len(leaf))
        ):
            capacity[leaf[: len(node) + 1]] += n_tokens * config.max_epochs
    allocated = Counter()
    while (
        unsaturated := [
            child for child in capacity if allocated[child] < capacity[child]
        ]
    ) and (remaining := budget - allocated.total()):
        for child in unsaturated:
            allocated[child] = min(
                capacity[child],
                allocated[child]
                + remaining * get_weight(child) / sum(map(get_weight, unsaturated)),
            )
    return {
        leaf: leaf_budget
        for child in allocated
        for leaf, leaf_budget in reference_budgets(
            supply, config, allocated[child], child
        ).items()
    }


def assert_budgets(actual: dict, supply: Counter, config: MixtureConfig):
    total = Fraction(
        supply.total() * config.share
        if config.total_tokens is None
        else config.total_tokens
    )
    expected = reference_budgets(supply, config, total)
    assert all(
        abs(actual.get(leaf, 0) - expected.get(leaf, 0)) <= 0.5001 for leaf in supply
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)

    def sample_leaf():
        domain = rng.choices(["web", "books", None], [9, 1, 1])[0]
        lang = rng.choice(["en", "de", "xx", None])
        return domain, lang, rng.choices(["a", "b", "null", None], [1, 9, 2, 2])[0]

    return [
        (doc_id, "w " * rng.randint(0, 40), *sample_leaf()) for doc_id in range(1500)
    ]


def count_supply(rows) -> Counter:
    supply = Counter()
    for _, text, *leaf in rows:
        supply[tuple(leaf)] += len(words(text))
    return supply


def test_unused_budget_is_redistributed_to_siblings_first(spark):
    sizes = {
        ("d1", "en", "short"): 10,
        ("d1", "en", "ample"): 900,
        ("d1", "de", "s"): 900,
        ("d2", "en", "s"): 900,
    }
    docs_df = create_local_dataframe(
        spark, SCHEMA, [(0, "w " * size, *leaf) for leaf, size in sizes.items()]
    )
    budgets = {
        row[:3]: row.budget
        for row in plan_budgets(
            docs_df, MixtureConfig(total_tokens=800, max_epochs=2)
        ).collect()
    }
    assert budgets == dict(zip(sizes, [20, 180, 200, 400], strict=True))


@pytest.mark.parametrize("share", [0.3, 1.7, 50])
def test_mixture_selects_token_stream_prefix_per_leaf(spark, rows, share):
    docs_df = create_local_dataframe(spark, SCHEMA, rows).repartition(5)
    config = MixtureConfig(WEIGHTS, share=share, max_epochs=3, seed=5)
    result = mix_documents(docs_df, config).collect()
    budgets = Counter()
    for row in result:
        budgets[row.domain, row.lang, row.source] += row.tokens_taken
    assert_budgets(budgets, count_supply(rows), config)

    streams, expected = defaultdict(list), []
    epochs_df = docs_df.withColumn("epoch", explode(lit([0, 1, 2])))
    for row in epochs_df.orderBy(
        "epoch", expr("xxhash64(5, epoch, xxhash64(doc_id, text))")
    ).collect():
        streams[row.domain, row.lang, row.source].append(row)
    for leaf, remaining in budgets.items():
        for row in streams[leaf]:
            if tokens_taken := min(remaining, len(words(row.text))):
                expected.append((row.doc_id, row.epoch, tokens_taken))
                remaining -= tokens_taken
    assert sort_rows(
        (row.doc_id, row.epoch, row.tokens_taken) for row in result
    ) == sort_rows(expected)


def test_handles_edge_case_rows(spark):
    rows = [(1, "a b c", "tied", None, None)] * 4 + [
        (None, "w " * 200_000, None, None, None)
    ]
    docs_df = create_local_dataframe(
        spark, SCHEMA, [*rows, (2, None, "empty", "", ""), (3, " ", "empty", "", "")]
    )
    result_df = mix_documents(
        with_conflicting_columns(docs_df, "epoch", "leaf", "budget", "Lot"),
        MixtureConfig(total_tokens=14),
    )
    assert sorted_table_rows(
        result_df.select("doc_id", "n_tokens", "tokens_taken")
    ) == [(1, 3, 2)] * 4 + [(None, 200_000, 7)]
    assert_columns_preserved(result_df)


def test_accepts_token_count_column(spark):
    rows = [(1, "", "a", 10), (2, "x", "a", None)]
    docs_df = create_local_dataframe(
        spark, "doc_id long, text string, source string, size int", rows
    )
    result_df = mix_documents(
        docs_df, MixtureConfig(levels=["source"], total_tokens=25), col("size")
    )
    assert sorted_table_rows(result_df.select("doc_id", "epoch", "tokens_taken")) == [
        (1, 0, 10),
        (1, 1, 10),
        (1, 2, 5),
    ]


@pytest.mark.parametrize(
    "unsound",
    [{"weights": {"lang": {"en": -1}}}, {"weights": {"host": {}}}, {"max_epochs": 0}],
)
def test_rejects_invalid_config(unsound):
    with pytest.raises(ValueError):
        MixtureConfig(**unsound)


def test_query_meets_configured_budgets(spark, sample_dir):
    docs_df = queries.with_domain(read_table(spark, sample_dir, "documents"))
    supply = count_supply(
        sorted_table_rows(
            docs_df.select("doc_id", "text", *queries.MIXTURE_CONFIG.levels)
        )
    )
    totals_df = (
        queries.source_mixture(spark, sample_dir)
        .groupBy(*queries.MIXTURE_CONFIG.levels)
        .sum("tokens_taken")
    )
    assert_budgets(
        {row[:3]: row[3] for row in totals_df.collect()}, supply, queries.MIXTURE_CONFIG
    )
