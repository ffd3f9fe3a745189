"""Test the unigram and Bloom filter language models against reference implementations that use exact counts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from barlake.llm import queries
from barlake.llm.arrays import splitmix64
from barlake.llm.language_model import (
    SmoothingConfig,
    fit_language_model,
    build_log_frequency_filter,
    probe_levels,
)
from barlake.llm.word_counts import count_words
from barlake.sources.tables import read_table
from tests.comparison import assert_same_table, sorted_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_prose,
    with_conflicting_columns,
    words,
)


def tokens(text: str | None) -> list:
    return [*words(text, lowered=True), None]


def reference_unigram_metrics(text: str | None, counts: Counter) -> tuple:
    token_counts = [counts[token] for token in tokens(text)]
    denominator = counts.total() + 0.1 * (len(counts) + 1)
    score = math.fsum(math.log10((count + 0.1) / denominator) for count in token_counts)
    return (
        len(token_counts),
        sum(map(bool, token_counts)),
        pytest.approx(score, rel=1e-11),
    )


def ngrams(text: str | None, order: int) -> list[tuple]:
    padded = [" "] * (order - 1) + tokens(text)
    return list(zip(*[padded[offset:] for offset in range(order)], strict=False))


def reference_score(text: str | None, train_texts: list, order: int) -> float:
    counts = Counter(
        ngram
        for train_text in train_texts
        for n in range(1, order + 1)
        for ngram in ngrams(train_text, n)
    )
    counts.update({(" ",) * n: len(train_texts) for n in range(1, order)})
    unigrams = Counter(
        token for train_text in train_texts for token in tokens(train_text)
    )

    def quantised_count(ngram):
        upper_bound = 2 ** counts[ngram].bit_length()
        return math.sqrt(upper_bound / 2 * (upper_bound - 1))

    score = 0.0
    for ngram in ngrams(text, order):
        probability = (quantised_count(ngram[-1:]) + 0.1) / (
            unigrams.total() + 0.1 * (len(unigrams) + 1)
        )
        for n in range(2, order + 1):
            if context_count := quantised_count(ngram[-n:-1]):
                probability = (
                    quantised_count(ngram[-n:]) / context_count + probability
                ) / 2
        score += math.log10(probability)
    return score


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[generate_prose(rng) for _ in range(30)],
        "The cat sat. " * 50,
        "sat. cat The " * 50,
    ]


def test_bloom_filter_never_underestimates_and_rarely_overestimates_counts():
    keys = splitmix64(np.arange(60_000, dtype=np.uint64))
    counts = np.concatenate(
        [np.random.default_rng(0).zipf(2, 30_000), np.zeros(30_000, int)]
    )
    bits = build_log_frequency_filter(keys[:30_000], counts[:30_000], 8)
    levels = probe_levels(
        bits, np.array([0, len(bits)]), np.zeros(len(keys), int), keys
    )
    level_errors = levels - [int(count).bit_length() for count in counts]
    assert (
        level_errors.min() == 0
        and (level_errors > 0).mean() < 0.045
        and (level_errors > 1).mean() < 0.003
    )
    assert bits.nbytes < 2 * 30_000


@pytest.mark.parametrize("order", [1, 3])
def test_large_bloom_filter_scores_match_exact_quantised_counts(spark, texts, order):
    docs_df = documents(spark, enumerate(texts))
    model = fit_language_model(
        docs_df.filter("doc_id % 2 = 0"), SmoothingConfig(order), bits_per_entry=8192
    )
    for row in model.score(docs_df).collect():
        assert row.score == pytest.approx(reference_score(row.text, texts[::2], order))
        assert row.perplexity == pytest.approx(
            10 ** (-row.score / len(tokens(row.text)))
        )


def test_scores_match_with_and_without_broadcast(spark, texts):
    docs_df = documents(
        spark,
        [
            *enumerate(texts),
            *[(None, "the cat")] * 2,
            (3, generate_prose(random.Random(1), 9_000)),
        ],
    )
    docs_df = with_conflicting_columns(docs_df, "score", "block")
    model = fit_language_model(docs_df.filter("doc_id % 2 = 0"))
    no_broadcast_df = model.score(docs_df, most_broadcast_bytes=0)
    assert_same_table(
        no_broadcast_df.select("doc_id", "score"),
        model.score(docs_df).select("doc_id", "score"),
    )
    assert_columns_preserved(no_broadcast_df)


@pytest.mark.parametrize("most_broadcast", [0, 20, 10**6])
def test_unigram_scores_are_exact_for_any_broadcast_limit(spark, texts, most_broadcast):
    docs_df = documents(
        spark,
        [*enumerate(texts), (None, "one"), (None, "one"), (1, "the cat " * 50_000)],
    )
    counts = Counter(token for text in texts[::2] for token in tokens(text))
    result = (
        count_words(docs_df.filter("doc_id % 2 = 0"))
        .score(docs_df, "text", most_broadcast=most_broadcast)
        .collect()
    )
    assert [row[1:] for row in result] == [
        reference_unigram_metrics(row.text, counts) for row in result
    ]
    assert len(result) == len(texts) + 3


def test_empty_training_set_gives_unknown_tokens_probability_one(spark):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    assert sorted_table_rows(
        fit_language_model(docs_df.limit(0)).score(docs_df).select("score")
    ) == [(0.0,), (0.0,)]
    assert sorted_table_rows(
        count_words(docs_df.limit(0)).score(docs_df, "doc_id")
    ) == [(1, 3, 0, 0.0), (2, 1, 0, 0.0)]


def test_query_matches_reference_counts(spark, sample_dir):
    texts = dict(
        sorted_table_rows(
            read_table(spark, sample_dir, "documents").select("doc_id", "text")
        )
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokens(texts[doc_id])
    )
    result = queries.language_model_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in result) == sorted(texts)
    for row in result:
        assert (row.n_tokens, row.n_known, row.base_score) == reference_unigram_metrics(
            texts[row.doc_id], counts
        )
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            counts.total(),
        )
        assert 2 * row.base_score < row.score < 0
