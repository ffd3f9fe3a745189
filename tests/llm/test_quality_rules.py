"""Test the Spark-native quality rules against a pure Python reference implementation."""

import math
import random
import re
from collections import Counter
from itertools import zip_longest

import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from barlake.llm import queries
from barlake.llm.quality_rules import apply_rules, fit_likelihood_ratio_model
from barlake.sources.tables import read_table
from tests.comparison import sorted_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    capture_query_plan,
    generate_prose,
    with_conflicting_columns,
    words,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 10 or 100 * n_repeat_words > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def reference_buckets(text: str | None, n_buckets: int) -> list[int]:
    def hash_ngram(token, next_token=None):
        token_hash = xxh64_intdigest(token.encode(), 42)
        return (
            token_hash
            if next_token is None
            else xxh64_intdigest(next_token.encode(), token_hash)
        )

    tokens = words(text)
    ngrams = [
        *zip(tokens),
        *zip_longest(tokens, tokens[1:]),
        *zip(re.findall(r"[!-/:-@\[-`{-~]+", text or "")),
    ]
    return [hash_ngram(*ngram) % n_buckets for ngram in ngrams]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    alphabet = ["a ", "b ", "A ", "#\n", "\r\n", "\t"]
    random_texts = ["".join(rng.choices(alphabet, k=size)) for size in range(0, 300, 3)]
    boundary_texts = [
        "a b c d",
        "a b c d e",
        "a a a a a a",
        "x\nx\n x\n \n \nx\r\n",
        "spam " * 60_000,
        generate_prose(rng, 12_000),
    ]
    return [*EDGE_CASE_TEXTS, *random_texts, *boundary_texts]


def test_metrics_and_log_likelihood_ratio_match_reference(spark, texts, capsys):
    docs_df = documents(spark, enumerate(texts))
    n_buckets = 256
    result_df = apply_rules(
        docs_df,
        fit_likelihood_ratio_model(docs_df, col("doc_id") % 3 == 0, bucket_bits=8),
        threshold=0.01,
    )
    assert not re.search("Python|Arrow|Pandas", capture_query_plan(result_df, capsys))

    buckets = [reference_buckets(text, n_buckets) for text in texts]
    corpus_counts = Counter(
        [
            *range(n_buckets),
            *[bucket for doc_buckets in buckets for bucket in doc_buckets],
        ]
    )
    trusted_counts = Counter(
        bucket for doc_buckets in buckets[::3] for bucket in doc_buckets
    )
    corpus_probs = [
        corpus_counts[bucket] / corpus_counts.total() for bucket in range(n_buckets)
    ]
    trusted_probs = [
        (trusted_counts[bucket] + 2 * n_buckets * corpus_probs[bucket])
        / (trusted_counts.total() + 2 * n_buckets)
        for bucket in range(n_buckets)
    ]
    for row in result_df.collect():
        doc_buckets = buckets[row.doc_id]
        assert tuple(row[name] for name in METRIC_COLUMNS) == reference_metrics(
            texts[row.doc_id]
        )
        assert row.likeness == pytest.approx(
            sum(math.log(trusted_probs[b] / corpus_probs[b]) for b in doc_buckets)
            / max(len(doc_buckets), 1)
        )
        assert row.kept == (not row.base_failed and row.likeness >= 0.01)


def test_handles_edge_case_rows_without_trusted_documents(spark):
    text = generate_prose(random.Random(1))
    docs_df = documents(spark, [(1, text), (1, text), (None, text), (2, None)])
    docs_df = with_conflicting_columns(docs_df, "kept", "N_WORDS", "trusted", "windows")
    result_df = apply_rules(docs_df, fit_likelihood_ratio_model(docs_df, lit(None)))
    assert sorted_table_rows(result_df.select("kept", "likeness")) == [
        (False, 0.0),
        *[(True, 0.0)] * 3,
    ]
    assert_columns_preserved(result_df)


def test_query_matches_reference_metrics_and_labels(spark, sample_dir):
    texts = dict(
        sorted_table_rows(
            read_table(spark, sample_dir, "documents").select("doc_id", "text")
        )
    )
    labels = dict(
        sorted_table_rows(
            read_table(spark, sample_dir, "labels").select("doc_id", "quality")
        )
    )
    result = queries.quality_rule_verdicts(spark, sample_dir).collect()
    assert {row.doc_id: row[1:7] for row in result} == {
        doc_id: reference_metrics(text) for doc_id, text in texts.items()
    }
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in result
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(label_matches) > 0.98 * len(label_matches)
    unlabelled_prose = [
        row
        for row in result
        if row.doc_id not in labels and not row.base_failed and not row.n_symbols
    ]
    assert sum(row.kept for row in unlabelled_prose) > 0.98 * len(unlabelled_prose)
