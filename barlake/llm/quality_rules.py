"""Quality rules using only built-in Spark functions: repetition counts and similarity to a trusted corpus.

The similarity score, ``likeness``, is the log-likelihood ratio of two multinomials over hashed n-grams, one fitted on
trusted texts and one on the raw corpus (Xie et al., "Data Selection for Language Models via Importance Resampling",
2023). It is normalised by the text's n-gram count and compared with a fixed threshold, so filtering is deterministic.

The n-grams are word unigrams, word bigrams and runs of ASCII punctuation. Punctuation is tokenised separately so that
markup has the same weight regardless of the adjacent word.
"""

import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    concat_ws,
    explode_outer,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    posexplode,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from barlake.functions.building import array_literal
from barlake.llm.frames import let, split_words
from barlake.llm.text import WORD_PATTERN

_PUNCTUATION_PATTERN = r"\p{Punct}+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_WINDOW = 5


@dataclass(frozen=True)
class LikelihoodRatioModel:
    """The log-likelihood ratio ``ln(p_trusted / p_raw)`` of each n-gram hash bucket."""

    log_ratios: list[float]


def fit_likelihood_ratio_model(
    texts: DataFrame,
    is_trusted: Column,
    is_raw: Column | None = None,
    bucket_bits: int = 14,
    prior: float = 2.0,
) -> LikelihoodRatioModel:
    """Fit the model by counting the n-grams of ``text`` in one pass.

    Each task shuffles at most one row per bucket, and the driver collects at most one row per bucket.

    ``is_trusted`` and ``is_raw`` flag which corpora a row belongs to; null means false, and every row is raw by
    default. The trusted multinomial is smoothed towards the raw one with ``prior`` pseudocounts per bucket, so a small
    trusted corpus gives ratios near one and an empty one rejects nothing. Null texts have no n-grams; duplicate rows
    are counted each time.
    """
    n_buckets = 1 << bucket_bits
    corpus_flags = [
        lit(True if flag is None else flag).eqNullSafe(True).cast("int")
        for flag in (is_trusted, is_raw)
    ]
    ngrams = _explode_ngrams(
        texts.select(_null_to_empty(col("text")), *corpus_flags).toDF(
            "text", "trusted", "raw"
        )
    )
    trusted_counts = [0] * n_buckets
    raw_counts = [1] * n_buckets
    by_bucket = ngrams.groupBy(col("ngram").bitwiseAND(n_buckets - 1))
    for bucket, n_trusted, n_raw in by_bucket.agg(
        F.sum("trusted"), F.sum("raw")
    ).collect():
        trusted_counts[bucket] += n_trusted
        raw_counts[bucket] += n_raw

    total_prior = prior * n_buckets
    total_trusted = sum(trusted_counts)
    total_raw = sum(raw_counts)
    scaled_counts = [
        n_trusted * total_raw / n_raw
        for n_trusted, n_raw in zip(trusted_counts, raw_counts, strict=True)
    ]
    return LikelihoodRatioModel(
        [
            math.log((count + total_prior) / (total_trusted + total_prior))
            for count in scaled_counts
        ]
    )


def apply_rules(
    documents: DataFrame,
    model: LikelihoodRatioModel,
    threshold: float = -0.1,
    min_words: int = 10,
    max_repeated_percent: int = 20,
) -> DataFrame:
    """Add quality metrics and filter flags to each document, in one pass without a shuffle.

    The metrics are ``n_words``; ``word_chars``, the number of characters in words; ``n_symbols``, the number of
    characters in ``#*$%&|<>``; ``n_dup_lines``, the number of lines that contain a word and duplicate an earlier line;
    ``n_repeat_words``, the number of words covered by repeated 5-grams; and ``likeness``, the mean log-likelihood ratio
    of the text's n-grams. All are zero for a null or empty text.

    ``base_failed`` flags texts with fewer than ``min_words`` words or more than ``max_repeated_percent`` of their words
    in repeated 5-grams. Other texts are ``kept`` if ``likeness`` is at least ``threshold``. Results depend only on the
    full text, so identical texts get identical flags and ids may be null or duplicated.
    """
    windows_column, sorted_column = (f"_{uuid.uuid4().hex}" for _ in range(2))
    metric_columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "likeness"]
    df = documents.drop(*metric_columns, "n_repeat_words", "base_failed", "kept")
    df = df.select(
        "*",
        _inline_struct(_compute_text_metrics(_null_to_empty(col("text")), model)).alias(
            *metric_columns, windows_column
        ),
    )
    # array_distinct and sort_array use codegen only outside a lambda, and most texts need only array_distinct.
    has_repeats = size(array_distinct(windows_column)) < size(windows_column)
    df = df.select(
        "*",
        _inline_struct(F.struct(when(has_repeats, sort_array(windows_column)))).alias(
            sorted_column
        ),
    )
    n_repeat_words = when(
        col(sorted_column).isNotNull(),
        _count_words_in_repeats(col(windows_column), col(sorted_column)),
    )
    df = df.select(
        "*",
        _inline_struct(F.struct(n_repeat_words.otherwise(0).cast("long"))).alias(
            "n_repeat_words"
        ),
    )

    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeated_percent * n_words
    )
    flags = {
        "base_failed": base_failed,
        "kept": ~base_failed & (col("likeness") >= threshold),
    }
    return df.drop(windows_column, sorted_column).withColumns(flags)


def _explode_ngrams(texts: DataFrame) -> DataFrame:
    """Return one row per hashed ``ngram``, using generators instead of lambdas so that every step supports codegen."""
    text, tokens = col("text"), col("tokens")
    token_lists = texts.select(
        "*",
        posexplode_outer(array(split_words(text), _extract_punctuation(text))).alias(
            "list", "tokens"
        ),
    )
    with_orders = token_lists.withColumn(
        "order", explode_outer(sequence(lit(1), 2 - col("list")))
    )
    exploded = with_orders.select("*", posexplode(tokens).alias("at", "token"))
    next_token = when(col("order") == 2, get(tokens, col("at") + 1))
    return exploded.withColumn("ngram", xxhash64("token", next_token))


def _compute_text_metrics(text: Column, model: LikelihoodRatioModel) -> Column:
    """Return a struct of a text's basic counts, its ``likeness`` score and the hashes of its five-word ``windows``."""
    log_ratios = array_literal(model.log_ratios, "double")
    bucket_mask = len(model.log_ratios) - 1
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def sum_log_ratios(values: Column, hash_fn: Callable[[Column], Column]) -> Column:
        return aggregate(
            values,
            lit(0.0),
            lambda acc, value: acc + log_ratios[hash_fn(value).bitwiseAND(bucket_mask)],
        )

    def build_metrics(words: Column, punctuation: Column, bigrams: Column) -> Column:
        total_log_ratio = (
            sum_log_ratios(words, xxhash64)
            + sum_log_ratios(bigrams, lambda bigram: bigram)
            + sum_log_ratios(punctuation, xxhash64)
        )
        # A five-word window is covered by the bigrams starting at its first, third and fourth words.
        windows = transform(
            bigrams,
            lambda bigram, i: xxhash64(
                bigram, get(bigrams, i + 2), get(bigrams, i + 3)
            ),
        )
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(concat_ws("", punctuation), lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines,
                lambda word_lines: size(word_lines) - size(array_distinct(word_lines)),
            ),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()],
            (
                total_log_ratio / greatest(2 * size(words) + size(punctuation), lit(1))
            ).alias("likeness"),
            F.slice(
                windows, 1, greatest(size(words) - _REPEAT_WINDOW + 1, lit(0))
            ).alias("windows"),
        )

    def build_metrics_from_words(words: Column) -> Column:
        bigrams = transform(words, lambda word, i: xxhash64(word, get(words, i + 1)))
        return let(
            _extract_punctuation(text),
            lambda punctuation: let(
                bigrams, lambda hashes: build_metrics(words, punctuation, hashes)
            ),
        )

    return let(split_words(text), build_metrics_from_words)


def _count_words_in_repeats(windows: Column, sorted_windows: Column) -> Column:
    """Count the words covered by at least one repeated window. ``sorted_windows`` holds the same hashes, sorted.

    Windows that occur only once keep their original order, so a single two-pointer scan over them and ``windows``
    distinguishes them from the repeated ones.
    """

    def count_covered_words(singletons: Column) -> Column:
        def update_state(state: Column, window: Column) -> Column:
            singleton_index = state["passed"]
            overlap = state["overlap"]
            n_covered = state["words"]
            after_singleton = make_state(
                singleton_index + 1, greatest(overlap - 1, lit(0)), n_covered
            )
            after_repeat = make_state(
                singleton_index,
                lit(_REPEAT_WINDOW - 1),
                n_covered + _REPEAT_WINDOW - overlap,
            )
            return when(
                window == get(singletons, singleton_index), after_singleton
            ).otherwise(after_repeat)

        return aggregate(windows, make_state(lit(0), lit(0), lit(0)), update_state)[
            "words"
        ]

    def make_state(
        singleton_index: Column, overlap: Column, n_covered: Column
    ) -> Column:
        return F.struct(
            singleton_index.alias("passed"),
            overlap.alias("overlap"),
            n_covered.alias("words"),
        )

    duplicates = F.filter(
        sorted_windows, lambda window, i: window == get(sorted_windows, i + 1)
    )
    return let(array_except(windows, duplicates), count_covered_words)


def _inline_struct(struct: Column) -> Column:
    """Expand a struct into columns with a single-row generator, so Spark does not recompute them at each reference."""
    return inline_outer(array(struct))


def _extract_punctuation(text: Column) -> Column:
    return regexp_extract_all(text, lit(_PUNCTUATION_PATTERN), 0)


def _null_to_empty(text: Column) -> Column:
    return coalesce(text.cast("string"), lit(""))
