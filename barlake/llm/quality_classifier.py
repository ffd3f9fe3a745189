"""Classify text quality with a factorisation machine (Rendle, 2010) on hashed words, text statistics and metadata.

Each feature has a linear weight and a latent vector, and each pairwise interaction is the dot product of two vectors.
The sum over all pairs equals ``(sum(v*x)**2 - sum((v*x)**2)) / 2``, so scoring is linear in a text's feature count.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    log2,
    pmod,
    rint,
    signum,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from barlake.llm.arrays import offsets_to_row_indices, row_sums, span_hashes
from barlake.llm.batches import from_list_array, apply_text_udf
from barlake.llm.frames import with_struct_fields
from barlake.llm.text import CharClass, TextBatch, Tokens
from barlake.llm.training import (
    FEATURES_SCHEMA,
    Examples,
    SamplingConfig,
    SparseRows,
    hash_term_frequencies,
    minimise,
    sample_examples,
    sigmoid,
)

_WORD_BITS = 15
_METADATA_BUCKETS = 1024
_N_STATISTICS = 11
_METADATA_OFFSET = 1 << _WORD_BITS
_STATISTICS_OFFSET = _METADATA_OFFSET + _METADATA_BUCKETS
_N_FEATURES = _STATISTICS_OFFSET + _N_STATISTICS

_STEPS, _BATCH = 300, 128
# Prior log-odds, so that a text is classified as good in the absence of evidence.
_PRIOR_BIAS = 2.0


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine: bias, per-feature weights and latent factors, and metadata column names."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...] = ()

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability that a text is good, in one pass without a shuffle.

        Scores depend only on the full text and metadata, so ids may be null or duplicated. Null text is treated as
        empty, and null metadata as a separate category.
        """
        return with_struct_fields(
            documents, struct(self.probability(documents).alias("score"))
        )

    def probability(self, documents: DataFrame) -> Column:
        """Return the score as a column expression on ``documents``. The broadcast model is fixed-size, about 1 MB."""
        broadcast_model = documents.sparkSession.sparkContext.broadcast(
            (self.bias, self.weights, self.factors)
        )

        def score_batch(texts: list[bytes], metadata: pa.Array) -> list[np.ndarray]:
            return [
                sigmoid(
                    compute_margins(
                        document_features(texts, metadata), *broadcast_model.value
                    )[0].astype(np.float64)
                )
            ]

        return apply_text_udf(
            score_batch,
            "score double",
            "text",
            _metadata_buckets(documents, self.metadata),
        )["score"]


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    metadata: Sequence[str] = (),
    rank: int = 8,
    sampling: SamplingConfig = SamplingConfig(),
) -> QualityModel:
    """Fit a quality model on ``labels``, which mark a subset of ``doc_id`` values as good (1) or bad (0).

    ``metadata`` lists additional feature columns; numeric values are bucketed on a log scale. Training uses a sample
    limited by ``sampling``. Invalid labels are ignored. With no valid labels, every text scores about 0.88.
    """
    buckets = _metadata_buckets(documents, metadata)
    features = apply_text_udf(
        lambda *columns: document_features(*columns).as_lists(),
        FEATURES_SCHEMA,
        "text",
        buckets,
    )
    examples = sample_examples(documents, labels, label_column, 2, features, sampling)
    return QualityModel(
        *fit_factorization_machine(examples, rank, sampling.seed), tuple(metadata)
    )


def compute_margins(
    features: SparseRows, bias: float, weights: np.ndarray, factors: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each row's log-odds, plus the per-entry ``v*x`` terms and their row sums for computing gradients."""
    scaled_factors = factors.take(features.columns, axis=0) * features.values[:, None]
    factor_sums = row_sums(scaled_factors, features.bounds)
    sum_of_squares = row_sums(
        np.einsum("ij,ij->i", scaled_factors, scaled_factors), features.bounds
    )
    return (
        bias
        + features.dot(weights)
        + ((factor_sums * factor_sums).sum(axis=1) - sum_of_squares) / 2,
        scaled_factors,
        factor_sums,
    )


def fit_factorization_machine(
    examples: Examples, rank: int, seed: int
) -> tuple[float, np.ndarray, np.ndarray]:
    """Minimise the logistic loss with L2 regularisation (a standard normal prior) on seeded mini-batches."""
    n_examples = examples.features.size
    rng = np.random.default_rng(seed)
    bias = np.array([_PRIOR_BIAS])
    weights = np.zeros(_N_FEATURES, np.float32)
    factors = rng.normal(0, 0.02, (_N_FEATURES, rank)).astype(np.float32)
    l2_penalty = 1 / (n_examples + 1)

    def compute_gradients() -> tuple[np.ndarray, ...]:
        batch_indices = rng.integers(n_examples, size=_BATCH)
        features = examples.features.take(batch_indices)
        row_indices = offsets_to_row_indices(features.bounds)
        log_odds, scaled_factors, factor_sums = compute_margins(
            features, bias[0], weights, factors
        )
        errors = (
            (sigmoid(log_odds) - examples.labels[batch_indices])
            * examples.weights[batch_indices]
            / _BATCH
        )
        weight_terms = (errors[row_indices] * features.values).astype(np.float32)
        factor_terms = (
            factor_sums.take(row_indices, axis=0) - scaled_factors
        ) * weight_terms[:, None]
        factor_grad = np.stack(
            [
                np.bincount(features.columns, terms, _N_FEATURES)
                for terms in factor_terms.T
            ],
            1,
            dtype=np.float32,
        )
        weight_grad = np.bincount(features.columns, weight_terms, _N_FEATURES)
        bias_grad = errors.sum() + l2_penalty * (bias - _PRIOR_BIAS)
        return (
            bias_grad,
            weight_grad + l2_penalty * weights,
            factor_grad + l2_penalty * factors,
        )

    minimise(
        [bias, weights, factors],
        compute_gradients,
        [0.05, 0.05, 0.01],
        _STEPS if n_examples else 0,
    )
    return float(bias[0]), weights, factors


def document_features(encoded_texts: list[bytes], metadata: pa.Array) -> SparseRows:
    """Build sparse feature rows: hashed words, then one bucket per metadata column, then the structure statistics."""
    texts = TextBatch(encoded_texts)
    words = texts.words()
    term_frequencies = hash_term_frequencies(words, _WORD_BITS)
    buckets, offsets = from_list_array(metadata)
    metadata_features = SparseRows(offsets, buckets, np.ones(len(buckets), np.float32))
    statistics = SparseRows(
        np.arange(len(texts) + 1) * _N_STATISTICS,
        np.tile(np.arange(_N_STATISTICS), len(texts)),
        _structure_statistics(texts, words, term_frequencies)
        .astype(np.float32)
        .ravel(),
    )
    return term_frequencies.beside(metadata_features, _METADATA_OFFSET).beside(
        statistics, _STATISTICS_OFFSET
    )


def _structure_statistics(
    texts: TextBatch, words: Tokens, term_frequencies: SparseRows
) -> np.ndarray:
    """Compute character class, repetition and length features for each text, scaled to roughly unit magnitude."""
    n_texts = len(texts)
    n_words = np.maximum(words.counts, 1)
    class_counts = np.bincount(
        offsets_to_row_indices(texts.bounds) * len(CharClass) + texts.kinds(),
        minlength=n_texts * len(CharClass),
    )
    class_counts = class_counts.reshape(n_texts, len(CharClass))
    n_visible = np.maximum(class_counts[:, CharClass.PUNCTUATION :].sum(axis=1), 1)
    class_ratios = (
        class_counts[
            :,
            [CharClass.PUNCTUATION, CharClass.SYMBOL, CharClass.DIGIT, CharClass.UPPER],
        ]
        / n_visible[:, None]
    )

    starts = words.window_starts(3)
    trigrams = words.owners[starts] << 40 | (
        span_hashes(words.hashes, starts, starts + 3) >> 24
    ).view(np.int64)
    trigrams.sort()
    repeated_trigram_ratio = (
        np.bincount(trigrams[1:][np.diff(trigrams) == 0] >> 40, minlength=n_texts)
        / n_words
    )
    word_collision_prob = row_sums(term_frequencies.values**4, term_frequencies.bounds)
    short_word_ratio = (
        np.bincount(words.owners[words.ends - words.starts <= 3], minlength=n_texts)
        / n_words
    )
    n_lines = np.diff(
        np.searchsorted(np.flatnonzero(texts.codes == ord("\n")), texts.bounds)
    )

    ratios = np.column_stack(
        [
            class_ratios,
            repeated_trigram_ratio,
            word_collision_prob,
            short_word_ratio,
            1 / np.sqrt(n_words),
        ]
    )
    # Log ratios of word length, line length and text length to their typical values in prose.
    log_lengths = np.log(
        np.column_stack(
            [n_visible / n_words / 5, n_words / n_lines / 30, n_words / 300]
        )
    ) / [1, 4, 4]
    return np.column_stack([3 * np.tanh(2 * ratios), np.clip(log_lengths, -3, 3)])


def _metadata_buckets(documents: DataFrame, column_names: Sequence[str]) -> Column:
    def hash_to_bucket(name: str) -> Column:
        value = col(name)
        if isinstance(documents.select(name).schema[0].dataType, NumericType):
            number = value.cast("double")
            value = signum(number) * rint(log2(1 + F.abs(number)))
        return pmod(xxhash64(lit(name), value.cast("string")), lit(_METADATA_BUCKETS))

    return array(*map(hash_to_bucket, column_names)).cast("array<long>")
