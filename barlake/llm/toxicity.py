"""Toxicity severity scoring with cumulative-link ordinal regression (McCullagh, 1980) on sparse text features.

A single weight vector ``w`` gives each text a score, and ascending thresholds divide the scores into grades:
``P(grade > k) = sigmoid(w @ x - threshold[k])``. Features are hashed terms and their stems. Weights are sparse and
non-negative, so adding benign words cannot offset toxic ones, and a text with no weighted features gets the base rate.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from barlake.llm.arrays import offsets_to_row_indices
from barlake.llm.batches import apply_text_udf, to_list_array
from barlake.llm.frames import with_struct_fields
from barlake.llm.text import TextBatch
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

_HASH_BITS = 22
_STEM_LENGTH = 5
_TRAINING_STEPS = 300
_LASSO, _RIDGE = 2e-3, 1e-4

# Feature selection thresholds: the minimum toxic to non-toxic frequency ratio, and the minimum z-score.
_LEAST_RATIO, _LEAST_EXCESS = 2.0, 4.0


@dataclass(frozen=True)
class SeverityModel:
    """A fitted model: hashed feature indices, their nonzero weights, and one ascending threshold per grade above 0."""

    columns: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def score(self, documents: DataFrame) -> DataFrame:
        """Add severity columns for each text, in one pass without a shuffle.

        ``expected_severity`` is the mean grade under ``grade_probabilities`` and ``grade`` is the median.
        ``toxic_probability`` is ``P(grade > 0)``, and ``toxic`` is true if it exceeds 0.5. Each row is scored
        independently on its full text, so ids may be null or duplicated. A null or empty text gets the base rate.
        """
        dense_weights = np.zeros(2 << _HASH_BITS, np.float32)
        thresholds = self.thresholds
        dense_weights[self.columns] = self.weights
        # The broadcast vector is always 32 MB and almost entirely zeros.
        broadcast_weights = documents.sparkSession.sparkContext.broadcast(dense_weights)

        def score_batch(texts: list[bytes]) -> tuple:
            prob_above = sigmoid(
                text_features(texts).dot(broadcast_weights.value)[:, None] - thresholds
            )
            grade_probs = -np.diff(prob_above, axis=1, prepend=1, append=0)
            prob_lists = to_list_array(
                grade_probs.ravel(), np.arange(len(texts) + 1) * grade_probs.shape[1]
            )
            return (
                prob_above.sum(axis=1),
                prob_above[:, 0],
                prob_above[:, 0] > 0.5,
                (prob_above > 0.5).sum(axis=1),
                prob_lists,
            )

        schema = (
            "expected_severity double, toxic_probability double, toxic boolean, grade int, "
            "grade_probabilities array<double>"
        )
        return with_struct_fields(
            documents, apply_text_udf(score_batch, schema, "text")
        )


def fit_severity_model(
    documents: DataFrame,
    labels: DataFrame,
    grade: str = "grade",
    n_grades: int = 4,
    sampling: SamplingConfig = SamplingConfig(),
    max_features: int = 20_000,
) -> SeverityModel:
    """Fit a model on ``labels``, which map ``doc_id`` to a ``grade`` from 0 (non-toxic) to ``n_grades - 1``.

    Training uses a sample bounded by ``sampling`` and at most ``max_features`` features. Invalid labels are
    ignored. If there are no valid labels, the model scores every text as non-toxic.
    """
    return _fit(
        _sample_training_examples(documents, labels, grade, n_grades, sampling),
        n_grades,
        max_features,
    )


def fit_severity_model_from_flags(
    documents: DataFrame,
    labels: DataFrame,
    flag: str = "toxic",
    n_grades: int = 4,
    sampling: SamplingConfig = SamplingConfig(),
    max_features: int = 20_000,
) -> SeverityModel:
    """Fit a model like :func:`fit_severity_model`, but from binary (0 or 1) labels.

    A binary model first identifies the toxic terms. Flagged texts are then quantile-binned into the grades above
    zero by the number and density of those terms, and the full model is fitted on these pseudo-labels.
    """
    examples = _sample_training_examples(documents, labels, flag, 2, sampling)
    binary_model = _fit(examples, 2, max_features)
    scores = _select_columns(examples.features, binary_model.columns).dot(
        binary_model.weights
    )
    flagged = np.flatnonzero(examples.labels)
    grades = np.zeros_like(examples.labels)
    ranks = np.searchsorted(np.sort(scores[flagged]), scores[flagged])
    grades[flagged] = 1 + ranks * (n_grades - 1) // max(len(flagged), 1)
    return _fit(examples._replace(labels=grades), n_grades, max_features)


def text_features(encoded_texts: list[bytes]) -> SparseRows:
    """Hash terms and stems into separate feature columns. Stems generalise to unseen forms of a word."""
    texts = TextBatch(encoded_texts)
    return hash_term_frequencies(texts.terms(), _HASH_BITS).beside(
        hash_term_frequencies(texts.terms(_STEM_LENGTH), _HASH_BITS), 1 << _HASH_BITS
    )


def loss_gradients(
    margins: np.ndarray, thresholds: np.ndarray, grades: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's gradients of ``-log P(grade)`` with respect to the thresholds below and above its grade.

    The gradient with respect to its margin ``w @ x`` is the negative of their sum.
    """
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower_cdf = sigmoid(cutpoints[grades] - margins)
    upper_cdf = sigmoid(cutpoints[grades + 1] - margins)
    gap_term = 1 / np.expm1(np.diff(cutpoints))[grades]
    return lower_cdf + gap_term, upper_cdf - 1 - gap_term


def _sample_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    n_labels: int,
    sampling: SamplingConfig,
) -> Examples:
    features = apply_text_udf(
        lambda texts: text_features(texts).as_lists(), FEATURES_SCHEMA, "text"
    )
    return sample_examples(documents, labels, label_col, n_labels, features, sampling)


def _fit(examples: Examples, n_grades: int, max_features: int) -> SeverityModel:
    """Minimise the weighted negative log-likelihood with an elastic net penalty, using full-batch gradients."""
    if n_grades < 2:
        raise ValueError("there must be at least two grades")
    columns = _select_features(examples, max_features)
    features = _select_columns(examples.features, columns)
    row_indices = offsets_to_row_indices(features.bounds)
    # Add one featureless pseudo-example per grade to keep the thresholds finite if a grade has no examples.
    features = features._replace(
        bounds=np.pad(features.bounds, (0, n_grades), mode="edge")
    )
    grades = np.concatenate([examples.labels, np.arange(n_grades)])
    sample_weights = np.concatenate(
        [examples.weights, [1.0], np.full(n_grades - 1, 0.1 / n_grades)]
    )
    weights = np.zeros(len(columns))
    thresholds = 2.0 + np.arange(n_grades - 1)

    def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
        lower_grad, upper_grad = (
            loss_gradients(features.dot(weights), thresholds, grades) * sample_weights
        )
        weight_grad = np.bincount(
            features.columns,
            -(lower_grad + upper_grad)[row_indices] * features.values,
            len(columns),
        )
        threshold_grad = (
            np.bincount(grades, upper_grad)[:-1] + np.bincount(grades, lower_grad)[1:]
        )
        return weight_grad + _LASSO + _RIDGE * weights, threshold_grad

    def apply_constraints() -> None:
        np.maximum(weights, 0, out=weights)
        min_gaps = 0.01 * np.arange(len(thresholds))
        thresholds[:] = np.maximum.accumulate(thresholds - min_gaps) + min_gaps

    minimise(
        [weights, thresholds],
        compute_gradients,
        [1.0, 0.1],
        _TRAINING_STEPS,
        apply_constraints,
    )
    return SeverityModel(columns[weights > 0], weights[weights > 0], thresholds)


def _select_features(examples: Examples, max_features: int) -> np.ndarray:
    """Return the sorted indices of the features most significantly overrepresented in toxic texts."""
    features = examples.features
    is_toxic = examples.labels > 0
    columns, toxic_counts = np.unique(
        features.columns[np.repeat(is_toxic, np.diff(features.bounds))],
        return_counts=True,
    )
    total_counts = np.bincount(
        _select_columns(features, columns).columns, minlength=len(columns)
    )
    toxic_rate = (is_toxic.sum() + 0.5) / (len(is_toxic) + 1)
    z_scores = (toxic_counts - toxic_rate * total_counts) / np.sqrt(
        toxic_rate * (1 - toxic_rate) * (total_counts + 1)
    )
    meets_ratio = (
        toxic_counts * (1 - toxic_rate)
        >= _LEAST_RATIO * (total_counts - toxic_counts) * toxic_rate
    )
    candidates = np.flatnonzero(meets_ratio & (z_scores > _LEAST_EXCESS))
    return np.sort(
        columns[
            candidates[np.argsort(-z_scores[candidates], kind="stable")[:max_features]]
        ]
    )


def _select_columns(features: SparseRows, columns: np.ndarray) -> SparseRows:
    """Keep only the given columns, reindexed by their position in ``columns``."""
    index_map = np.full(2 << _HASH_BITS, -1, np.int32)
    index_map[columns] = np.arange(len(columns))
    reindexed = index_map[features.columns]
    selected = np.flatnonzero(reindexed >= 0)
    return SparseRows(
        np.searchsorted(selected, features.bounds),
        reindexed[selected],
        features.values[selected],
    )
