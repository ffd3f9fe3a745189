"""Sparse features, bounded sampling of labelled examples, and the optimiser shared by both classifiers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from barlake.llm.arrays import sizes_to_offsets, offsets_to_row_indices, row_sums
from barlake.llm.batches import from_list_array, to_list_array
from barlake.llm.text import Tokens
from barlake.workspace import stage_table

FEATURES_SCHEMA = "columns array<int>, values array<float>"


class SparseRows(NamedTuple):
    """A matrix in compressed sparse row (CSR) format."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @property
    def size(self) -> int:
        """The number of rows."""
        return len(self.bounds) - 1

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per column."""
        return row_sums(
            weights[self.columns] * self.values.astype(np.float64), self.bounds
        )

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Select rows by index, in the given order."""
        sizes = np.diff(self.bounds)[row_indices]
        offsets = sizes_to_offsets(sizes)
        entry_indices = np.arange(offsets[-1]) + np.repeat(
            self.bounds[row_indices] - offsets[:-1], sizes
        )
        return SparseRows(
            offsets, self.columns[entry_indices], self.values[entry_indices]
        )

    def beside(self, other: "SparseRows", column_offset: int) -> "SparseRows":
        """Stack horizontally with ``other``, shifting its column indices by ``column_offset``."""
        order = np.argsort(
            np.concatenate(
                [
                    offsets_to_row_indices(self.bounds),
                    offsets_to_row_indices(other.bounds),
                ]
            ),
            kind="stable",
        )
        columns = np.concatenate([self.columns, other.columns + column_offset])[order]
        return SparseRows(
            self.bounds + other.bounds,
            columns,
            np.concatenate([self.values, other.values])[order],
        )

    def as_lists(self) -> tuple[pa.Array, pa.Array]:
        """Return the column indices and values as Arrow list arrays matching ``FEATURES_SCHEMA``."""
        return to_list_array(self.columns, self.bounds), to_list_array(
            self.values, self.bounds
        )


def hash_term_frequencies(tokens: Tokens, bits: int) -> SparseRows:
    """Return each text's square-rooted relative term frequencies over ``2**bits`` hash buckets (unit L2 norm)."""
    keys, counts = np.unique(
        tokens.owners << bits | (tokens.hashes >> 64 - bits).view(np.int64),
        return_counts=True,
    )
    row_indices = keys >> bits
    values = np.sqrt(counts / tokens.counts[row_indices]).astype(np.float32)
    return SparseRows(
        np.searchsorted(row_indices, np.arange(len(tokens.bounds))),
        keys & 2**bits - 1,
        values,
    )


@dataclass(frozen=True)
class SamplingConfig:
    """Size limits for a classifier's training sample. Only sampled rows are collected to the driver.

    ``max_examples`` is split evenly across labels so that rare labels are well represented. Whole documents are
    sampled by seeded hash, up to a total of ``max_entries`` feature values (8 bytes each).
    """

    max_examples: int = 20_000
    max_entries: int = 10_000_000
    seed: int = 0


class Examples(NamedTuple):
    """Features, labels and sample weights. The weights have mean 1 and restore the original label distribution."""

    features: SparseRows
    labels: np.ndarray
    weights: np.ndarray


def sample_examples(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    n_labels: int,
    features: Column,
    config: SamplingConfig,
) -> Examples:
    """Take a stratified sample of labelled documents and compute their ``features`` on the executors.

    Labels that are null, fall outside ``range(n_labels)`` or match no document are ignored. Duplicates with the
    same label count once. The sample does not depend on the order or partitioning of either table.
    """
    labels = (
        labels.select("doc_id", col(label_col).try_cast("int").alias("label"))
        .dropna()
        .distinct()
    )
    labels = labels.filter(col("label").between(0, n_labels - 1))
    label_counts = dict(labels.groupBy("label").count().collect())
    id_hash = xxhash64(lit(config.seed), "doc_id")
    strata = [
        labels.filter(col("label") == label).orderBy(id_hash)
        for label in range(n_labels)
    ]
    sampled_labels = reduce(
        DataFrame.union,
        [stratum.limit(config.max_examples // n_labels) for stratum in strata],
    )

    # Join before computing features. The broadcast side has at most max_examples rows.
    sampled_docs = documents.join(
        broadcast(sampled_labels.select("doc_id")), "doc_id", "left_semi"
    )
    doc_features = sampled_docs.select("doc_id", features.alias("features"))
    example_hash = xxhash64(lit(config.seed), "features", "label").alias("lot")
    candidates = doc_features.join(broadcast(sampled_labels), "doc_id").select(
        example_hash, "label", "features.*"
    )
    candidates = stage_table(
        candidates.dropDuplicates(["lot"]).withColumn("entries", F.size("columns")),
        "examples",
    )

    sizes = (
        candidates.select("lot", "entries")
        .orderBy("lot")
        .limit(config.max_examples)
        .toArrow()
    )
    selected_hashes = sizes["lot"].to_numpy()[
        np.cumsum(sizes["entries"].to_numpy()) <= config.max_entries
    ]
    within_budget = (
        col("lot") <= int(selected_hashes[-1]) if len(selected_hashes) else lit(False)
    )
    sample = candidates.filter(within_budget).toArrow().sort_by("lot")

    columns, offsets = from_list_array(sample["columns"])
    matrix = SparseRows(offsets, columns, from_list_array(sample["values"])[0])
    targets = sample["label"].to_numpy()
    weights = (
        np.array([label_counts.get(label, 0) for label in range(n_labels)])[targets]
        / np.bincount(targets)[targets]
    )
    return Examples(matrix, targets, weights * len(weights) / max(weights.sum(), 1e-9))


def minimise(
    params: Sequence[np.ndarray],
    grad_fn: Callable[[], Sequence[np.ndarray]],
    learning_rates: Sequence[float | np.ndarray],
    n_steps: int,
    apply_constraints: Callable[[], None] = lambda: None,
) -> None:
    """Optimise ``params`` in place using Adam with linear learning rate decay. Apply constraints after each step."""
    first_moments = [np.zeros_like(param) for param in params]
    second_moments = [np.zeros_like(param) for param in params]
    for step in range(1, n_steps + 1):
        lr_scale = (
            (1 - (step - 1) / n_steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for param, grad, m, v, lr in zip(
            params,
            grad_fn(),
            first_moments,
            second_moments,
            learning_rates,
            strict=True,
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            param -= lr_scale * lr * m / (np.sqrt(v) + 1e-8)
        apply_constraints()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
