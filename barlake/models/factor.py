"""Estimate the dominant common factor in instrument returns.

The instruments-by-dates matrix stays distributed by instrument. Only its products with a small block of
basis vectors are collected to the driver, and their size depends only on the number of dates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, zip_with

from barlake.functions.building import array_literal
from barlake.models.vectors import build_return_vectors, array_sum
from barlake.workspace import checkpoint


def factor_loadings(
    returns: DataFrame, min_days: int = 20, block: int = 128, tolerance: float = 1e-6
) -> DataFrame:
    """Compute each instrument's loading on the leading right singular vector of the returns matrix.

    The factor's sign is chosen to make the sum of the loadings non-negative, so a positive loading means the
    instrument moves with the market.
    """
    vectors = checkpoint(
        build_return_vectors(returns).filter(col("return_days") >= min_days)
    )
    loading = lit(0.0)
    if size_row := vectors.select(size("vector")).first():
        loading = _loading(_leading_eigenvector(vectors, size_row[0], block, tolerance))
        if vectors.agg(F.sum(loading)).first()[0] < 0:
            loading = -loading
    return vectors.select("isin", "return_days", loading.alias("loading"))


def _leading_eigenvector(
    vectors: DataFrame, n_dates: int, block: int, tolerance: float
) -> np.ndarray:
    """Run subspace iteration with a Rayleigh-Ritz step. The result is exact in one pass if ``block >= n_dates``."""
    product = np.random.default_rng(0).standard_normal((n_dates, min(n_dates, block)))
    while True:
        basis = np.linalg.qr(product).Q
        product = _gram_product(vectors, basis)
        eigvals, eigvecs = np.linalg.eigh(basis.T @ product)
        ritz_vector = basis @ eigvecs[:, -1]
        if np.linalg.norm(
            product @ eigvecs[:, -1] - eigvals[-1] * ritz_vector
        ) <= tolerance * abs(eigvals[-1]):
            return ritz_vector


def _gram_product(vectors: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Compute ``matrix.T @ matrix @ basis`` by summing per-partition products."""

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(basis)
        for batch in batches:
            matrix = batch["vector"].flatten().to_numpy().reshape(-1, len(basis))
            total += matrix.T @ (matrix @ basis)
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partial_products = vectors.select("vector").mapInArrow(
        multiply_partition, "cell bigint, value double"
    )
    cell_sums = (
        partial_products.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return cell_sums["value"].to_numpy().reshape(basis.shape)


def _loading(factor: np.ndarray) -> Column:
    weights = array_literal(factor.tolist(), "double")
    return array_sum(zip_with("vector", weights, lambda value, weight: value * weight))
