"""Find instrument pairs with similar returns using locality-sensitive hashing (LSH) instead of a cross join.

Each vector is hashed to a 64-byte signature using 512 random hyperplanes (Charikar, "Similarity Estimation
Techniques from Rounding Algorithms", STOC 2002). Similar vectors are likely to share a bucket in at least one LSH
band, and only signatures are replicated across bands. Each bucket is filtered with one matrix multiplication, and
full vectors are joined back only for the candidate pairs. The UDFs are nested and call nothing else from this
package, so it does not need to be installed on executors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    transform,
    xxhash64,
    zip_with,
)

from barlake.models.vectors import build_return_vectors, array_sum
from barlake.operators.skew import broadcast_or_salted_join
from barlake.workspace import stage_table

_TILE_KEYS = ("band", "bucket", "low_block", "high_block")
_SIGNATURE_BITS = 512


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters: ``bands`` bands of ``bits`` signature bits each."""

    bits: int
    bands: int

    @classmethod
    def sized_for(
        cls,
        num_vectors: int,
        threshold: float,
        miss_rate: float,
        bucket_rows: int = 128,
    ) -> "Banding":
        """Choose enough bits to keep buckets small and enough bands to reach about ``miss_rate`` at the threshold."""
        bits = max(4, math.ceil(math.log2(max(num_vectors, 1) / bucket_rows)))
        return cls(
            bits,
            math.ceil(-math.log(miss_rate) / _collision_probability(threshold) ** bits),
        )

    def places(self, seed: int) -> np.ndarray:
        """Sample the signature bit indices used by each band."""
        rng = np.random.default_rng(seed)
        return np.array(
            [
                rng.choice(_SIGNATURE_BITS, self.bits, replace=False)
                for _ in range(self.bands)
            ]
        )


def find_similar_pairs(
    returns: DataFrame,
    threshold: float = 0.8,
    min_moves: int = 20,
    miss_rate: float = 0.01,
    block_rows: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Return ``isin_a``, ``isin_b`` and their exact cosine ``similarity`` for pairs at or above the threshold.

    The false negative rate is about ``miss_rate`` at the threshold and much lower for more similar pairs.
    Buckets are never truncated: those over ``block_rows`` vectors are split into blocks compared across tasks.
    """

    @arrow_udf("binary")
    def compute_signature(column: pa.Array) -> pa.Array:
        matrix = column.flatten().to_numpy().reshape(len(column), -1)
        bits = (
            matrix
            @ np.random.default_rng(seed).standard_normal(
                (matrix.shape[1], _SIGNATURE_BITS)
            )
            > 0
        )
        return pa.array(map(bytes, np.packbits(bits, axis=1)), pa.binary())

    norm = sqrt(array_sum(transform("vector", lambda value: value * value))).alias(
        "length"
    )
    vectors = build_return_vectors(returns).filter(col("moves") >= min_moves)
    hashed = stage_table(
        vectors.select(
            "isin", "vector", norm, compute_signature("vector").alias("signature")
        ),
        "vectors",
    )
    band_bits = Banding.sized_for(hashed.count(), threshold, miss_rate).places(seed)
    pairs = _filter_candidate_pairs(
        _assign_tiles(hashed.select("isin", "signature"), band_bits, block_rows),
        band_bits,
        threshold,
    )

    for side in "ab":
        pairs = pairs.join(
            hashed.toDF(*[f"{name}_{side}" for name in hashed.columns]), f"isin_{side}"
        )
    cosine = (
        array_sum(zip_with("vector_a", "vector_b", lambda a, b: a * b))
        / col("length_a")
        / col("length_b")
    )
    scored_pairs = pairs.select(
        "isin_a", "isin_b", least(cosine, lit(1.0)).alias("similarity")
    )
    return scored_pairs.filter(col("similarity") >= threshold)


def _collision_probability(cosine: float) -> float:
    """Return the probability that two vectors with this cosine lie on the same side of a random hyperplane."""
    return 1 - math.acos(cosine) / math.pi


def _assign_tiles(
    signatures: DataFrame, band_bits: np.ndarray, block_rows: int
) -> DataFrame:
    """Assign each signature to one bucket per band, replicating it once per block in oversized buckets."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint8)
            bits = np.unpackbits(packed).reshape(-1, _SIGNATURE_BITS)
            for band, bit_indices in enumerate(band_bits):
                buckets = pa.array(
                    bits[:, bit_indices] @ (1 << np.arange(len(bit_indices)))
                )
                yield batch.append_column(
                    "band", pa.repeat(band, len(batch))
                ).append_column("bucket", buckets)

    bucketed = signatures.mapInArrow(
        assign_buckets, "isin string, signature binary, band bigint, bucket bigint"
    )
    large_buckets = stage_table(
        bucketed.groupBy("band", "bucket").count().filter(col("count") > block_rows),
        "large-buckets",
    )
    num_blocks = coalesce(ceil(col("count") / block_rows), lit(1))
    return (
        broadcast_or_salted_join(bucketed, large_buckets, ["band", "bucket"])
        .withColumn("block", pmod(xxhash64("isin"), num_blocks))
        .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .select(*_TILE_KEYS, "block", *signatures.columns)
    )


def _filter_candidate_pairs(
    tiles: DataFrame, band_bits: np.ndarray, threshold: float
) -> DataFrame:
    """Keep pairs in each tile whose bit agreement is at most four standard errors below that at the threshold."""
    expected = _collision_probability(threshold)
    min_agreement = expected - 4 * math.sqrt(
        expected * (1 - expected) / _SIGNATURE_BITS
    )

    def find_candidates(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        band, _, low_block, high_block = (part.as_py() for part in key)
        packed = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint8)
        signs = np.unpackbits(packed).reshape(-1, _SIGNATURE_BITS) * np.float32(2) - 1
        low_rows, high_rows = (
            np.flatnonzero(tile["block"].to_numpy() == block)
            for block in (low_block, high_block)
        )
        is_similar = (
            signs[low_rows] @ signs[high_rows].T
            >= (2 * min_agreement - 1) * _SIGNATURE_BITS
        )
        i, j = np.nonzero(
            np.triu(is_similar, 1) if low_block == high_block else is_similar
        )
        left, right = low_rows[i], high_rows[j]
        # Emit each pair only from the first band it collides in, so no deduplication step is needed.
        for bit_indices in band_bits[:band] if len(left) else ():
            buckets = (signs[:, bit_indices] > 0) @ (1 << np.arange(len(bit_indices)))
            is_new = buckets[left] != buckets[right]
            left, right = left[is_new], right[is_new]
        return pa.table(
            {"one": tile["isin"].take(left), "other": tile["isin"].take(right)}
        )

    pairs = tiles.groupBy(*_TILE_KEYS).applyInArrow(
        find_candidates, "one string, other string"
    )
    return pairs.select(
        least("one", "other").alias("isin_a"), greatest("one", "other").alias("isin_b")
    )
