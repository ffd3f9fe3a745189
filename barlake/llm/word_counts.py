"""An exact unigram model with add-k smoothing, used as the baseline for approximate language models.

Each text is tokenised into ASCII-lowercased words plus one end token. Tokens are identified by a 64-bit hash.
The vocabulary is unbounded, so only the most frequent words are broadcast. These cover nearly all tokens and
every skewed key. Counts for rarer words are looked up with a join.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    size,
    struct,
)

from barlake.llm.arrays import (
    sizes_to_offsets,
    splitmix64,
    row_sums,
    sum_by_key,
    values_at,
)
from barlake.llm.batches import (
    apply_text_udf,
    iter_text_slices,
    to_list_array,
    encode_utf8,
)
from barlake.llm.frames import unpack_row
from barlake.llm.text import TextBatch
from barlake.workspace import stage_table

END, START = splitmix64(np.array([0, 1], np.uint64), salt=7)


def hash_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Tokenise texts and return the token hashes and per-text offsets."""
    words = TextBatch(texts).words()
    return np.insert(words.hashes, words.bounds[1:], END), words.bounds + np.arange(
        len(words.bounds)
    )


@dataclass(frozen=True)
class UnigramModel:
    """A staged table of ``count`` per ``token``, with the total count and a histogram of counts by bit length."""

    counts: DataFrame
    n_tokens: int
    types_by_bits: dict[int, int]

    @property
    def n_types(self) -> int:
        """The number of distinct tokens."""
        return sum(self.types_by_bits.values())

    def score(
        self,
        documents: DataFrame,
        *passthrough_cols: Column | str,
        smoothing: float = 0.1,
        most_broadcast: int = 1 << 20
    ) -> DataFrame:
        """Score each document, returning ``passthrough_cols``, ``n_tokens``, ``n_known`` and ``base_score``.

        The score is the sum over tokens of ``log10((count + smoothing) / (n_tokens + smoothing * (n_types + 1)))``.
        Null or empty text counts as one end token. Rows are scored independently, so ids may be null or duplicated.
        Passthrough columns are staged and shuffled once, so exclude the text where possible. At most
        ``most_broadcast`` counts are broadcast; this limit does not affect the result.
        """
        is_frequent = self._frequent(most_broadcast)
        frequent = self.counts.filter(is_frequent).toArrow().sort_by("token")
        lookup = documents.sparkSession.sparkContext.broadcast(
            (frequent["token"].to_numpy(), frequent["count"].to_numpy())
        )

        def score_frequent_tokens(texts: list[bytes]) -> tuple:
            tokens, offsets = hash_tokens(texts)
            unique_tokens, inverse = np.unique(
                tokens.view(np.int64), return_inverse=True
            )
            counts = values_at(*lookup.value, unique_tokens)[inverse]
            rare_tokens = to_list_array(
                tokens.view(np.int64)[counts == 0],
                sizes_to_offsets(counts == 0)[offsets],
            )
            return (
                np.diff(offsets),
                row_sums(np.log10(1 + counts / smoothing), offsets),
                rare_tokens,
            )

        partial_score = apply_text_udf(
            score_frequent_tokens,
            "n_tokens long, gain double, rare array<long>",
            "text",
        )
        scores = documents.select(
            struct(*passthrough_cols).alias("row"), partial_score.alias("partial")
        )
        # Materialise so that task retries cannot assign different row ids on the two sides of the final join.
        scores = stage_table(
            scores.select(
                "row", "partial.*", monotonically_increasing_id().alias("row_id")
            ),
            "scores",
        )

        # Both sides are plain tables, so AQE can split partitions skewed by words rare in training but common here.
        rare_counts = scores.select("row_id", explode("rare").alias("token")).join(
            self.counts.filter(~is_frequent), "token"
        )
        # Sum as decimals so that the result does not depend on row order.
        rare_gain = F.sum(
            log10(1 + col("count") / smoothing).cast("decimal(16, 13)")
        ).cast("double")
        rare_scores = rare_counts.groupBy("row_id").agg(
            count("*").alias("n_rare_known"), rare_gain.alias("rare_gain")
        )
        oov_log_prob = float(
            np.log10(smoothing / (self.n_tokens + smoothing * (self.n_types + 1)))
        )
        return unpack_row(
            scores.withColumn("n_rare", size("rare"))
            .drop("rare")
            .join(rare_scores, "row_id", "left"),
            n_tokens=col("n_tokens"),
            n_known=col("n_tokens") - col("n_rare") + coalesce("n_rare_known", lit(0)),
            base_score=col("n_tokens") * oov_log_prob
            + col("gain")
            + coalesce("rare_gain", lit(0.0)),
        )

    def _frequent(self, max_types: int) -> Column:
        """Return the least restrictive ``count >= 2**k`` filter that matches at most ``max_types`` distinct tokens."""
        exponents = (
            k
            for k in range(63)
            if sum(n for bits, n in self.types_by_bits.items() if bits > k) <= max_types
        )
        return col("count") >= 2 ** next(exponents)


def count_words(documents: DataFrame) -> UnigramModel:
    """Count the tokens in ``text`` without deduplicating rows. Empty input gives a model with an empty vocabulary."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            slice_counts = (
                np.unique(hash_tokens(texts)[0], return_counts=True)
                for _, texts in iter_text_slices(batch["text"])
            )
            tokens, counts = sum_by_key(slice_counts)
            yield pa.record_batch({"token": tokens.view(np.int64), "count": counts})

    partial_counts = documents.select(encode_utf8().alias("text")).mapInArrow(
        count_tokens, "token long, count long"
    )
    counts = stage_table(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
        "word-counts",
    )
    histogram = (
        counts.groupBy(length(F.bin("count"))).agg(count("*"), F.sum("count")).collect()
    )
    return UnigramModel(
        counts,
        sum(n_tokens for *_, n_tokens in histogram),
        {bits: n_types for bits, n_types, _ in histogram},
    )
