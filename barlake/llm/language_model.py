"""An n-gram language model stored in a log-frequency Bloom filter (Talbot and Osborne, 2007).

A count c is quantised to the level ``1 + floor(log2 c)``, and the n-gram is inserted once for each level up to its
own. A lookup probes increasing levels until the first miss. Most n-grams are rare, so the filter needs just over one
byte per n-gram. False positives can only overestimate a level, and rarely by more than one; an n-gram's count is also
capped at the counts of its sub-n-grams. Probabilities use Jelinek-Mercer interpolation across all orders.

The filter is sharded. Each shard is built by one task and sized to its contents, so the false positive rate stays
constant as the corpus grows. The filter is broadcast if its measured size is within the limit. Otherwise, n-grams are
shuffled to the shards for lookup, which produces the same scores.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barlake.llm import bloom
from barlake.llm.arrays import (
    sizes_to_offsets,
    is_group_start,
    splitmix64,
    row_sums,
    sum_by_key,
    values_at,
)
from barlake.llm.batches import (
    from_list_array,
    apply_text_udf,
    iter_text_slices,
    to_list_array,
    encode_utf8,
)
from barlake.llm.frames import pack_row, unpack_row, with_struct_fields
from barlake.llm.word_counts import START, UnigramModel, count_words, hash_tokens
from barlake.workspace import stage_table

MAX_BROADCAST_BYTES = 256 << 20
NGRAMS_PER_SHARD = 1 << 20

# Keep enough shards for good parallelism, even on a small corpus.
_MIN_SHARDS = 64
_NGRAMS_PER_FLUSH = 1 << 21
_BLOCK_BYTES = 8 << 20
_PART_BYTES = 64 << 20
_SCORES_SCHEMA = "score double, perplexity double"

LevelLookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SmoothingConfig:
    """Smoothing parameters for the n-gram model.

    ``order`` is the maximum n-gram length, ``weight`` is the interpolation weight of each order against the lower
    orders, and ``added`` is the add-k constant for unigrams.
    """

    order: int = 2
    weight: float = 0.5
    added: float = 0.1

    def __post_init__(self):
        if self.order < 1 or not 0 <= self.weight < 1 or self.added <= 0:
            raise ValueError(
                "the order must be positive, the weight below one and the added count above zero"
            )


@dataclass(frozen=True)
class BloomLanguageModel:
    """A fitted model: a staged table of non-empty filter shards (``shard``, ``bits``) and the metadata to query it."""

    shards: DataFrame
    n_shards: int
    n_bytes: int
    n_tokens: int
    n_types: int
    smoothing: SmoothingConfig

    def score(
        self, documents: DataFrame, most_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Add ``score``, the log10 probability of each full text, and its per-token ``perplexity``.

        A null or empty text is scored as a single end token. Scores depend only on the text, so ids may be null or
        duplicated.
        """
        score_fn = partial(
            _score_texts,
            smoothing=self.smoothing,
            n_tokens=self.n_tokens,
            n_types=self.n_types,
        )
        if self.n_bytes + 16 * self.n_shards > most_broadcast_bytes:
            return self._score_in_blocks(documents, score_fn)

        n_shards = self.n_shards
        broadcast_filter = documents.sparkSession.sparkContext.broadcast(
            _concat_shards([self.shards.toArrow()], range(n_shards))
        )

        def lookup_levels(keys: np.ndarray) -> np.ndarray:
            return probe_levels(
                *broadcast_filter.value, bloom.word_indices(keys, n_shards), keys
            )

        return with_struct_fields(
            documents,
            apply_text_udf(
                partial(score_fn, levels_of=lookup_levels), _SCORES_SCHEMA, "text"
            ),
        )

    def _score_in_blocks(
        self,
        documents: DataFrame,
        score_fn: Callable[[list[bytes], LevelLookup], tuple],
    ) -> DataFrame:
        """Score without a broadcast by hashing documents into blocks and looking up each block's distinct n-grams.

        A frequent n-gram is looked up only once per block, which avoids key skew. Responses contain only the levels,
        in the order of the block's sorted n-gram keys, so each block recomputes its keys to match them up.
        """
        n_shards = self.n_shards
        order = self.smoothing.order
        parallelism = documents.sparkSession.sparkContext.defaultParallelism
        shards_per_partition = -(
            -n_shards // max(parallelism, self.n_bytes // _PART_BYTES)
        )
        n_blocks = max(
            parallelism,
            (documents.agg(F.sum(length(encode_utf8()) + 64)).first()[0] or 0)
            // _BLOCK_BYTES,
        )
        block_id = pmod(xxhash64("doc_id", "text"), lit(n_blocks))
        packed_rows = pack_row(documents, block=block_id)
        schema = StructType(
            [packed_rows.schema["row"], *StructType.fromDDL(_SCORES_SCHEMA)]
        ).toNullable()
        arrow_schema = to_arrow_schema(schema)

        def get_distinct_ngrams(texts: pa.Array) -> np.ndarray:
            key_arrays = [
                keys
                for _, chunk in iter_text_slices(texts)
                for keys in ngram_keys(*hash_tokens(chunk), order)
            ]
            sorted_keys = np.sort(np.concatenate(key_arrays))
            return sorted_keys[is_group_start(sorted_keys)]

        def build_requests(rows: pa.Table) -> pa.Table:
            keys = get_distinct_ngrams(rows["text"])
            partition_ids, offsets = _unique_with_offsets(
                bloom.word_indices(keys, n_shards) // shards_per_partition
            )
            block_ids = pa.repeat(rows["block"][0], len(partition_ids))
            key_lists = to_list_array(keys.view(np.int64), offsets)
            return pa.table(
                {"block": block_ids, "part": partition_ids, "keys": key_lists}
            )

        def score_block(rows: pa.Table, block_responses: pa.Table) -> pa.Table:
            texts = (
                pc.struct_field(rows["row"], "text").cast(pa.binary()).fill_null(b"")
            )
            lookup_levels = partial(
                values_at,
                get_distinct_ngrams(texts),
                from_list_array(block_responses.sort_by("part")["levels"])[0],
            )
            score, perplexity = np.hstack(
                [score_fn(chunk, lookup_levels) for _, chunk in iter_text_slices(texts)]
            )
            return pa.table(
                {"row": rows["row"], "score": score, "perplexity": perplexity}
            ).cast(arrow_schema)

        texts_by_block = documents.select(
            block_id.alias("block"), encode_utf8().alias("text")
        ).groupBy("block")
        responses = self._answers(
            texts_by_block.applyInArrow(
                build_requests, "block long, part long, keys array<long>"
            ),
            shards_per_partition,
        )
        scored = (
            packed_rows.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(score_block, schema)
        )
        return unpack_row(scored, score=col("score"), perplexity=col("perplexity"))

    def _answers(self, requests: DataFrame, shards_per_partition: int) -> DataFrame:
        """Look up the levels of the requested ``keys``.

        Each task loads one partition of the filter (a range of shards), then streams the requests for that partition.
        """
        n_shards = self.n_shards

        def probe_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shard_batches, partition_filter = [], None
            for batch in batches:
                shard_batches.append(batch.select(["shard", "bits"]).drop_null())
                if len(request_batch := batch.filter(batch["keys"].is_valid())):
                    first_shard = (
                        request_batch["part"][0].as_py() * shards_per_partition
                    )
                    partition_filter = partition_filter or _concat_shards(
                        shard_batches,
                        range(first_shard, first_shard + shards_per_partition),
                    )
                    keys, offsets = from_list_array(request_batch["keys"])
                    keys = keys.view(np.uint64)
                    levels = probe_levels(
                        *partition_filter,
                        bloom.word_indices(keys, n_shards) - first_shard,
                        keys,
                    )
                    yield request_batch.select(["block", "part"]).append_column(
                        "levels", to_list_array(levels, offsets)
                    )

        shards = self.shards.withColumn(
            "part", expr(f"shard div {shards_per_partition}")
        )
        shards_and_requests = shards.unionByName(requests, allowMissingColumns=True)
        partitioned = shards_and_requests.repartitionById(
            -(-n_shards // shards_per_partition), col("part").cast("int")
        )
        shards_first = partitioned.sortWithinPartitions(col("bits").isNull())
        return shards_first.mapInArrow(
            probe_partition, "block long, part long, levels array<byte>"
        )


def fit_language_model(
    documents: DataFrame,
    smoothing: SmoothingConfig = SmoothingConfig(),
    bits_per_entry: int = 8,
    words: UnigramModel | None = None,
) -> BloomLanguageModel:
    """Compute exact n-gram counts over ``text``, up to the model's order, and store them in a Bloom filter.

    Eight ``bits_per_entry`` give a false positive rate of about 3% per probe. Supply ``words`` to save a pass if word
    counts for the same documents already exist. Duplicate rows are counted each time. Empty input produces a model
    that treats every token as the unknown token.
    """
    words = words or count_words(documents)
    n_shards = max(
        _MIN_SHARDS, -(-words.n_tokens * smoothing.order // NGRAMS_PER_SHARD)
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for _, texts in iter_text_slices(batch["text"]):
                buffer += ngram_keys(*hash_tokens(texts), smoothing.order)
                if sum(map(len, buffer)) >= _NGRAMS_PER_FLUSH:
                    yield _count_by_shard(np.concatenate(buffer), n_shards)
                    buffer = []
        if buffer:
            yield _count_by_shard(np.concatenate(buffer), n_shards)

    def build_shard(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys, counts = sum_by_key(
            (from_list_array(batch["keys"])[0], from_list_array(batch["counts"])[0])
            for batch in batches
        )
        bits = build_log_frequency_filter(
            keys.view(np.uint64), counts, bits_per_entry
        ).tobytes()
        yield pa.record_batch(
            {"shard": [group_key[0].as_py()], "bits": [bits], "n_bytes": [len(bits)]}
        )

    texts = documents.select(encode_utf8().alias("text"))
    partial_counts = texts.mapInArrow(
        count_ngrams, "shard long, keys array<long>, counts array<int>"
    )
    shards = stage_table(
        partial_counts.groupBy("shard").applyInArrow(
            build_shard, "shard long, bits binary, n_bytes long"
        ),
        "filter",
    )
    n_bytes = shards.agg(F.sum("n_bytes")).first()[0] or 0
    return BloomLanguageModel(
        shards, n_shards, n_bytes, words.n_tokens, words.n_types, smoothing
    )


def ngram_keys(tokens: np.ndarray, offsets: np.ndarray, order: int) -> list[np.ndarray]:
    """Hash the n-gram ending at each token, for each n from 1 to ``order``. Texts are padded with start tokens."""
    keys = [tokens]
    for _ in range(1, order):
        keys.append(
            splitmix64(
                splitmix64(_before(keys[-1], offsets, START), salt=len(keys)) ^ tokens
            )
        )
    return keys


def build_log_frequency_filter(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build a Bloom filter from distinct keys, inserting each at every level up to its quantised count."""
    levels = np.frexp(counts)[1]
    words = np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        bloom.insert(words, splitmix64(keys, salt=level))
    return words


def probe_levels(
    words: np.ndarray, offsets: np.ndarray, shard_ids: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return each key's level: the number of consecutive successful probes in its shard of ``words``."""
    starts = offsets[shard_ids]
    sizes = offsets[shard_ids + 1] - offsets[shard_ids]
    levels = np.zeros(len(keys), np.int8)
    active = np.arange(len(keys))
    for level in range(1, 64):
        active = active[
            bloom.contains(
                words,
                splitmix64(keys[active], salt=level),
                starts[active],
                sizes[active],
            )
        ]
        if len(active) == 0:
            break
        levels[active] = level
    return levels


def _concat_shards(
    tables: list[pa.Table | pa.RecordBatch], shard_ids: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated 64-bit words and offsets of a range of shards. A missing shard becomes one zero word."""
    bits_by_shard = {
        shard.as_py(): bits
        for table in tables
        for shard, bits in zip(table["shard"], table["bits"], strict=True)
    }
    words = [
        np.frombuffer(
            bits_by_shard[shard].as_buffer() if shard in bits_by_shard else bytes(8),
            np.uint64,
        )
        for shard in shard_ids
    ]
    return np.concatenate(words), sizes_to_offsets(np.array(list(map(len, words))))


def _unique_with_offsets(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and the offsets of their runs."""
    starts = np.flatnonzero(is_group_start(sorted_values))
    return sorted_values[starts], np.append(starts, len(sorted_values))


def _count_by_shard(ngrams: np.ndarray, n_shards: int) -> pa.RecordBatch:
    """Pre-aggregate n-gram counts before the shuffle, with one row per shard. Each shard covers a hash range."""
    keys, counts = np.unique(ngrams, return_counts=True)
    shard_ids, offsets = _unique_with_offsets(bloom.word_indices(keys, n_shards))
    list_columns = {
        "keys": to_list_array(keys.view(np.int64), offsets),
        "counts": to_list_array(counts.astype(np.int32), offsets),
    }
    return pa.record_batch({"shard": shard_ids, **list_columns})


def _score_texts(
    texts: list[bytes],
    levels_of: LevelLookup,
    smoothing: SmoothingConfig,
    n_tokens: int,
    n_types: int,
) -> tuple:
    """Compute the log10 probability and perplexity of each text."""
    tokens, offsets = hash_tokens(texts)

    def estimate_counts(keys: np.ndarray) -> np.ndarray:
        """Estimate each key's count as the geometric mean of the lowest and highest counts at its level."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        upper_bounds = np.exp2(levels_of(unique_keys).astype(np.float64))
        return np.sqrt(upper_bounds / 2 * (upper_bounds - 1))[inverse]

    unigrams, *higher_orders = ngram_keys(tokens, offsets, smoothing.order)
    counts = np.minimum(estimate_counts(unigrams), n_tokens)
    probabilities = (counts + smoothing.added) / (
        n_tokens + smoothing.added * (n_types + 1)
    )
    # Every training text has one start and one end, so the end token's count is also the start context's count.
    start_counts = counts[offsets[1:] - 1]
    for keys in higher_orders:
        context_counts = _before(counts, offsets, start_counts)
        counts = np.minimum(estimate_counts(keys), np.minimum(counts, context_counts))
        weights = smoothing.weight * (context_counts > 0)
        probabilities = (
            weights * counts / np.maximum(context_counts, 1)
            + (1 - weights) * probabilities
        )
    scores = row_sums(np.log10(probabilities), offsets)
    return scores, 10 ** (-scores / np.diff(offsets))


def _before(
    values: np.ndarray, offsets: np.ndarray, fill_value: np.ndarray
) -> np.ndarray:
    """Lag ``values`` by one token within each text, using ``fill_value`` for the first token."""
    shifted = np.roll(values, 1)
    shifted[offsets[:-1]] = fill_value
    return shifted
