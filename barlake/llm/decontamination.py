"""Detect benchmark questions in a corpus, either verbatim or with different numbers, names and units.

Both sides are converted to templates (:mod:`barlake.llm.templates`), whose sliding windows are hashed and joined.
Windows that align between a document and an item form a passage. It is a leak if it is long enough and its slots are
filled consistently: where the item repeats a value the document does too, and vice versa.

A window that is mostly placeholders would match any list of numbers or names. It is therefore hashed together with
the nearest literal words, to detect copies with different values, and also with its own slot values, to detect
verbatim copies however few literal words the item has.

A size-capped Bloom filter of the benchmark's windows discards nearly all windows of clean text, so texts are read
once and not shuffled. The join removes false positives, so a saturated filter affects run time but not results.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    flatten,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from barlake.llm import bloom
from barlake.llm.arrays import sizes_to_offsets, splitmix64, span_hashes
from barlake.llm.batches import iter_text_slices, to_list_array, encode_utf8
from barlake.llm.frames import document_key, pack_row, unpack_row
from barlake.llm.templates import Template, build_templates
from barlake.llm.text import TextBatch
from barlake.operators.skew import broadcast_or_salted_join
from barlake.workspace import stage_table

# 32 MB, enough for about twenty million windows.
_MOST_FILTER_WORDS = 1 << 22
_MOST_BROADCAST_SLOTS = 1 << 22
_WINDOW_SCHEMA = (
    "window long, place int, slots array<long>, start int, end int, n_tokens int"
)


@dataclass(frozen=True)
class LeakConfig:
    """Thresholds for classifying a passage as a leak.

    Windows have ``window`` tokens. A shorter item forms a single window, but is skipped below ``shortest_item`` tokens
    because it could match by chance. An item with fewer literal words than half a window is matched by its values.
    A passage must match ``least_tokens`` tokens or ``least_share`` of its item. Its consistency is the number of
    distinct slot values, on the side that has fewer, divided by the number of distinct pairs; 1 means one-to-one.
    """

    window: int = 8
    shortest_item: int = 6
    least_tokens: int = 13
    least_share: float = 0.8
    least_consistency: float = 0.75


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, config: LeakConfig = LeakConfig()
) -> DataFrame:
    """Add ``contaminated``, ``n_leaks`` and ``leaks`` to every document. ``benchmark`` needs ``item_id`` and ``text``.

    Each leak records its character range (zero-based, end exclusive), the ``item_id``, the fraction of the item
    that matched, its slot consistency, and whether it is ``reparameterised``. Null and empty texts match nothing on
    either side. Items are deduplicated by text, keeping the smallest id. Duplicate documents get the same result, and
    ids may be null.
    """
    leak = struct(
        "start", "end", "item_id", "coverage", "consistency", "reparameterised"
    )
    by_document = _match_leaked_passages(documents, benchmark, config).groupBy(
        "owner", "version"
    )
    document_leaks = stage_table(
        by_document.agg(sort_array(collect_list(leak)).alias("leaks")), "leaks"
    )
    leaks = coalesce("leaks", array())
    joined = pack_row(documents, **document_key()).join(
        document_leaks, ["owner", "version"], "left"
    )
    return unpack_row(
        joined, contaminated=col("leaks").isNotNull(), n_leaks=size(leaks), leaks=leaks
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: LeakConfig = LeakConfig()
) -> DataFrame:
    """Drop the rows that :func:`find_leaks` flags as contaminated, leaving the rest unchanged."""
    leak_keys = (
        _match_leaked_passages(documents, benchmark, config)
        .select("owner", "version", lit(True).alias("leaks"))
        .distinct()
    )
    packed = pack_row(documents, **document_key())
    joined = broadcast_or_salted_join(
        packed,
        stage_table(leak_keys, "leaking"),
        ["owner", "version"],
        spread_by=["owner"],
    )
    return unpack_row(joined.filter(col("leaks").isNull()))


def _match_leaked_passages(
    documents: DataFrame, benchmark: DataFrame, config: LeakConfig
) -> DataFrame:
    """Return the best-matching leaked passage for each document key and benchmark item."""
    item_windows = stage_table(_item_windows(benchmark, config), "item-windows")
    n_windows, widths = item_windows.agg(count("*"), collect_set(size("slots"))).first()
    candidates = _document_windows(
        documents,
        widths,
        _build_bloom_filter(item_windows, min(4 * n_windows + 1, _MOST_FILTER_WORDS)),
    )
    # Broadcast small benchmarks. Larger ones use a shuffle join, where adaptive query execution splits skewed keys.
    index = (
        broadcast(item_windows)
        if n_windows * config.window <= _MOST_BROADCAST_SLOTS
        else item_windows
    )
    matches = candidates.alias("doc").join(index.alias("item"), "window")
    token_pairs = transform(
        "item.slots",
        lambda value, i: struct(
            (col("item.place") + i).alias("place"),
            value.alias("asked"),
            col("doc.slots")[i].alias("found"),
        ),
    )
    # A passage's windows share one offset. Groups are bounded by the item's window count, and duplicates are removed.
    shift = (col("doc.place") - col("item.place")).alias("shift")
    passages = matches.groupBy(
        "owner", "version", "item_id", "item_key", "reading", shift
    ).agg(
        F.min("doc.start").alias("start"),
        F.max("doc.end").alias("end"),
        F.max("item.n_tokens").alias("item_tokens"),
        array_distinct(flatten(collect_set(token_pairs))).alias("tokens"),
    )

    def count_distinct(values: Column) -> Column:
        return size(array_distinct(values))

    bindings = transform(
        F.filter("tokens", lambda token: token["asked"] != 0),
        lambda slot: slot.dropFields("place"),
    )
    min_distinct = least(
        count_distinct(col("bindings.asked")), count_distinct(col("bindings.found"))
    )
    scored = passages.withColumn("bindings", array_distinct(bindings)).withColumns(
        {
            "coverage": size("tokens") / col("item_tokens"),
            "consistency": coalesce(
                try_divide(min_distinct, size("bindings")), lit(1.0)
            ),
            "reparameterised": exists(
                "bindings", lambda slot: slot["asked"] != slot["found"]
            ),
        }
    )
    is_long_enough = (size("tokens") >= config.least_tokens) | (
        col("coverage") >= config.least_share
    )
    leaks = scored.filter(
        is_long_enough & (col("consistency") >= config.least_consistency)
    )
    # An item can match in both template variants or occur twice in a text. Keep the highest-coverage passage.
    best_match = F.max(
        struct("coverage", "consistency", "reparameterised", "start", "end")
    ).alias("fullest")
    return (
        leaks.groupBy("owner", "version", "item_id", "item_key")
        .agg(best_match)
        .select("*", "fullest.*")
    )


def _item_windows(benchmark: DataFrame, config: LeakConfig) -> DataFrame:
    """Return each distinct item's windows with and without name slots. The latter match single-case copies."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, encoded in iter_text_slices(batch["text"]):
                texts = TextBatch(encoded)
                keys = batch[row_slice].drop_columns("text")
                for detect_names in (True, False):
                    template = build_templates(texts, names=detect_names)
                    counts = template.tokens.counts
                    for width in np.unique(
                        np.minimum(
                            counts[counts >= config.shortest_item], config.window
                        )
                    ).tolist():
                        windows = _build_window_batch(template, width, keys)
                        windows = windows.filter(
                            np.minimum(windows["n_tokens"].to_numpy(), config.window)
                            == width
                        )
                        yield windows.append_column(
                            "reading", pa.repeat(detect_names, len(windows))
                        )

    items = benchmark.groupBy(encode_utf8().alias("text")).agg(
        F.min(col("item_id").cast("long")).alias("item_id")
    )
    items = items.withColumn("item_key", xxhash64("text"))
    return items.mapInArrow(
        extract_windows,
        f"item_id long, item_key long, {_WINDOW_SCHEMA}, reading boolean",
    )


def _document_windows(
    documents: DataFrame, widths: list[int], filter_words: np.ndarray
) -> DataFrame:
    """Return the document windows that pass the benchmark's Bloom filter."""
    bloom_filter = documents.sparkSession.sparkContext.broadcast(filter_words)

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"]):
                template = build_templates(TextBatch(texts))
                keys = batch[row_slice].drop_columns("text")
                for width in widths:
                    yield _build_window_batch(
                        template,
                        width,
                        keys,
                        lambda hashes: bloom.contains(bloom_filter.value, hashes),
                    )

    key_columns = [column.alias(name) for name, column in document_key().items()]
    texts = documents.select(*key_columns, encode_utf8().alias("text"))
    return texts.mapInArrow(
        extract_windows, f"owner long, version int, {_WINDOW_SCHEMA}"
    )


def _build_bloom_filter(item_windows: DataFrame, n_words: int) -> np.ndarray:
    """Build the Bloom filter on the cluster, collecting at most one row per filter word to the driver."""

    def compute_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["window"].to_numpy().view(np.uint64)
            yield pa.record_batch(
                {
                    "word": bloom.word_indices(keys, n_words),
                    "mask": bloom.bit_masks(keys).view(np.int64),
                }
            )

    masks = item_windows.select("window").mapInArrow(
        compute_masks, "word long, mask long"
    )
    merged_masks = masks.groupBy("word").agg(bit_or("mask").alias("mask")).toArrow()
    words = np.zeros(n_words, np.uint64)
    words[merged_masks["word"].to_numpy()] = (
        merged_masks["mask"].to_numpy().view(np.uint64)
    )
    return words


def _build_window_batch(
    template: Template,
    width: int,
    keys: pa.RecordBatch,
    hash_filter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> pa.RecordBatch:
    """Build a batch with one row per hash of each ``width``-token window, prefixed with its text's ``keys``."""
    tokens = template.tokens
    starts, hashes = map(
        np.concatenate, zip(*_window_hashes(template, width), strict=True)
    )
    if hash_filter:
        is_candidate = hash_filter(hashes)
        starts = starts[is_candidate]
        hashes = hashes[is_candidate]
    text_indices = tokens.owners[starts]
    slots = template.values[starts[:, None] + np.arange(width)].view(np.int64)
    columns = {
        "window": hashes.view(np.int64),
        "place": (starts - tokens.bounds[text_indices]).astype(np.int32),
        "slots": to_list_array(slots.ravel(), np.arange(len(starts) + 1) * width),
        "start": (tokens.starts[starts] - template.offsets[text_indices]).astype(
            np.int32
        ),
        "end": (
            tokens.ends[starts + width - 1] - template.offsets[text_indices]
        ).astype(np.int32),
        "n_tokens": tokens.counts[text_indices].astype(np.int32),
    }
    return pa.record_batch(
        {
            **{name: keys[name].take(text_indices) for name in keys.schema.names},
            **columns,
        }
    )


def _window_hashes(
    template: Template, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start token indices and hashes of all windows. Placeholder-heavy windows get multiple hashes."""
    tokens = template.tokens
    is_literal = template.values == 0
    starts = tokens.window_starts(width)
    literals_before = sizes_to_offsets(is_literal)
    n_missing = (width + 1) // 2 - (
        literals_before[starts + width] - literals_before[starts]
    )
    literal_window_starts = starts[n_missing <= 0]
    yield literal_window_starts, span_hashes(
        tokens.hashes, literal_window_starts, literal_window_starts + width
    )

    starts = starts[n_missing > 0]
    n_missing = n_missing[n_missing > 0]
    if len(starts) == 0:
        return
    # Hash the two outer slots by type only: at the edge of a copy, a name or number can merge with its neighbour.
    value_hashes = tokens.hashes[starts[:, None] + np.arange(width)]
    value_hashes[:, 1:-1] += template.values[starts[:, None] + np.arange(1, width - 1)]
    row_offsets = np.arange(len(starts)) * width
    yield starts, span_hashes(value_hashes.ravel(), row_offsets, row_offsets + width)

    # A copy may end on either side of a window, so try every split of the missing literals between the two sides.
    window_indices, n_before = np.nonzero(
        np.arange(n_missing.max() + 1) <= n_missing[:, None]
    )
    starts = starts[window_indices]
    n_after = n_missing[window_indices] - n_before
    literals = np.concatenate([[-1], np.flatnonzero(is_literal), [len(is_literal)]])
    span_starts = np.where(
        n_before,
        literals.take(literals_before[starts] + 1 - n_before, mode="clip"),
        starts,
    )
    span_ends = np.where(
        n_after,
        literals.take(literals_before[starts + width] + n_after, mode="clip") + 1,
        starts + width,
    )
    text_indices = tokens.owners[starts]
    in_bounds = (span_starts >= tokens.bounds[text_indices]) & (
        span_ends <= tokens.bounds[text_indices + 1]
    )
    starts = starts[in_bounds]
    span_starts = span_starts[in_bounds]
    span_ends = span_ends[in_bounds]
    yield starts, splitmix64(
        span_hashes(tokens.hashes, span_starts, span_ends)
        + (starts - span_starts).astype(np.uint64)
    )
