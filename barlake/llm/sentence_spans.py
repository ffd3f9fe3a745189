"""Remove repeated passages from a corpus by hashing sliding windows of sentences (spans).

A sentence ends at a line break, or at a word ending in ``.``, ``!`` or ``?``, optionally followed by a closing quote
or bracket. Spans are compared by a 128-bit hash of their words, ignoring whitespace and ASCII case.

Unpunctuated text, such as a transcript, would be a single sentence that never repeats in full. These run-on sentences
are split after the leftmost longest word of each eight-word window (winnowing: Schleimer et al., 2003). Spans are
generated both with and without these splits, because a sentence may be run-on in only one of the copies.

Copies that start or end mid-sentence may still have no span in common, so all text is also winnowed regardless of
sentence boundaries. Those spans depend only on nearby words, so two copies of a long passage share one at any offset.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    length,
    rank,
    sort_array,
    struct,
    when,
)

from barlake.llm.arrays import is_group_start, splitmix64, span_hashes
from barlake.llm.batches import apply_text_udf, iter_text_slices, encode_utf8
from barlake.llm.frames import document_key, pack_row, unpack_row
from barlake.llm.text import TextBatch, Tokens
from barlake.workspace import drop_staged_table, stage_table

_CLAUSE_WORDS = 8
_SPAN_SCHEMA = (
    "high long, low long, owner long, version int, start int, end int, repeat boolean"
)


@dataclass(frozen=True)
class SpanConfig:
    """Span length settings. A span normally contains ``sentences`` sentences.

    A span is extended by whole sentences until it has ``least_words`` words, so stock phrases such as "Yes. No. Maybe."
    are not removed. It ends early once it has ``ample_words`` words, so long sentences cannot mask a duplicate.
    A sentence of more than ``longest_sentence`` words is run-on, and each of its clauses counts as a sentence.

    A window of ``sentences`` whole sentences with too few words is a duplicate if the preceding or following context
    also matches, up to ``least_words`` words in total. A repeated passage of more than ``longest_sentence`` words
    always contains a span, regardless of punctuation.
    """

    sentences: int = 3
    least_words: int = 20
    ample_words: int = 30
    longest_sentence: int = 50

    def __post_init__(self):
        if not (self.sentences >= 1 and 1 <= self.least_words <= self.ample_words):
            raise ValueError(
                "a span needs a sentence and a word, and ample_words cannot be below least_words"
            )


def remove_repeated_spans(
    documents: DataFrame, config: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove all words covered by a duplicate span from ``text``, keeping each span's first occurrence.

    Occurrences are ordered by ``doc_id`` (nulls last), then by position, so duplicates within a document also count.
    Adds ``removed``, the removed character ranges of the original (0-based, end exclusive), and ``n_removed_chars``.
    No rows are dropped. Texts without duplicates, including null and empty ones, are unchanged; a full copy at least
    one span long becomes empty. Rows with the same id and text count as one document and get the same result.

    ``documents`` is read twice. The result is independent of row order and partitioning, even if tasks are retried.
    """
    cuts = _find_repeated_ranges(documents, config)
    joined = pack_row(documents, **document_key()).join(
        cuts.hint("shuffle_hash"), ["owner", "version"], "left"
    )
    has_cuts = col("cuts").isNotNull()
    text = col("row.text")
    schema = "text string, removed array<struct<start: int, end: int>>"
    edit = apply_text_udf(
        _edit_texts, schema, when(has_cuts, text), sort_array("cuts"), pinned=True
    )
    return unpack_row(
        joined.withColumn("edit", edit),
        text=when(has_cuts, col("edit.text")).otherwise(text),
        n_removed_chars=when(has_cuts, length(text) - length("edit.text"))
        .otherwise(0)
        .cast("long"),
        removed=col("edit.removed"),
    )


def _find_repeated_ranges(documents: DataFrame, config: SpanConfig) -> DataFrame:
    """Return a staged table of the ranges to remove (``cuts``) for each document with duplicate spans.

    As in a partial aggregation, only a span's first occurrence per batch is shuffled by hash, which limits skew from
    very common spans. The spans are staged before the shuffle because a retried task may batch rows differently.
    """
    spans = stage_table(_mark_batch_duplicates(documents, config), "spans")
    hash_window = Window.partitionBy("high", "low").orderBy("owner", "version", "start")
    ranked = spans.filter(~col("repeat")).withColumn(
        "repeat", rank().over(hash_window) > 1
    )
    duplicates_by_doc = ranked.union(spans).filter("repeat").groupBy("owner", "version")
    cuts = stage_table(
        duplicates_by_doc.agg(collect_set(struct("start", "end")).alias("cuts")), "cuts"
    )
    drop_staged_table(spans)
    return cuts


def _mark_batch_duplicates(documents: DataFrame, config: SpanConfig) -> DataFrame:
    """Extract all spans, flag duplicates within each batch as ``repeat``, and merge overlapping duplicates."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            span_chunks = []
            for rows, texts in iter_text_slices(batch["text"]):
                row, *span_columns = _extract_spans(TextBatch(texts), config)
                span_chunks.append((row + rows.start, *span_columns))
            row, high, low, start, end = map(
                np.concatenate, zip(*span_chunks, strict=True)
            )
            owner, version = (
                batch["owner"].to_numpy()[row],
                batch["version"].to_numpy()[row],
            )
            order = np.lexsort((start, version, owner, low, high))
            order = order[
                is_group_start(
                    *[column[order] for column in (high, low, owner, version, start)]
                )
            ]
            is_duplicate = np.zeros(len(row), bool)
            is_duplicate[order] = ~is_group_start(high[order], low[order])
            merged_indices, merged_ends = _merge_overlapping_spans(
                np.flatnonzero(is_duplicate), row, start, end
            )
            end[merged_indices] = merged_ends
            output_indices = np.concatenate(
                [order[~is_duplicate[order]], merged_indices]
            )
            names = [field.split()[0] for field in _SPAN_SCHEMA.split(",")]
            # Emit spans in document order so the repeated document keys compress well.
            yield pa.record_batch(
                [high, low, owner, version, start, end, is_duplicate], names
            ).take(np.sort(output_indices))

    key_columns = [column.alias(name) for name, column in document_key().items()]
    return documents.select(*key_columns, encode_utf8().alias("text")).mapInArrow(
        process_batches, _SPAN_SCHEMA
    )


def _merge_overlapping_spans(
    indices: np.ndarray, row: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the selected spans that overlap within a row, returning each group's first span index and end offset."""
    indices = indices[np.lexsort((start[indices], row[indices]))]
    offsets = row[indices].astype(np.int64) << 32
    starts_group = np.ones(len(indices), bool)
    starts_group[1:] = (offsets + start[indices])[1:] > np.maximum.accumulate(
        offsets + end[indices]
    )[:-1]
    return indices[starts_group], np.maximum.reduceat(
        end[indices], np.flatnonzero(starts_group)
    )


def _extract_spans(texts: TextBatch, config: SpanConfig) -> tuple[np.ndarray, ...]:
    """Return the text index, two hash halves and character range of every span.

    Before hashing, each span is a column of four word indices: the range to remove, then the range that must match.
    """
    words = texts.words()
    sentence_bounds = _find_sentence_boundaries(texts, words)
    clause_bounds = _add_clause_boundaries(
        sentence_bounds, words, config.longest_sentence
    )
    aligned_spans = [
        _sentence_spans(bounds, config) for bounds in (sentence_bounds, clause_bounds)
    ]
    spans = np.hstack(
        [
            *aligned_spans,
            _short_sentence_spans(sentence_bounds, config),
            _winnowed_spans(words, config),
        ]
    )
    spans = spans[:, np.lexsort(spans)]
    in_one_text = words.owners[spans[2]] == words.owners[spans[3] - 1]
    first, stop, match_first, match_stop = spans[
        :, is_group_start(*spans) & in_one_text
    ]

    # Spans that match the same words but remove different parts of them must not count as duplicates.
    context_sizes = ((first - match_first) << 32 | (match_stop - stop)).astype(
        np.uint64
    )
    hashes = (
        span_hashes(splitmix64(words.hashes, salt), match_first, match_stop)
        for salt in (1, 2)
    )
    high, low = ((half + context_sizes).view(np.int64) for half in hashes)
    text_indices = words.owners[first]
    start, end = (
        np.stack([words.starts[first], words.ends[stop - 1]])
        - texts.bounds[text_indices]
    ).astype(np.int32)
    return text_indices, high, low, start, end


def _sentence_spans(bounds: np.ndarray, config: SpanConfig) -> np.ndarray:
    """Return the span starting at each sentence and the span ending at it.

    The two sets mostly coincide. Using both covers a repeated passage through its last short sentence.
    """
    indices = np.arange(len(bounds) - 1)

    def find_ends(n_words: int) -> np.ndarray:
        return np.searchsorted(bounds, bounds[:-1] + n_words)

    def find_starts(n_words: int) -> np.ndarray:
        return np.searchsorted(bounds, bounds[1:] - n_words, side="right") - 1

    ends = np.clip(
        indices + config.sentences,
        find_ends(config.least_words),
        find_ends(config.ample_words),
    )
    starts = np.clip(
        indices + 1 - config.sentences,
        find_starts(config.ample_words),
        find_starts(config.least_words),
    )
    is_new = (starts >= 0) & (ends[starts] != indices + 1)
    is_complete = ends < len(bounds)
    first = bounds[np.concatenate([indices[is_complete], starts[is_new]])]
    stop = bounds[np.concatenate([ends[is_complete], indices[is_new] + 1])]
    return np.stack([first, stop, first, stop])


def _short_sentence_spans(bounds: np.ndarray, config: SpanConfig) -> np.ndarray:
    """Return two spans per sentence window with too few words: one with right context and one with left context."""
    first = bounds[: -config.sentences]
    stop = bounds[config.sentences :]
    is_short = stop - first < config.least_words
    first, stop = first[is_short], stop[is_short]
    spans = np.hstack(
        [
            [first, stop, first, first + config.least_words],
            [first, stop, stop - config.least_words, stop],
        ]
    )
    return spans[:, (spans[2] >= 0) & (spans[3] <= bounds[-1])]


def _winnowed_spans(words: Tokens, config: SpanConfig) -> np.ndarray:
    """Select a span of ``ample_words`` in every long passage, starting at the leftmost longest word where it fits."""
    passage_words = config.longest_sentence + 1
    span_words = min(config.ample_words, passage_words)
    first = words.window_starts(passage_words)
    if len(first):
        lengths = sliding_window_view(
            words.ends - words.starts, passage_words - span_words + 1
        )
        first = first + lengths.argmax(axis=1)[first]
        first = first[is_group_start(first)]
    return np.stack([first, first + span_words] * 2)


def _find_sentence_boundaries(texts: TextBatch, words: Tokens) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    is_terminator = texts.among(".!?…。！？")
    is_closing_mark = texts.among("\"')]’”»")
    ends_sentence = (
        is_terminator[words.ends - 1]
        | is_closing_mark[words.ends - 1] & is_terminator[words.ends - 2]
    )
    before_newline = (
        np.searchsorted(
            words.ends, np.flatnonzero(texts.codes == ord("\n")), side="right"
        )
        - 1
    )
    ends_sentence[before_newline[before_newline >= 0]] = True
    return np.concatenate([[0], np.flatnonzero(ends_sentence) + 1])


def _add_clause_boundaries(
    bounds: np.ndarray, words: Tokens, max_sentence_words: int
) -> np.ndarray:
    """Return the sentence boundaries plus the clause boundaries within run-on sentences."""
    sizes = np.diff(bounds)
    run_on_ends = np.repeat(np.where(sizes > max_sentence_words, bounds[1:], 0), sizes)
    first = np.flatnonzero(np.arange(bounds[-1]) + _CLAUSE_WORDS <= run_on_ends)
    lengths = (words.ends - words.starts)[first[:, None] + np.arange(_CLAUSE_WORDS)]
    return np.union1d(bounds, first + lengths.argmax(axis=1) + 1)


def _edit_texts(texts: list[bytes], cuts: pa.Array) -> tuple[list[str], pa.Array]:
    merged = [_merge_ranges(ranges or []) for ranges in cuts.to_pylist()]
    edited = [
        _remove_ranges(text.decode(errors="replace"), ranges)
        for text, ranges in zip(texts, merged, strict=True)
    ]
    return edited, pa.array(merged, cuts.type)


def _merge_ranges(ranges: list[dict]) -> list[dict]:
    """Merge overlapping ranges. The input must be sorted by start offset."""
    merged = []
    for cut in ranges:
        if merged and cut["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], cut["end"])
        else:
            merged.append(cut)
    return merged


def _remove_ranges(text: str, ranges: list[dict]) -> str:
    """Remove the ranges from the text, keeping the whitespace on whichever side of each has more line breaks."""
    bounds = [
        0,
        *[offset for cut in ranges for offset in (cut["start"], cut["end"])],
        len(text),
    ]
    parts, gaps = [], []
    for start, end in zip(bounds[::2], bounds[1::2], strict=True):
        segment = text[start:end]
        if stripped := segment.strip(" \t\n\v\f\r"):
            leading, _, trailing = segment.partition(stripped)
            parts += [
                (
                    max([*gaps, leading], key=lambda gap: gap.count("\n"))
                    if parts or start == 0
                    else ""
                ),
                stripped,
            ]
            gaps = [trailing]
        else:
            gaps.append(segment)
    return "".join(parts + gaps if len(gaps) == 1 else parts)
