"""Test span deduplication against a brute-force scan of all sentences in corpus order."""

import random
import re
from itertools import accumulate, pairwise

import pytest

from barlake.llm import queries
from barlake.llm.sentence_spans import SpanConfig, remove_repeated_spans
from barlake.sources.tables import read_table
from tests.comparison import sorted_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_prose,
    generate_sentence,
    with_conflicting_columns,
    words,
)


def split_sentences(text: str | None) -> list[list[str]]:
    sentences = []
    for line in (text or "").split("\n"):
        sentences.append([])
        for word in words(line):
            sentences[-1].append(word)
            if re.search("[.!?…。！？][\"')\\]’”»]?$", word):
                sentences.append([])
    return [sentence for sentence in sentences if sentence]


def split_clauses(sentence: list[str], config: SpanConfig) -> list[list[str]]:
    boundaries = {0, len(sentence)}
    if len(sentence) > config.longest_sentence:
        boundaries |= {
            max(range(start, start + 8), key=lambda i: len(sentence[i])) + 1
            for start in range(len(sentence) - 7)
        }
    return [sentence[start:stop] for start, stop in pairwise(sorted(boundaries))]


def generate_unpunctuated_text(rng: random.Random, n_words: int) -> str:
    return generate_sentence(rng, n_words).lower().removesuffix(".")


def reference_spans(
    segments: list[list[str]], config: SpanConfig
) -> set[tuple[int, int, int, int]]:
    """Return word ranges, each with the number of context words before and after it that must also match."""
    offsets = [0, *accumulate(map(len, segments))]
    segment_ranges = set()

    def is_span(start, stop):
        n_words = offsets[stop] - offsets[start]
        return n_words >= config.ample_words or (
            stop - start >= config.sentences and n_words >= config.least_words
        )

    for i in range(len(segments)):
        segment_ranges.add(
            next(
                (
                    (i, stop)
                    for stop in range(i + 1, len(segments) + 1)
                    if is_span(i, stop)
                ),
                None,
            )
        )
        segment_ranges.add(
            next(
                ((start, i + 1) for start in range(i, -1, -1) if is_span(start, i + 1)),
                None,
            )
        )
    return {
        (offsets[start], offsets[stop], 0, 0) for start, stop in segment_ranges - {None}
    }


def reference_short_runs(
    sentences: list[list[str]], config: SpanConfig
) -> set[tuple[int, int, int, int]]:
    offsets = [0, *accumulate(map(len, sentences))]
    spans = set()
    for start, stop in zip(offsets, offsets[config.sentences :], strict=False):
        n_context_words = config.least_words - (stop - start)
        if 0 < n_context_words <= start:
            spans.add((start, stop, n_context_words, 0))
        if 0 < n_context_words <= offsets[-1] - stop:
            spans.add((start, stop, 0, n_context_words))
    return spans


def reference_winnowed_spans(
    tokens: list[str], config: SpanConfig
) -> set[tuple[int, int, int, int]]:
    lengths = [len(word) for word in tokens]
    span_size = min(config.ample_words, config.longest_sentence + 1)
    windows = (
        range(i, i + config.longest_sentence + 2 - span_size)
        for i in range(len(tokens) - config.longest_sentence)
    )
    return {
        (start, start + span_size, 0, 0)
        for start in (max(window, key=lengths.__getitem__) for window in windows)
    }


def expected_retained_words(rows, config: SpanConfig) -> dict[int, list[str]]:
    seen, retained_words = set(), {}
    for doc_id, text in sorted(rows):
        sentences, all_words, removed = split_sentences(text), words(text), set()
        clauses = [
            clause
            for sentence in sentences
            for clause in split_clauses(sentence, config)
        ]
        spans = reference_spans(sentences, config) | reference_spans(clauses, config)
        spans |= reference_short_runs(sentences, config) | reference_winnowed_spans(
            all_words, config
        )
        for start, stop, n_before, n_after in sorted(spans):
            dedup_key = (
                " ".join(all_words[start - n_before : stop + n_after]).encode().lower(),
                n_before,
                n_after,
            )
            if dedup_key in seen:
                removed.update(range(start, stop))
            seen.add(dedup_key)
        retained_words[doc_id] = [
            word for i, word in enumerate(all_words) if i not in removed
        ]
    return retained_words


@pytest.mark.parametrize(
    "rule", [SpanConfig(), SpanConfig(3, 1, 10**6), SpanConfig(2, 8, 8)]
)
def test_span_removal_matches_brute_force(spark, rule):
    rng = random.Random(0)
    passages = [generate_prose(rng, size) for size in (1, 2, 3, 5, 9)]
    texts = [
        " ".join(
            rng.choice([generate_prose(rng, 3), rng.choice(passages)]) for _ in range(4)
        )
        for _ in range(80)
    ]
    long_text = generate_prose(rng, 9_000)
    texts += [
        *EDGE_CASE_TEXTS,
        long_text,
        f"Start {long_text}",
        "Again and again. " * 500,
        texts[0].upper(),
    ]
    texts += [re.sub(r"[.\n]", " ", text) for text in texts[:20]] + ["la " * 300]
    rows = list(enumerate(texts))
    result = sorted_table_rows(
        remove_repeated_spans(documents(spark, rows), rule).select("doc_id", "text")
    )
    assert {doc_id: words(text) for doc_id, text in result} == expected_retained_words(
        rows, rule
    )


def test_reports_removed_spans_and_preserves_remaining_text(spark):
    passage = " ".join(generate_sentence(random.Random(seed), 9) for seed in range(3))
    texts = [
        passage,
        f"  Éa 😀. {passage}\n\nNext  line. \n",
        f"{passage} Tail.",
        f"Head. {passage}\n",
        passage,
    ]
    result = (
        remove_repeated_spans(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [
        passage,
        "  Éa 😀.\n\nNext  line. \n",
        "Tail.",
        "Head.",
        "",
    ]
    assert (result[0].removed, result[1].removed) == ([], [(8, 8 + len(passage))])
    assert (result[0].n_removed_chars, result[1].n_removed_chars) == (
        0,
        len(passage) + 1,
    )


def test_deduplicates_long_passages_in_unpunctuated_text(spark):
    rng = random.Random(3)
    rows = []
    passage_ranges = {}
    for passage_id in range(200):
        passage = generate_unpunctuated_text(rng, rng.randint(51, 60))
        for doc_id in (passage_id, 1000 + passage_id):
            # Surround the passage with the document ID so the match cannot extend to adjacent words by chance.
            before = f"{generate_unpunctuated_text(rng, rng.randint(1, 40))} {doc_id}"
            after = f"{doc_id} {generate_unpunctuated_text(rng, rng.randint(1, 40))}"
            rows.append((doc_id, f"{before} {passage} {after}"))
            passage_ranges[doc_id] = range(
                len(before) + 1, len(before) + 1 + len(passage)
            )
    for row in remove_repeated_spans(documents(spark, rows)).collect():
        removed = {offset for start, end in row.removed for offset in range(start, end)}
        passage = set(passage_ranges[row.doc_id])
        assert (
            (removed <= passage and len(removed) > len(passage) / 2)
            if row.doc_id >= 1000
            else not removed
        )


def test_deduplicates_passage_when_one_copy_starts_mid_sentence(spark):
    rng = random.Random(5)
    passage = " ".join(generate_sentence(rng, size) for size in (32, 11, 10))
    prefix = generate_unpunctuated_text(rng, 22)
    for texts in ([passage, f"{prefix} {passage}"], [f"{prefix} {passage}", passage]):
        earlier, later = (
            remove_repeated_spans(documents(spark, enumerate(texts)))
            .orderBy("doc_id")
            .collect()
        )
        removed_text = " ".join(texts[1][start:end] for start, end in later.removed)
        assert earlier.text == texts[0]
        assert removed_text in passage and len(words(removed_text)) >= 30


def test_removes_short_sentence_run_only_when_context_matches(spark):
    rng = random.Random(6)
    run = "Yes, it is. No, it is not. Maybe so."
    before = generate_sentence(rng, 12)
    after = generate_unpunctuated_text(rng, 12)
    texts = [
        f"One {before} {run} {after} one.",
        f"Two. {run} {after} two.",
        f"Three {before} {run} Three.",
    ]
    texts.append(f"{generate_sentence(rng, 12)} {run} {generate_sentence(rng, 12)}")
    result = (
        remove_repeated_spans(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [
        texts[0],
        f"Two. {after} two.",
        f"Three {before} Three.",
        texts[3],
    ]


def test_deduplicates_long_passages_regardless_of_sentence_boundaries(spark):
    rng, texts, passages = random.Random(7), {}, []
    for passage_id in range(300):
        source_words = words(
            " ".join(generate_sentence(rng, rng.randint(3, 45)) for _ in range(30))
        )
        passages.append(" ".join(source_words[20:71]))
        for doc_id in (passage_id, 1000 + passage_id):
            before, after = (
                generate_unpunctuated_text(rng, rng.randint(1, 40)) for _ in range(2)
            )
            texts[doc_id] = f"{before} {doc_id} {passages[-1]} {doc_id} {after}"
    for row in remove_repeated_spans(documents(spark, texts.items())).collect():
        removed_spans = [texts[row.doc_id][start:end] for start, end in row.removed]
        assert all(span in passages[row.doc_id % 1000] for span in removed_spans)
        assert (
            len(words(" ".join(removed_spans))) >= 30
            if row.doc_id >= 1000
            else not removed_spans
        )


def test_result_is_independent_of_batch_size_and_row_order(spark, setting):
    rng = random.Random(4)
    passages = [generate_prose(rng, 5) for _ in range(3)]
    rows = [
        (doc_id, f"{generate_prose(rng, 3)} {rng.choice(passages)}")
        for doc_id in range(60)
    ]
    expected = sorted_table_rows(
        remove_repeated_spans(documents(spark, rows)).select("doc_id", "text")
    )
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    shuffled_df = documents(spark, rng.sample(rows, len(rows))).repartition(7)
    assert (
        sorted_table_rows(remove_repeated_spans(shuffled_df).select("doc_id", "text"))
        == expected
    )


def test_handles_edge_case_rows(spark):
    first = generate_prose(random.Random(1))
    second = generate_prose(random.Random(2))
    unchanged = [*enumerate(EDGE_CASE_TEXTS), (50, first), (50, first), (60, second)]
    docs_df = with_conflicting_columns(
        documents(spark, [*unchanged, (60, first), (None, second)]), "cuts", "Removed"
    )
    result_df = remove_repeated_spans(docs_df)
    assert sorted_table_rows(result_df.select("doc_id", "text")) == sorted_table_rows(
        documents(spark, [*unchanged, (60, ""), (None, "")])
    )
    assert_columns_preserved(result_df)


def test_query_matches_brute_force(spark, sample_dir):
    rows = sorted_table_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    result = sorted_table_rows(
        queries.sentence_span_dedup(spark, sample_dir).select("doc_id", "text")
    )
    assert {doc_id: words(text) for doc_id, text in result} == expected_retained_words(
        rows, SpanConfig()
    )
