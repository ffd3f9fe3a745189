"""Test the corpus pipeline end to end, and every query on empty tables. All texts are synthetic."""

import random

import pytest

import corpus_pipeline
from barlake.llm import queries
from barlake.sources.tables import create_local_dataframe, read_table
from barlake.workspace import stage_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    generate_sentence,
    with_conflicting_columns,
)

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}
COPY, NEAR_COPY, QUOTING, LEAKING = range(1001, 1005)


def write_tables(spark, output_dir, **rows_by_table) -> str:
    for name, schema in SCHEMAS.items():
        create_local_dataframe(
            spark, schema, rows_by_table.get(name, ())
        ).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    rng = random.Random(0)
    question = generate_sentence(rng, 25)
    passage = generate_prose(rng, 8)
    texts = {
        doc_id: generate_prose(rng, 400 if doc_id == 1 else 20) for doc_id in range(120)
    }
    texts |= {doc_id: texts[doc_id].replace(" ", "### ") for doc_id in range(90, 120)}
    texts |= {2: f"{texts[2]} {passage}", COPY: texts[0], NEAR_COPY: texts[1] + " more"}
    texts |= {
        QUOTING: f"{generate_prose(rng)} {passage}",
        LEAKING: f"{generate_prose(rng)} {question}",
    }
    return write_tables(
        spark,
        tmp_path_factory.mktemp("planted"),
        documents=[
            (doc_id, text, "en", f"src{doc_id % 4}", len(text))
            for doc_id, text in texts.items()
        ],
        labels=[(doc_id, int(doc_id < 90), 0) for doc_id in range(0, 120, 2)],
        benchmark=[(1, question)],
    )


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"))


def test_stages_apply_expected_changes_and_preserve_clean_documents(spark, planted_dir):
    docs_df = read_table(spark, planted_dir, "documents")
    before, changes = {row.doc_id: row for row in docs_df.collect()}, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stage_table(stage(spark, docs_df, planted_dir), name)
        after = {row.doc_id: row for row in docs_df.collect()}
        assert docs_df.dtypes == read_table(spark, planted_dir, "documents").dtypes
        assert all(row.n_chars == len(row.text) for row in after.values())
        changes.append(
            (
                before.keys() - after.keys(),
                {doc_id for doc_id in after if after[doc_id] != before[doc_id]},
            )
        )
        before = after
    assert changes == [
        (set(range(90, 120)), set()),
        ({COPY, NEAR_COPY}, set()),
        (set(), {QUOTING}),
        ({LEAKING}, set()),
    ]

    mixture = corpus_pipeline.run(spark, planted_dir).collect()
    assert all(row.text == before[row.doc_id].text for row in mixture)
    n_words = sum(len(row.text.split()) for row in before.values())
    assert sum(row.tokens_taken for row in mixture) == pytest.approx(n_words, abs=2)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_edge_case_rows(spark, planted_dir, stage):
    clean_text = generate_prose(random.Random(5), 20)
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*enumerate(EDGE_CASE_TEXTS), (None, clean_text)] * 2
    ]
    docs_df = with_conflicting_columns(
        create_local_dataframe(spark, SCHEMAS["documents"], rows),
        "score",
        "domain",
        "epoch",
    )
    result_df = stage(spark, docs_df, planted_dir)
    assert result_df.columns[:5] == list(corpus_pipeline.COLUMNS)
    assert clean_text in [row.text for row in result_df.collect()]


@pytest.mark.parametrize(
    "query",
    [
        queries.toxicity_severity,
        queries.simhash_groups,
        queries.sentence_span_dedup,
        queries.quality_scores,
        queries.source_mixture,
        queries.benchmark_leaks,
        queries.warc_round_trip,
        queries.quality_rule_verdicts,
        queries.language_model_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
