"""Test template-based benchmark decontamination on synthetic questions."""

import random

import pytest

from barlake.llm import decontamination, queries
from barlake.llm.decontamination import find_leaks, drop_contaminated
from barlake.llm.templates import build_templates
from barlake.llm.text import TextBatch
from barlake.sources.tables import create_local_dataframe, read_table
from tests.comparison import sorted_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_prose,
    with_conflicting_columns,
)

QUESTION_TEMPLATE = (
    "{} has {} of flour and gives {} to {} for the village fair. {} then bakes bread while {} sweeps the yard. "
    "How much flour does {} have left when {} gets home?"
)
ORIGINAL = QUESTION_TEMPLATE.format(
    "Tom", "12 kg", "5 kg", "Ann", "Ann", "Tom", "Tom", "he"
)
REWORDED = QUESTION_TEMPLATE.format(
    "Maria",
    "twenty-five pounds",
    "3.5 pounds",
    "Li Wei",
    "Li Wei",
    "Maria",
    "Maria",
    "she",
)
INCONSISTENT = QUESTION_TEMPLATE.format(
    "Maria", "9 kg", "4 miles", "Ben", "Carl", "Dora", "Emil", "he"
)
SHORT = "which planet has the longest year"

BENCHMARK_ITEMS = [
    (1, ORIGINAL),
    (7, ORIGINAL),
    (2, SHORT),
    (3, "too short"),
    (4, None),
    (5, ""),
    (6, "1+2, 3; 4+5, 6; 7, 8"),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return create_local_dataframe(spark, "item_id long, text string", BENCHMARK_ITEMS)


def test_numbers_names_units_and_pronouns_become_placeholders():
    texts = [
        "Tom drives 60km. How far does he get?",
        "Ana Lopez drives twenty five miles; how far does she get",
    ]
    templates = build_templates(TextBatch([text.encode() for text in texts]))
    assert templates.tokens.counts.tolist() == [9, 9]
    assert templates.tokens.hashes[:9].tolist() == templates.tokens.hashes[9:].tolist()
    assert (templates.values[:9] != templates.values[9:]).nonzero()[0].tolist() == [
        0,
        2,
        3,
        7,
    ]


@pytest.mark.parametrize("limit", [None, "_MOST_BROADCAST_SLOTS", "_MOST_FILTER_WORDS"])
def test_detects_leaks_regardless_of_benchmark_size_limits(
    spark, benchmark, monkeypatch, setting, limit
):
    if limit:
        monkeypatch.setattr(decontamination, limit, 1)
        setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(0)
    cases = {
        "verbatim": (f"Éé 😀 {ORIGINAL} {generate_prose(rng)}", [(1, False)]),
        "re-parameterised": (f"{generate_prose(rng)} {REWORDED}", [(1, True)]),
        "upper case": (ORIGINAL.upper(), [(1, False)]),
        "lower case, wrapped": (
            ORIGINAL.lower().replace(" the ", "\n\tthe  "),
            [(1, False)],
        ),
        "half of it": (ORIGINAL[: len(ORIGINAL) // 2], [(1, False)]),
        "deep in a long text": (
            f"{generate_prose(rng, 12_000)} {REWORDED} and {SHORT}",
            [(1, True), (2, False)],
        ),
        "inconsistent slots": (INCONSISTENT, []),
        "a shared phrase": ("gives 5 kg to Ann for the village fair", []),
        "only a short item and numbers": ("too short 9 + 8, 7; 6 + 5, 4; 3, 2", []),
        "clean": (generate_prose(rng, 200), []),
    }
    docs_df = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases.values())]
    )
    result = dict(
        zip(
            cases,
            find_leaks(docs_df, benchmark).orderBy("doc_id").collect(),
            strict=True,
        )
    )
    actual = {
        name: [(leak.item_id, leak.reparameterised) for leak in row.leaks]
        for name, row in result.items()
    }
    assert actual == {name: expected for name, (_, expected) in cases.items()}
    assert all(
        (row.contaminated, row.n_leaks) == (bool(row.leaks), len(row.leaks))
        for row in result.values()
    )
    leak = result["verbatim"].leaks[0]
    assert (
        result["verbatim"].text[leak.start : leak.end],
        leak.coverage,
        leak.consistency,
    ) == (ORIGINAL[:-1], 1, 1)


def test_placeholder_heavy_items_match_with_full_coverage(spark):
    mean = "What is the mean of 12, 15, 18, 21, 24, 27, 30 and 33?"
    formula = "What is 12 + 7 * 3 - 45 / 9 + 2?"
    quantities = "Tom has 3 kg, Ann has 4 kg, Ben has 5 kg, Dora has 6 kg."

    def make_sorting_question(start: int) -> str:
        return (
            f"sort these: {', '.join(map(str, range(start, start + 30)))} from lowest"
        )

    items_df = create_local_dataframe(
        spark,
        "item_id long, text string",
        enumerate([mean, formula, quantities, make_sorting_question(100)]),
    )
    cases = {
        f"Try this. {mean} Good luck.": [(0, 1, False)],
        "What is the mean of 2, 3, 5, 7, 11, 13, 17 and 19?": [(0, 1, True)],
        mean.replace("27", "28"): [(0, 1, True)],
        formula: [(1, 1, False)],
        f"Try this. {formula.upper()} Good luck.": [(1, 1, False)],
        f"{formula[:-1]} 30 is the answer": [(1, 1, True)],
        quantities: [(2, 1, False)],
        quantities.lower(): [(2, 1, False)],
        "Li has 9 lb, Eva has 8 lb, Max has 7 lb, Ida has 2 lb.": [(2, 1, True)],
        make_sorting_question(100): [(3, 1, False)],
        make_sorting_question(500): [(3, 1, True)],
        "What is the mean of 1, 2, 3, 4 if all are doubled?": [],
        "What is 1, 2, 3, 4, 5, 6?": [],
        "scores of 2, 3, 5, 7, 11, 13, 17 and 19": [],
        ", ".join(map(str, range(500, 600))): [],
    }
    docs_df = documents(spark, enumerate(cases))
    result = find_leaks(docs_df, items_df).collect()
    actual = {
        row.text: [
            (leak.item_id, leak.coverage, leak.reparameterised) for leak in row.leaks
        ]
        for row in result
    }
    assert actual == cases
    assert {row.text for row in drop_contaminated(docs_df, items_df).collect()} == {
        text for text in cases if not cases[text]
    }


def test_handles_edge_case_rows(spark, benchmark):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "fine"),
        (50, "fine"),
        (None, "fine"),
    ]
    docs_df = documents(
        spark,
        [*clean_rows, (50, ORIGINAL), (51, REWORDED), (51, REWORDED), (None, ORIGINAL)],
    )
    docs_df = with_conflicting_columns(docs_df, "leaks", "window", "item_id")
    flagged_df = find_leaks(docs_df, with_conflicting_columns(benchmark, "window"))
    clean_df = drop_contaminated(docs_df, benchmark)
    assert sorted_table_rows(flagged_df.groupBy("n_leaks").count()) == [
        (0, len(clean_rows)),
        (1, 4),
    ]
    assert sorted_table_rows(clean_df.select("doc_id", "text")) == sorted_table_rows(
        documents(spark, clean_rows)
    )
    assert_columns_preserved(flagged_df)
    assert_columns_preserved(clean_df)


def test_empty_benchmark_drops_no_documents(spark, benchmark):
    assert (
        drop_contaminated(documents(spark, [(1, ORIGINAL)]), benchmark.limit(0)).count()
        == 1
    )


def test_query_matches_substring_search(spark, sample_dir):
    items = [
        (item_id, text.lower())
        for item_id, text in sorted_table_rows(
            read_table(spark, sample_dir, "benchmark")
        )
    ]
    texts = sorted_table_rows(
        read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    expected = {
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in items
        if item in text.lower()
    }
    result = queries.benchmark_leaks(spark, sample_dir).collect()
    assert (
        {(row.doc_id, leak.item_id) for row in result for leak in row.leaks}
        == expected
        != set()
    )
    assert len(result) == len(texts)
