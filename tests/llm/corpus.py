"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from barlake.sources.tables import create_local_dataframe

SYLLABLES = "ka lo mi nu pe ra si to vu ze ño üb".split()
VOCABULARY = [
    first + second + third
    for first in SYLLABLES
    for second in SYLLABLES
    for third in ["", *SYLLABLES]
]

# Texts that tend to break tokenisers.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "One",
    "ÉCOLE École école İ",
    "a\xa0b\u2003c \x00 \x1c 😀😀 x\x85y",
    ". . .\n\n\n",
]


def generate_sentence(rng: random.Random, n_words: int | None = None) -> str:
    tokens = [
        VOCABULARY[int(len(VOCABULARY) * rng.random() ** 3)]
        for _ in range(n_words or rng.randint(1, 18))
    ]
    return " ".join(tokens).capitalize() + "."


def generate_prose(rng: random.Random, n_sentences: int = 12) -> str:
    return "".join(
        generate_sentence(rng) + rng.choice("   \n") for _ in range(n_sentences)
    ).rstrip()


def words(text: str | None, lowered: bool = False) -> list[str]:
    """Split text on ASCII whitespace, as a simple reference tokeniser. ``lowered`` lowercases ASCII letters only."""
    text = (text or "").encode().lower().decode() if lowered else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` spread across several partitions."""
    return create_local_dataframe(spark, "doc_id long, text string", rows).repartition(
        3
    )


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns that collide with operators' output and temporary columns, plus a dotted name and a map column."""
    names = {
        "row",
        "result",
        "owner",
        "version",
        "count",
        "key",
        "_salt",
        "a.b",
        *output_columns,
    }
    return df.select(
        "*",
        *[lit("mine").alias(name) for name in sorted(names)],
        expr("map(1, 2) AS extras")
    )


def assert_columns_preserved(result_df: DataFrame) -> None:
    """Assert that the columns from :func:`with_conflicting_columns` are intact and all column names are unique."""
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    row = result_df.first()
    assert (row["row"], row["owner"], row["count"], row["a.b"], row["extras"]) == (
        "mine",
    ) * 4 + ({1: 2},)


def capture_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
