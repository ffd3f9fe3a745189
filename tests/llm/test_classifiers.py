"""Test the toxicity and quality classifiers on held-out texts and against reference formulas. The insults are synthetic."""

import random
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from barlake.llm import queries
from barlake.llm.batches import apply_text_udf
from barlake.llm.quality_classifier import fit_quality_model, compute_margins
from barlake.llm.toxicity import (
    fit_severity_model,
    fit_severity_model_from_flags,
    loss_gradients,
    text_features,
)
from barlake.llm.training import (
    FEATURES_SCHEMA,
    SamplingConfig,
    SparseRows,
    sample_examples,
    sigmoid,
)
from barlake.sources.tables import create_local_dataframe, read_table
from tests.comparison import sorted_table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_prose,
    with_conflicting_columns,
)

INSULTS = [[], ["blorp", "snerk"], ["gruntle", "fnarg"], ["xazzle", "quorth"]]
EDGE_CASE_LABELS = [(None, 1), (0, None), (1, 99), (2, -1), (10**9, 1)]


def generate_graded_text(rng: random.Random, grade: int) -> str:
    return " ".join(
        [
            generate_prose(rng, 6),
            *(rng.choices(INSULTS[grade], k=3) if grade else []),
            generate_prose(rng, 2),
        ]
    )


def roc_auc(scores, labels) -> float:
    scores = np.array(scores)
    labels = np.array(labels, bool)
    return float(np.mean(np.sign(scores[labels][:, None] - scores[~labels]) + 1) / 2)


def make_edge_case_documents(spark, *conflicting_columns: str):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "same"),
        (7, "same"),
        (7, "same"),
        (8, generate_prose(random.Random(1), 12_000)),
    ]
    return with_conflicting_columns(documents(spark, rows), *conflicting_columns)


@pytest.fixture(scope="module")
def graded(spark):
    rng = random.Random(0)
    grades = rng.choices(range(4), [5, 1, 1, 1], k=800)
    rows = [
        (doc_id, generate_graded_text(rng, grade), grade)
        for doc_id, grade in enumerate(grades)
    ]
    return create_local_dataframe(spark, "doc_id long, text string, truth int", rows)


def test_ordinal_gradient_matches_finite_differences():
    thresholds = np.array([-1.0, 0.5, 2.0])
    grades = np.arange(4)
    margins = np.array([0.3, -2.0, 1.0, 4.0])

    def loss(margin, cutpoints):
        return -np.log(
            -np.diff(sigmoid(margin[:, None] - cutpoints), prepend=1, append=0)[
                np.arange(4), grades
            ]
        )

    lower_grad, upper_grad = loss_gradients(margins, thresholds, grades)
    assert (
        loss(margins + 1e-6, thresholds) - loss(margins, thresholds)
    ) * 1e6 == pytest.approx(-lower_grad - upper_grad, abs=1e-4)
    numerical_grad = (
        loss(margins, thresholds + [0, 1e-6, 0]) - loss(margins, thresholds)
    ) * 1e6
    assert numerical_grad == pytest.approx(
        [0, upper_grad[1], lower_grad[2], 0], abs=1e-4
    )


def test_severity_model_predicts_grades_on_held_out_texts(spark, graded):
    labels_df = (
        graded.where("doc_id < 600")
        .drop("text")
        .union(create_local_dataframe(spark, "a long, b int", EDGE_CASE_LABELS))
    )
    model = fit_severity_model(
        with_conflicting_columns(graded, "label", "features"), labels_df, grade="truth"
    )
    assert (np.diff(model.thresholds) > 0).all()
    result = model.score(graded.where("doc_id >= 600")).collect()
    assert np.mean([row.grade == row.truth for row in result]) > 0.9
    assert np.mean([abs(row.expected_severity - row.truth) for row in result]) < 0.12
    for row in result:
        assert row.toxic == (row.truth > 0) and min(row.grade_probabilities) >= 0
        assert np.dot(
            [[1, 1, 1, 1], range(4)], row.grade_probabilities
        ) == pytest.approx([1, row.expected_severity])

    scored_df = model.score(make_edge_case_documents(spark, "toxic", "Grade"))
    assert sorted_table_rows(scored_df.groupBy("toxic", "grade").count()) == [
        (False, 0, len(EDGE_CASE_TEXTS) + 4)
    ]
    assert_columns_preserved(scored_df)


def test_sampling_respects_limits_and_is_independent_of_partitioning(graded):
    features = apply_text_udf(
        lambda texts: text_features(texts).as_lists(), FEATURES_SCHEMA, "text"
    )
    first = sample_examples(
        graded, graded, "truth", 4, features, SamplingConfig(max_examples=40)
    )
    assert np.bincount(first.labels).tolist() == [10] * 4
    assert (
        first.weights.mean() == pytest.approx(1)
        and first.weights[first.labels == 0].sum() > 20
    )
    duplicated_df = graded.union(graded).repartition(5)
    second = sample_examples(
        duplicated_df,
        duplicated_df,
        "truth",
        4,
        features,
        SamplingConfig(max_examples=40, max_entries=1000),
    )
    assert 0 < len(second.features.values) <= 1000
    assert (
        second.features.columns.tolist()
        == first.features.columns[: len(second.features.columns)].tolist()
    )


def test_models_default_to_non_toxic_and_high_quality_without_labels(spark):
    docs_df = make_edge_case_documents(spark)
    labels_df = create_local_dataframe(spark, "doc_id long, toxic int, quality int")
    assert sorted_table_rows(
        fit_severity_model_from_flags(docs_df, labels_df)
        .score(docs_df)
        .select("toxic")
        .distinct()
    ) == [(False,)]
    assert (
        fit_quality_model(docs_df, labels_df)
        .score(docs_df)
        .agg(F.min("score"))
        .first()[0]
        > queries.MIN_QUALITY
    )


def test_margins_match_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=9)
    factors = rng.normal(size=(9, 3))
    features = SparseRows(
        np.array([0, 0, 1, 6]), np.array([4, 0, 2, 3, 7, 8]), rng.normal(size=6)
    )
    for row_index, margin in enumerate(
        compute_margins(features, 0.5, weights, factors)[0]
    ):
        entries = list(zip(*features.take(np.array([row_index]))[1:], strict=True))
        pairwise_sum = sum(
            factors[i] @ factors[j] * x * y
            for (i, x), (j, y) in combinations(entries, 2)
        )
        assert margin == pytest.approx(
            0.5 + sum(weights[i] * x for i, x in entries) + pairwise_sum
        )


def test_factorization_machine_learns_structure_metadata_interaction(spark):
    """Symbols indicate high quality in code and low quality in articles, an interaction no linear model can learn."""
    rng, rows = random.Random(0), []
    for doc_id in range(800):
        has_symbols = rng.random() < 0.5
        kind = rng.choice(["code", "article"])
        text = generate_prose(rng, 4).replace(" ", " => " if has_symbols else " ")
        rows.append((doc_id, text, kind, int(has_symbols == (kind == "code"))))
    docs_df = create_local_dataframe(
        spark, "doc_id long, text string, kind string, quality int", rows
    )
    model = fit_quality_model(docs_df, docs_df.where("doc_id < 600"), metadata=["kind"])
    result = model.score(docs_df.where("doc_id >= 600")).collect()
    assert np.mean([(row.score >= 0.7) == row.quality for row in result]) > 0.97

    scored_df = model.score(
        make_edge_case_documents(spark, "score").withColumn("kind", lit(None))
    )
    scores = sorted_table_rows(scored_df.select("text", "score"))
    assert len(scores) == len(EDGE_CASE_TEXTS) + 4 and all(
        0 <= score <= 1 for _, score in scores
    )
    assert (
        len(set(scores)) == len(dict(scores)) and dict(scores)[None] == dict(scores)[""]
    )
    assert_columns_preserved(scored_df)


def test_quality_query_is_accurate_on_held_out_labels(spark, sample_dir):
    result_df = queries.quality_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    held_out = result_df.where("held_out").collect()
    assert (
        len(held_out) > 50
        and np.mean([row.predicted == row.quality for row in held_out]) > 0.95
    )


def test_severity_model_from_flags_ranks_held_out_documents(spark, sample_dir):
    larger_dir = str(Path(sample_dir).with_name("sf0.1"))
    docs_df, labels_df = (
        read_table(spark, larger_dir, name) for name in ("documents", "labels")
    )
    model = fit_severity_model_from_flags(docs_df, labels_df.where("doc_id % 4 > 0"))
    held_out_df = docs_df.join(
        labels_df.where("doc_id % 4 = 0").selectExpr("doc_id", "toxic AS truth"),
        "doc_id",
    )
    result = model.score(held_out_df).toPandas()
    assert (
        len(model.thresholds) == 3
        and roc_auc(result.expected_severity, result.truth) > 0.97
    )
    assert (result.toxic == result.truth).mean() > 0.98
