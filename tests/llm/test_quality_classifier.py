"""Tests for the compression-based quality classifier on held-out texts."""

import random

import numpy as np
import pytest

from shelfcast.llm.frames import labelled_sample
from shelfcast.llm.quality_classifier import (
    CompressionClassifier,
    drop_low_quality,
    with_quality_score,
)
from shelfcast.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    values,
    with_clashing_columns,
)

LABELS_DDL = "doc_id bigint, label int"


def labelled_texts(seed: int, count: int) -> tuple[list[str], list[int]]:
    rng = random.Random(seed)
    labels = [int(rng.random() < 0.7) for _ in range(count)]
    return [
        (prose if label else junk)(rng, rng.randint(60, 400)) for label in labels
    ], labels


def fit_classifier(spark, texts: list, labels: list) -> CompressionClassifier:
    docs = with_clashing_columns(documents(spark, texts), "label", "fold")
    return CompressionClassifier.fit(
        docs, create_local_dataframe(spark, enumerate(labels), LABELS_DDL)
    )


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_classifier(spark, *labelled_texts(0, 300))


def test_classifies_held_out_texts(spark, classifier):
    texts, labels = labelled_texts(1, 200)
    docs = documents(spark, texts)
    assert values(with_quality_score(docs, classifier), "doc_id", "predicted") == list(
        enumerate(labels)
    )
    assert values(drop_low_quality(docs, classifier), "doc_id") == [
        (n,) for n, label in enumerate(labels) if label
    ]


def test_high_quality_text_compresses_better_with_high_quality_dictionary(classifier):
    text = prose(random.Random(2), 300)
    clean_evidence, noisy_evidence = classifier.dictionaries.evidence(
        [text.encode(), text.upper().replace(" ", "!! ").encode()]
    )[:, 1]
    assert clean_evidence > 0 > noisy_evidence and classifier.weights[1] > 0


def test_uninformative_labels_yield_base_rate(spark):
    rng = random.Random(3)
    texts = [prose(rng, 150) for _ in range(500)]
    scored_df = with_quality_score(
        documents(spark, texts[400:]),
        fit_classifier(spark, texts[:400], [1, 1, 1, 0] * 100),
    )
    np.testing.assert_allclose(
        np.percentile(values(scored_df, "score"), [10, 90]), 0.75, atol=0.1
    )


def test_long_text_is_scored_without_truncation(spark, classifier):
    rng = random.Random(4)
    texts = [prose(rng, 50_000), prose(rng, 5000) + " buy now" * 100_000]
    assert values(
        with_quality_score(documents(spark, texts), classifier), "doc_id", "predicted"
    ) == [(0, 1), (1, 0)]


def test_handles_edge_case_rows_and_column_collisions(spark, classifier):
    docs = with_clashing_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS)),
        "score",
        "predicted",
    )
    rows = with_quality_score(docs, classifier).collect()
    scores = {row.text: row.score for row in rows}
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and scores[None] == scores[""]
    assert all(
        0 <= row.score == scores[row.text] <= 1 and row.predicted == (row.score >= 0.5)
        for row in rows
    )
    assert drop_low_quality(docs, classifier).dtypes == docs.dtypes
    assert with_quality_score(docs.limit(0), classifier).collect() == []


@pytest.mark.parametrize(
    "texts, labels, expected",
    [
        ([], [], (0.5, 1)),
        (["a", "b", None, "c"], [1, 1, 0, None], (0.75, 1)),
        (["a", "b", "b"], [0, 0, 0], (0.25, 0)),
    ],
)
def test_falls_back_to_smoothed_base_rate_when_class_is_missing(
    spark, texts, labels, expected
):
    scored_df = with_quality_score(
        documents(spark, ["anything"]), fit_classifier(spark, texts, labels)
    )
    assert values(scored_df, "score", "predicted") == [pytest.approx(expected)]


def test_duplicate_doc_ids_count_as_one_training_example(spark):
    docs = documents(spark, [f"text {n}" for n in range(300)], [0] * 300)
    classifier = CompressionClassifier.fit(
        docs, create_local_dataframe(spark, [(0, 1)], LABELS_DDL)
    )
    assert values(with_quality_score(docs.limit(1), classifier), "score") == [
        (pytest.approx(2 / 3),)
    ]


def test_labelled_sample_respects_limit_and_excludes_unmatched_labels(spark):
    labels_df = create_local_dataframe(
        spark, [(n, 1) for n in range(1000)] + [(3, 0), (4, 7)], LABELS_DDL
    )
    docs = documents(spark, ["text"] * 50)
    assert values(labelled_sample(docs, labels_df, 99, 0), "doc_id", "label") == [
        (n, int(n != 3)) for n in range(50)
    ]
    assert labelled_sample(docs, labels_df, 10, 0).filter("doc_id < 50").count() == 10
