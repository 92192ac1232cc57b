"""Tests for the forward algorithm against brute-force enumeration, and for language models on held-out texts."""

import math
import random

import numpy as np
import pytest

from shelfcast.llm.language_id import LanguageModels, with_language
from shelfcast.llm.lattice import MIN_PROBABILITY, Lattice, PieceTrie
from shelfcast.llm.vocabulary import SPACE_MARK
from shelfcast.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    prose,
    values,
    with_clashing_columns,
)

PIECES = [
    SPACE_MARK,
    "a",
    "b",
    "ab",
    "ba",
    "aba",
    "bbbb",
    f"{SPACE_MARK}a",
    f"{SPACE_MARK}ab",
]
ETHIOPIC = "ሀሁሂሃሄ ሆለሉ ሊላሌ"
LABELLED_DDL = "text string, lang string"


def enumerate_segmentations(text: str) -> list[list[int]]:
    prefix_ids = [n for n, piece in enumerate(PIECES) if text.startswith(piece)]
    return (
        [
            [n, *rest]
            for n in prefix_ids
            for rest in enumerate_segmentations(text[len(PIECES[n]) :])
        ]
        if text
        else [[]]
    )


@pytest.fixture(scope="module")
def models(spark):
    rng = random.Random(0)
    rows = [(prose(rng, 200, lang), lang) for lang in SYLLABLES for _ in range(10)]
    rows += [
        (ETHIOPIC, "am"),
        (ETHIOPIC, "am"),
        (None, "xx"),
        ("123", "yy"),
        (prose(rng, 50), None),
    ]
    return LanguageModels.fit(
        with_clashing_columns(
            create_local_dataframe(spark, rows, LABELLED_DDL), "word", "n"
        )
    )


def test_log_probabilities_and_expected_counts_match_brute_force():
    trie = PieceTrie.of(PIECES)
    words = ["a", "abab", "bbbbbab", "", "ababababab"]
    occurrences = [3, 1, 2, 1, 5]
    probabilities = np.random.default_rng(0).uniform(0.01, 0.2, len(trie.piece_lengths))
    totals, counts = [], np.zeros_like(probabilities)
    for word, n in zip(words, occurrences):
        segmentations = [
            (pieces, probabilities[pieces].prod())
            for pieces in enumerate_segmentations(SPACE_MARK + word)
        ]
        totals.append(sum(weight for _, weight in segmentations))
        for pieces, weight in segmentations:
            np.add.at(counts, pieces, n * weight / totals[-1])
    lattice = Lattice(words, trie)
    np.testing.assert_allclose(lattice.log_probabilities(probabilities), np.log(totals))
    np.testing.assert_allclose(
        lattice.expected_counts(probabilities, np.array(occurrences)), counts
    )


def test_long_word_of_unknown_characters_does_not_underflow():
    trie = PieceTrie.of(PIECES)
    log_probs = Lattice(["ж" * 9999], trie).log_probabilities(
        np.full(len(trie.piece_lengths), MIN_PROBABILITY)
    )
    assert log_probs[0] == pytest.approx(10_000 * math.log(MIN_PROBABILITY))


def test_fit_skips_languages_without_words(models):
    assert models.languages == ["am", "de", "en", "fr"]
    np.testing.assert_allclose(models.probabilities.sum(axis=1), 1)


def test_classifies_short_held_out_texts_regardless_of_case(spark, models):
    rng = random.Random(1)
    langs = rng.choices(list(SYLLABLES), k=150)
    texts = [rng.choice([str, str.title])(prose(rng, 5, lang)) for lang in langs]
    predictions_df = with_language(documents(spark, [*texts, "ሐሑሒ ሓሔ"]), models)
    assert values(predictions_df, "doc_id", "lang_pred") == list(
        enumerate([*langs, "am"])
    )


def test_long_text_is_scored_without_truncation(spark, models):
    rng = random.Random(2)
    text = prose(rng, 20_000, "en") + prose(rng, 80_000, "fr")
    assert with_language(documents(spark, [text]), models).first().lang_pred == "fr"


def test_handles_edge_case_rows_and_column_collisions(spark, models):
    docs = with_clashing_columns(
        documents(spark, EDGE_CASE_TEXTS * 2, [None, 1] * len(EDGE_CASE_TEXTS)),
        "score",
        "lang_pred",
    )
    rows = with_language(docs, models).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in models.languages and 0.25 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert with_language(docs.limit(0), models).collect() == []


@pytest.mark.parametrize(
    "labelled, expected",
    [([], ("und", 0)), ([("same", "b"), ("same", "a")], ("a", 0.5))],
)
def test_handles_empty_training_set_and_tied_scores(spark, labelled, expected):
    fitted_models = LanguageModels.fit(
        create_local_dataframe(spark, labelled, LABELLED_DDL), iterations=1
    )
    assert values(
        with_language(documents(spark, ["same"]), fitted_models), "lang_pred", "score"
    ) == [expected]
