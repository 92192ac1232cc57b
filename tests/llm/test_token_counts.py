"""Tests that the compiled transducer's token counts exactly match the reference tokenizer."""

import random
from functools import cache, partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import token_counts
from shelfcast.llm.token_counts import TokenCounter, with_token_counts
from shelfcast.llm.vocabulary import SPACE_MARK, load_model, text_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    values,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def model():
    return load_model()


@pytest.fixture(scope="module")
def counter(model):
    """Return a TokenCounter factory that caches one instance per configuration."""
    return cache(partial(TokenCounter, text_pieces(model)))


def reference_token_counts(model, texts: list) -> list[int]:
    return [len(model.encode(text or "")) for text in texts]


@settings(max_examples=150, deadline=None, database=None)
@given(
    texts=st.lists(st.text() | st.text("ab -=\r\n▁ing"), max_size=4),
    chunk_chars=st.integers(2, 40),
)
def test_counts_match_reference_for_any_text_and_chunk_size(
    model, counter, texts, chunk_chars
):
    assert counter(chunk_chars).count(texts) == reference_token_counts(model, texts)


def test_counts_concatenated_pieces_without_spaces(model, counter):
    rng = random.Random(0)
    pieces = [piece.replace(SPACE_MARK, "") for piece in text_pieces(model)]
    texts = [
        "".join(rng.choice(pieces) * rng.choice([1, 1, 7]) for _ in range(80))
        for _ in range(25)
    ]
    assert counter(chunk_chars=13).count(texts) == reference_token_counts(model, texts)


@pytest.mark.parametrize("unit", [" ", "-", "=", "a", "ab", "\r", "the"])
def test_counts_long_repeats_where_token_boundaries_depend_on_distant_context(
    model, counter, unit
):
    texts = [unit * 3001, "x" + unit * 2999 + "y"]
    assert counter().count(texts) == reference_token_counts(model, texts)


def test_handles_edge_cases_long_texts_and_special_token_strings(spark, model):
    texts = [*EDGE_CASE_TEXTS, "<s> <unk> </s> <0x0A>", prose(random.Random(1), 60_000)]
    counts_df = with_token_counts(documents(spark, texts))
    sizes = [len((text or "").encode()) for text in texts]
    counts = reference_token_counts(model, texts)
    expected = [(n, sizes[n], counts[n], counts[n] > 4096) for n in range(len(texts))]
    assert values(counts_df, "doc_id", "n_bytes", "n_tokens", "over_limit") == expected


def test_max_tokens_is_inclusive_regardless_of_ids_and_extra_columns(spark):
    docs = with_clashing_columns(
        documents(spark, ["a b", "a b", "a b c"], [1, 1, None]),
        "n_tokens",
        "over_limit",
    )
    counts_df = with_token_counts(docs, max_tokens=2)
    assert values(counts_df, "doc_id", "over_limit", "odd.name") == [
        (1, False, "mine")
    ] * 2 + [(None, True, "mine")]
    assert with_token_counts(docs.limit(0)).collect() == []


def test_counts_match_reference_when_states_are_evicted_between_steps(model, counter):
    texts = [
        "".join(random.Random(0).choices("abcdeABC+/= ", k=5000)),
        " " * 3000,
        "short",
    ]
    assert counter(step_chars=777, max_states=10).count(
        texts
    ) == reference_token_counts(model, texts)


def test_rejects_unsupported_tokenizer_model(spark, monkeypatch):
    monkeypatch.setattr(
        token_counts,
        "text_pieces",
        lambda model: {SPACE_MARK: 0.0, "a": 0.0, "aa": -1.0},
    )
    with pytest.raises(ValueError, match="Only BPE"):
        with_token_counts(documents(spark, ["a"]))
