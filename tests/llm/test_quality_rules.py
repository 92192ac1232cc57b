"""Tests for text statistics against a pure-Python reference, and for decision lists against known rules."""

import random
from collections import Counter

import pytest

from shelfcast.llm.quality_rules import Condition, DecisionList, with_rule_verdict
from shelfcast.llm.text_statistics import STATISTICS, with_text_statistics
from shelfcast.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    values,
    with_clashing_columns,
)

BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
LABELS_DDL = "doc_id bigint, label int"


def reference_base_counts(text: str | None) -> tuple:
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    characters = "".join(words)
    n_symbols = sum(character in "#*$%&|<>" for character in characters)
    return (
        len(words),
        len(characters),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_for_random_edge_case_and_long_texts(spark):
    rng = random.Random(0)
    parts = ["a", "A", "b", "é#", "<|>", " ", " ", " ", "\n", "\r\n", "\u00a0"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c",
        "a b c",
        prose(rng, 80_000),
        junk(rng, 90),
    ]
    texts += ["".join(rng.choices(parts, k=rng.randint(0, 150))) for _ in range(200)]
    stats_df = with_text_statistics(documents(spark, texts))
    assert values(stats_df, "doc_id", *BASE_COUNT_COLUMNS) == [
        (n, *reference_base_counts(text)) for n, text in enumerate(texts)
    ]


def test_base_thresholds_are_inclusive_regardless_of_ids_and_extra_columns(spark):
    def make_text(n_distinct: int, n_repeated: int = 0) -> str:
        return " ".join(["w"] * n_repeated + [f"w{n}" for n in range(n_distinct)])

    texts = [
        make_text(49),
        make_text(50),
        make_text(50),
        make_text(30, n_repeated=30),
        make_text(30, n_repeated=31),
        None,
    ]
    docs = with_clashing_columns(
        documents(spark, texts, [0, 1, 1, 2, 3, None]),
        "n_words",
        "kept",
        "rule",
        "label",
    )
    verdicts_df = with_rule_verdict(with_text_statistics(docs), DecisionList(()))
    assert values(verdicts_df, "doc_id", "kept") == [
        (0, False),
        (1, True),
        (1, True),
        (2, True),
        (3, False),
        (None, False),
    ]


def test_fit_recovers_conjunction_and_single_condition_rule_despite_label_noise(spark):
    rng = random.Random(1)
    rows = [
        {name: rng.randint(0, 100) for name in STATISTICS} | {"word_chars": 100}
        for _ in range(4000)
    ]
    is_bad = [
        row["n_symbols"] > 60 and row["n_digits"] <= 40 or row["n_capitals"] > 90
        for row in rows
    ]
    ddl = ", ".join(f"{name} bigint" for name in ("doc_id", *STATISTICS))
    stats_df = create_local_dataframe(
        spark, [(n, *row.values()) for n, row in enumerate(rows)], ddl
    )
    labels_df = create_local_dataframe(
        spark,
        [(n, int(is_bad[n] == (rng.random() < 0.02))) for n in range(3000)],
        LABELS_DDL,
    )

    model = DecisionList.fit(stats_df, labels_df, min_support=0.01)
    conditions = sorted(
        sorted((condition.feature, condition.above) for condition in rule)
        for rule in model.rules
    )
    assert conditions == [
        [("capital_share", True)],
        [("digit_share", False), ("symbol_share", True)],
    ]
    held_out = values(
        with_rule_verdict(stats_df, model).filter("doc_id >= 3000"), "doc_id", "rule"
    )
    assert sum((rule is not None) == is_bad[n] for n, rule in held_out) >= 990
    assert model == DecisionList.fit(
        stats_df.union(stats_df).repartition(5), labels_df, min_support=0.01
    )


def test_reports_first_matching_rule(spark):
    rules = DecisionList(
        ((Condition("digit_share", True, 0.5),), (Condition("n_words", False, 2.0),))
    )
    verdicts_df = with_rule_verdict(
        with_text_statistics(documents(spark, ["12", "ab", "a b c"])), rules
    )
    assert values(verdicts_df, "doc_id", "rule") == [
        (0, "digit_share > 0.5"),
        (1, "n_words <= 2.0"),
        (2, None),
    ]


@pytest.mark.parametrize(
    "labels",
    [[], [(0, 1), (1, 1)], [(0, None), (None, 0), (99, 0)], [(0, 0), (1, 0), (2, 1)]],
)
def test_fit_returns_no_rules_without_separable_negative_examples(spark, labels):
    stats_df = with_text_statistics(documents(spark, ["same"] * 3))
    assert (
        DecisionList.fit(
            stats_df, create_local_dataframe(spark, labels, LABELS_DDL)
        ).rules
        == ()
    )


def test_empty_input_returns_no_rows(spark):
    stats_df = with_text_statistics(documents(spark, []))
    rules = DecisionList.fit(
        stats_df, create_local_dataframe(spark, [(0, 0)], LABELS_DDL)
    )
    assert with_rule_verdict(stats_df, rules).collect() == []
