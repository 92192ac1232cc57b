"""Tests for URL parsing, rule matching, word segmentation and naive Bayes scoring. All URLs are fictitious."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import recipe
from shelfcast.llm.segmentation import count_words, segment
from shelfcast.llm.url_filter import (
    with_block_score,
    with_rule,
    with_url_parts,
    with_verdict,
)
from shelfcast.sources.tables import create_local_dataframe
from tests.llm.corpus import documents, sort_nulls_last, values, with_clashing_columns

SPAM_WORDS = ["casino", "bonus", "slots", "lucky", "win"]
BENIGN_WORDS = ["city", "library", "school", "science", "garden"]


def make_rules_df(spark, rules):
    return create_local_dataframe(
        spark, rules, "host string, path string, verdict string"
    )


def make_word_counts_df(spark, counts: dict):
    return create_local_dataframe(spark, counts.items(), "word string, n bigint")


def make_urls_df(spark, urls):
    return create_local_dataframe(spark, [(url,) for url in urls], "url string")


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = [
        (
            "https://WWW.Example.ORG/es/1?x=/y#z",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://example.org/ES/1", "example.org", "/ES/1", "org/", "allow"),
        ("http://anexample.org/es/1", "anexample.org", "/es/1", "org/", "allow"),
        ("http://example.org", "example.org", "", None, None),
        ("http://example.org?to=/es/", "example.org", "", None, None),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, None),
        ("://com/de/\nx://org/", "com", "/de/\nx://org/", "com/de/", "block"),
        ("http://É.com#/fr/", "É.com", "", None, None),
        ("example.org/es/", "", "", None, None),
        (None, "", "", None, None),
    ]
    urls_df = with_url_parts(make_urls_df(spark, [row[0] for row in expected]))
    result_df = with_rule(urls_df, make_rules_df(spark, recipe.URL_RULES))
    assert values(
        result_df, "url", "host", "path", "rule", "verdict"
    ) == sort_nulls_last(expected)


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    rules = [
        ("a.test", "/", "allow"),
        ("test", "/ab", "block"),
        ("b.test", "/", "allow"),
        ("b.test", "/", "block"),
    ]
    urls_df = with_url_parts(make_urls_df(spark, ["x://a.test/ab", "x://b.test/"]))
    result_df = with_rule(urls_df, make_rules_df(spark, [*rules, (None, "/", "block")]))
    assert values(result_df, "rule", "verdict") == [
        ("a.test/", "allow"),
        ("b.test/", "block"),
    ]


def test_count_words_lowercases_input(spark):
    counts_df = count_words(documents(spark, ["Été, été2 x", None]), F.col("text"))
    assert values(counts_df, "word", "n") == [("x", 1), ("été", 2)]


def test_viterbi_finds_minimum_cost_segmentation(spark):
    rng = random.Random(0)
    counts = {
        "".join(rng.choices("abc", k=rng.randint(1, 4))): rng.randint(1, 999)
        for _ in range(40)
    }
    log_total = math.log(sum(counts.values()) + 2)

    def enumerate_splits(name: str) -> list:
        return (
            [
                [name[:end], *rest]
                for end in range(1, len(name) + 1)
                for rest in enumerate_splits(name[end:])
            ]
            if name
            else [[]]
        )

    def compute_cost(words: list) -> float:
        return sum(
            log_total - math.log(counts.get(word, 10.0 ** -len(word))) for word in words
        )

    names = {"".join(rng.choices("abcd", k=rng.randint(1, 9))) for _ in range(60)}
    segmentations = dict(
        segment(
            create_local_dataframe(spark, zip(names), "name string"),
            make_word_counts_df(spark, counts),
        ).collect()
    )
    assert set(segmentations) == names
    for name, words in segmentations.items():
        assert "".join(words) == name and compute_cost(words) == pytest.approx(
            min(map(compute_cost, enumerate_splits(name)))
        )


def test_block_score_matches_multinomial_naive_bayes(spark):
    rows = [
        ("luckywin", "/win", "block"),
        ("city", "/win", "allow"),
        ("city", "/", "allow"),
    ]
    rows.append(("winwincity", "/x", None))
    block_counts = Counter(["lucky", "win", "/win"])
    allow_counts = Counter(["city", "city", "/win"])
    odds = (
        1
        / 2
        * math.prod(
            (block_counts[word] + 1) / (allow_counts[word] + 1)
            for word in ("win", "win", "city")
        )
    )
    scored_df = with_block_score(
        make_rules_df(spark, rows),
        make_word_counts_df(spark, dict.fromkeys(SPAM_WORDS + BENIGN_WORDS, 9)),
    )
    assert scored_df.filter("verdict is null").first().block_score == pytest.approx(
        odds / (1 + odds)
    )


def test_classifies_unseen_hosts_by_hostname_words(spark):
    def make_hosts(words: list) -> list:
        return [
            f"{first}{second}.test"
            for first in words
            for second in words
            if first != second
        ]

    verdicts = [(host, "block") for host in make_hosts(SPAM_WORDS)] + [
        (host, "allow") for host in make_hosts(BENIGN_WORDS)
    ]
    rules = [(host, "", verdict) for host, verdict in verdicts[::2]]
    urls_df = make_urls_df(
        spark,
        [
            f"http://{host}/page/1"
            for host in [
                *make_hosts(SPAM_WORDS),
                *make_hosts(BENIGN_WORDS),
                "pokerpoker.test",
            ]
        ],
    )
    counts_df = make_word_counts_df(spark, dict.fromkeys(SPAM_WORDS + BENIGN_WORDS, 9))
    unmatched_df = with_verdict(
        urls_df, make_rules_df(spark, rules), counts_df, ["poker"]
    ).filter("rule is null")
    expected = dict(verdicts[1::2]) | {"pokerpoker.test": "block"}
    assert dict(values(unmatched_df, "host", "verdict")) == expected


def test_handles_malformed_long_and_duplicate_urls_with_column_collisions(spark):
    long_url = "http://" + "a." * 20_000 + "org/" + "win" * 20_000
    urls_df = make_urls_df(
        spark, [None, "", "://", long_url, "x://a.com/de/", "x://a.com/de/"]
    )
    urls_df = with_clashing_columns(
        urls_df,
        "host",
        "rule",
        "verdict",
        "host_rules",
        "path_evidence",
        "kind",
        "domain",
    )
    rules_df = make_rules_df(spark, recipe.URL_RULES)
    counts_df = make_word_counts_df(spark, {})
    verdicts_df = with_verdict(urls_df, rules_df, counts_df)
    assert (
        values(verdicts_df, "rule", "verdict")
        == [("com/de/", "block")] * 2 + [("org/", "allow")] + [(None, "allow")] * 3
    )
    assert set(
        values(verdicts_df, "host_rules", "path_evidence", "kind", "odd.name")
    ) == {("mine",) * 4}
    assert verdicts_df.filter("url is null").first().block_score == pytest.approx(2 / 3)
    assert with_verdict(urls_df.limit(0), rules_df, counts_df).collect() == []
    assert set(
        values(
            with_verdict(urls_df, rules_df.limit(0), counts_df),
            "block_score",
            "verdict",
        )
    ) == {(0.5, "allow")}
