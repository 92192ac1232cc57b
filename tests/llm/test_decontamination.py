"""Decontamination tests using injected leaks, an exact SVD and brute-force matching as references."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    with_contamination,
)
from shelfcast.llm.item_checks import ItemMatcher, MatchThresholds
from shelfcast.llm.latent_space import fit_latent_space, passage_frequencies
from shelfcast.llm.leak_search import RetrievalConfig
from shelfcast.llm.passages import Passages, Subvocabulary, Vocabulary, word_hashes
from shelfcast.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    values,
    with_clashing_columns,
    words,
)

BENCHMARK_DDL = "item_id bigint, text string"


def make_benchmark_df(spark, items: list[list[str]]):
    return create_local_dataframe(spark, enumerate(map(" ".join, items)), BENCHMARK_DDL)


def embed_in_prose(rng: random.Random, leak: list[str]) -> str:
    return " ".join(
        [prose(rng, rng.randint(0, 150)), *leak, prose(rng, rng.randint(0, 150))]
    )


def replace_every_nth_word(
    rng: random.Random, item: list[str], every: int
) -> list[str]:
    return [
        f"other{rng.random()}".replace(".", "") if i % every == 1 else word
        for i, word in enumerate(item)
    ]


def encode_texts(vocabulary: Vocabulary, texts: list[str]) -> list[np.ndarray]:
    return vocabulary.decode(
        vocabulary.encode([text.encode() for text in texts]).to_pylist()
    )


def test_bit_parallel_lcs_matches_dynamic_programming():
    rng = np.random.default_rng(0)
    for _ in range(100):
        item = rng.integers(1, 6, rng.integers(1, 90))
        text = rng.integers(0, 6, rng.integers(0, 90)).tolist()
        dp_row = np.zeros(len(item) + 1, int)
        for term in text:
            dp_row[1:] = np.maximum.accumulate(
                np.maximum(dp_row[1:], dp_row[:-1] + (item == term))
            )
        assert (
            ItemMatcher(
                item, item[:0], np.ones(6), MatchThresholds()
            ).longest_common_subsequence(text)
            == dp_row[-1]
        )


def test_randomized_svd_converges_to_exact_svd(spark):
    rng = random.Random(0)
    topics = [[f"t{topic}w{n}" for n in range(12)] for topic in range(6)]
    texts = [
        " ".join(rng.choices(rng.choice(topics), k=rng.randint(1, 120)))
        for _ in range(90)
    ]
    vocabulary = Vocabulary(
        np.unique(word_hashes([text.encode() for text in texts])[0])
    )
    terms = encode_texts(vocabulary, texts)
    corpus_df = create_local_dataframe(
        spark, [(seq.tobytes(),) for seq in terms[10:]], "terms binary"
    ).repartition(3)
    frequencies = passage_frequencies(corpus_df, vocabulary)
    space = fit_latent_space(
        corpus_df, Passages.of(terms[:10]), vocabulary, frequencies, rank=6, passes=4
    )

    def count_terms(sequences: list) -> np.ndarray:
        return np.array(
            [
                np.bincount(row, minlength=vocabulary.n_terms)
                for row in Passages.of(sequences).terms()
            ]
        )

    corpus_tf = count_terms(terms[10:])
    benchmark_tf = count_terms(terms[:10])
    np.testing.assert_allclose(
        space.idf[1:],
        np.log((len(corpus_tf) + 4) / ((corpus_tf > 0).sum(axis=0) + 2))[1:],
    )
    tfidf = np.vstack(
        [tf * space.idf / len(tf) ** 0.5 for tf in (corpus_tf, benchmark_tf)]
    )
    _, singular_values, vt = np.linalg.svd(tfidf)
    components = space.term_vectors[1:] / space.idf[1:, None]
    np.testing.assert_allclose(space.singular_values, singular_values[:6], rtol=1e-3)
    np.testing.assert_allclose(
        abs(vt[:6, 1:] @ components) / np.linalg.norm(components, axis=0),
        np.eye(6),
        atol=0.01,
    )


def test_subvocabulary_of_large_vocabulary_matches_direct_encoding():
    all_words = " ".join(f"w{n}" for n in range(70_000)).encode()
    item = b"w7 w69999 w300"
    text = b"w300 w8 new w7"
    full_vocab, item_vocab = (
        Vocabulary(np.unique(word_hashes([source])[0])) for source in (all_words, item)
    )
    subvocab = Subvocabulary(full_vocab, full_vocab.encode([item]).to_pylist())
    assert subvocab.n_terms == item_vocab.n_terms
    np.testing.assert_array_equal(
        subvocab.decode(full_vocab.encode([text]).to_pylist()),
        encode_texts(item_vocab, [text.decode()]),
    )


def test_reads_each_text_once_regardless_of_block_count(spark):
    rng = random.Random(6)
    items = [words(rng, 50) for _ in range(12)]
    docs = documents(spark, [embed_in_prose(rng, item) for item in items])

    def count_text_reads(retrieval: RetrievalConfig) -> int:
        read_count = spark.sparkContext.accumulator(0)
        counting_udf = F.udf(
            lambda text: read_count.add(1) or text
        ).asNondeterministic()
        matches = find_benchmark_matches(
            docs.withColumn("text", counting_udf("text")),
            make_benchmark_df(spark, items),
            retrieval,
        )
        assert values(matches, "doc_id", "item_id") == [
            (n, n) for n in range(len(items))
        ]
        return read_count.value

    assert (
        count_text_reads(RetrievalConfig(block_bytes=1000))
        == count_text_reads(RetrievalConfig())
        == len(items)
    )


@pytest.mark.parametrize(
    "retrieval",
    [
        RetrievalConfig(),
        RetrievalConfig(block_bytes=9000),
        RetrievalConfig(volume_bytes=12_000, block_bytes=6000),
    ],
    ids=["one block", "several blocks", "several volumes"],
)
def test_detects_injected_leaks_without_false_positives(spark, retrieval):
    rng = random.Random(1)
    items = [words(rng, rng.randint(45, 90)) for _ in range(40)]
    transforms = {
        "copy": lambda item: [f"“{word.upper()}”,\n" for word in item],
        "paraphrase": lambda item: replace_every_nth_word(
            rng, item[len(item) // 4 :] + item[: len(item) // 4], every=7
        ),
        "excerpt": lambda item: item[10:26],
        None: lambda item: item[:5],
    }
    cases = [
        (leak_type, item_id)
        for leak_type in transforms
        for item_id in range(len(items))
    ]
    texts = [
        embed_in_prose(rng, transforms[leak_type](items[item_id]))
        for leak_type, item_id in cases
    ]
    matches = find_benchmark_matches(
        documents(spark, texts), make_benchmark_df(spark, items), retrieval
    )
    actual = values(matches, "doc_id", "item_id", "evidence")
    assert [row[:2] for row in actual] == [
        (n, item_id) for n, (leak_type, item_id) in enumerate(cases) if leak_type
    ]
    assert sum(evidence == cases[n][0] for n, _, evidence in actual) >= 0.95 * len(
        actual
    )


def test_retrieval_has_high_recall_against_brute_force(spark):
    rng = random.Random(2)
    items = [words(rng, rng.randint(8, 60)) for _ in range(400)]
    leaks = [
        replace_every_nth_word(rng, item, every=rng.randint(3, 9))
        for item in items[:150]
    ]
    texts = [" ".join(words(rng, 20) + leak + words(rng, 20)) for leak in leaks]
    item_texts = list(map(" ".join, items))
    vocabulary = Vocabulary(
        np.unique(word_hashes([text.encode() for text in item_texts])[0])
    )
    terms = encode_texts(vocabulary, texts)
    rarity = -np.bincount(np.concatenate(terms), minlength=vocabulary.n_terms).astype(
        float
    )
    matchers = [
        ItemMatcher(seq, seq[-4:], rarity, MatchThresholds())
        for seq in encode_texts(vocabulary, item_texts)
    ]
    expected = {
        (n, item_id)
        for n, seq in enumerate(terms)
        for item_id, matcher in enumerate(matchers)
        if matcher.finding_in(seq)
    }

    rows = [(n, text, " ".join(items[n][-4:])) for n, text in enumerate(item_texts)]
    matches = find_benchmark_matches(
        documents(spark, texts),
        create_local_dataframe(spark, rows, f"{BENCHMARK_DDL}, answer string"),
    )
    actual = set(values(matches, "doc_id", "item_id"))
    assert actual <= expected and len(actual) >= 0.97 * len(expected) > 130


def test_paraphrased_question_matches_only_when_answer_is_present(spark):
    rng = random.Random(3)
    question = words(rng, 30)
    paraphrase = replace_every_nth_word(rng, question, every=3)
    benchmark = create_local_dataframe(
        spark, [(7, " ".join(question), "Forty-two")], f"{BENCHMARK_DDL}, answer string"
    )
    docs = documents(
        spark,
        [
            embed_in_prose(rng, [*paraphrase, "It is forty two."]),
            embed_in_prose(rng, paraphrase),
        ],
    )
    assert values(
        find_benchmark_matches(docs, benchmark), "doc_id", "item_id", "evidence"
    ) == [(0, 7, "paraphrase")]


def test_handles_edge_case_texts_null_ids_duplicates_and_column_collisions(spark):
    rng = random.Random(4)
    item = " ".join(words(rng, 30))
    cjk_text = "这是一个编造出来的测试题目"
    rows = [
        (1, item),
        (1, item),
        (None, item),
        (2, None),
        (3, ""),
        (4, "one"),
        (5, cjk_text),
    ]
    leaks = [
        item,
        item,
        item,
        prose(rng, 200_000) + " " + item,
        f"前面，{cjk_text}。后面",
    ]
    ids = [*range(len(EDGE_CASE_TEXTS)), 50, 50, None, 0, 60]
    docs = with_clashing_columns(
        documents(spark, EDGE_CASE_TEXTS + leaks, ids),
        "leak",
        "terms",
        "text_hash",
        "contaminated",
    )
    matches = find_benchmark_matches(
        docs, create_local_dataframe(spark, rows, BENCHMARK_DDL)
    )

    labeled_df = with_contamination(docs, matches)
    flagged = values(labeled_df.filter("contaminated"), "doc_id", "item_ids")
    assert flagged == [(0, [1]), (50, [1]), (50, [1]), (60, [5]), (None, [1])]
    assert values(labeled_df.filter("not contaminated"), "item_ids", "evidence") == [
        ([], None)
    ] * len(EDGE_CASE_TEXTS)
    clean_df = drop_contaminated(docs, matches)
    assert (
        values(clean_df, "doc_id", "text") == list(enumerate(EDGE_CASE_TEXTS))
        and clean_df.dtypes == docs.dtypes
    )


@pytest.mark.parametrize("n_docs, n_items", [(0, 1), (1, 0)])
def test_handles_empty_tables(spark, n_docs, n_items):
    item = words(random.Random(5), 30)
    docs = documents(spark, [" ".join(item)] * n_docs)
    labeled_df = with_contamination(
        docs, find_benchmark_matches(docs, make_benchmark_df(spark, [item] * n_items))
    )
    assert values(labeled_df, "contaminated") == [(False,)] * n_docs
