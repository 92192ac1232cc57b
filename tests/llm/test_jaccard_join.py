"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from shelfcast.llm import shingle_blocks, tile_joins
from shelfcast.llm.count_tree import CountTree, count_vectors
from shelfcast.llm.jaccard_join import drop_near_duplicates, near_duplicate_groups
from shelfcast.llm.shingles import Sets, SimilarityConfig
from tests.builders import count_shuffled_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sort_nulls_last,
    values,
    with_clashing_columns,
    words,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_components(
    texts: list, ids: list, similarity: SimilarityConfig
) -> list[tuple]:
    tokenized = [tuple((text or "").encode().lower().split()) for text in texts]
    width = similarity.width
    sets = [
        {
            tokens[i : i + width]
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    groups = np.arange(len(texts))
    n_links = [0] * len(texts)
    threshold = Fraction(str(similarity.threshold))
    for left, right in combinations(range(len(texts)), 2):
        overlap = len(sets[left] & sets[right])
        if overlap and overlap >= threshold * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            groups[groups == groups[right]] = groups[left]
            n_links[left], n_links[right] = n_links[left] + 1, n_links[right] + 1
    min_id_by_group = dict(reversed(sort_nulls_last(zip(groups, ids))))
    return sort_nulls_last(
        zip(ids, map(len, sets), map(min_id_by_group.get, groups), n_links)
    )


def edited(rng: random.Random, original: list[str], n_edits: int) -> list[str]:
    tokens = list(original)
    for _ in range(n_edits):
        pos = rng.randrange(len(tokens) + 1)
        tokens[pos : pos + rng.randint(0, 2)] = words(rng, rng.randint(0, 2))
    return tokens


def make_near_duplicate_corpus(seed: int) -> list[str]:
    """Generate star and chain clusters near the threshold, lengths that cross powers of two, and a shared passage."""
    rng = random.Random(seed)
    passage = words(rng, 60)
    long_doc = words(rng, 300)
    texts = [long_doc[:size] for size in (*range(1, 20), *range(20, 300, 13))]
    texts += [passage + words(rng, rng.randint(0, 25)) for _ in range(80)]
    texts += [rng.choices("ab", k=rng.randint(1, 25)) for _ in range(50)]
    for size in (12, 40, 64, 130, 400):
        cluster = [words(rng, size) + passage * (size > 100)]
        for _ in range(45):
            cluster.append(
                edited(
                    rng,
                    rng.choice([cluster[0], cluster[-1]]),
                    rng.randint(0, 2 + size // 40),
                )
            )
        texts += cluster
    rng.shuffle(texts)
    return [rng.choice([" ", "\n\t"]).join(text) for text in texts]


@pytest.mark.parametrize(
    "similarity, chunk_shingles",
    [
        (SimilarityConfig(3, 0.9), 4000),
        (SimilarityConfig(5, 0.8), 1 << 17),
        (SimilarityConfig(1, 0.5), 9000),
        (SimilarityConfig(2, 1), 1000),
    ],
    ids=str,
)
def test_groups_and_link_counts_match_brute_force(spark, similarity, chunk_shingles):
    texts = make_near_duplicate_corpus(similarity.width)
    groups_df = near_duplicate_groups(
        documents(spark, texts),
        similarity,
        count_links=True,
        chunk_shingles=chunk_shingles,
    )
    assert values(groups_df, *COLUMNS) == brute_force_components(
        texts, list(range(len(texts))), similarity
    )


def test_count_tree_search_matches_linear_scan():
    sets = SimilarityConfig(3).sets(
        [text.encode() for text in make_near_duplicate_corpus(0) if text]
    )
    similarity = SimilarityConfig(3, 0.8)
    points = count_vectors(Sets(sets.members.view(np.int64), sets.sizes))
    tree, n_candidates = CountTree(points), 0
    for i, point in enumerate(points):
        upper_bound = np.minimum(points[:i], point).sum(axis=1) / np.maximum(
            points[:i], point
        ).sum(axis=1)
        assert (
            sorted(tree.search(point, similarity, before=i))
            == np.flatnonzero(upper_bound >= 0.8).tolist()
        )
        n_candidates += np.count_nonzero(upper_bound >= 0.8)
    assert 0 < n_candidates < len(points) ** 2 / 20


def test_handles_edge_case_texts_threshold_boundary_and_null_or_duplicate_ids(spark):
    tokens = [f"w{n}" for n in range(12)]
    long_doc = words(random.Random(0), 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two words",
        "école straße",
        " ".join(tokens),
        " ".join(tokens[:11]),
    ]
    texts += [
        " ".join(long_doc),
        " ".join(long_doc[500:]),
        " ".join(long_doc[:30_000]),
        "no id",
        "one",
        "twice",
        "twice",
        None,
    ]
    ids = [*range(len(texts) - 5), None, None, 99, 99, None]
    docs = with_clashing_columns(
        documents(spark, texts, ids), "size", "digest", "key", "node", "component_id"
    )
    groups_df = near_duplicate_groups(docs, SimilarityConfig(3, 0.9), count_links=True)
    assert values(groups_df, *COLUMNS) == brute_force_components(
        texts, ids, SimilarityConfig(3, 0.9)
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(words(random.Random(1), 100))
    texts = [
        text + " more",
        text,
        text,
        text.upper(),
        "alone",
        "no id",
        "NO ID",
        None,
        "",
        "",
    ]
    docs = with_clashing_columns(
        documents(spark, texts, [5, 3, 3, None, 7, None, None, 8, 9, 9]),
        "winner",
        "count",
    )
    deduplicated_df = drop_near_duplicates(docs, SimilarityConfig())
    assert values(deduplicated_df, "doc_id", "winner") == [
        (n, "mine") for n in (3, 7, 8, 9, None)
    ]
    assert deduplicated_df.dtypes == docs.dtypes


def test_tile_rows_scale_linearly_for_large_near_duplicate_group(spark, monkeypatch):
    def spy_by_tile(df, *columns):
        tile_sizes.extend(
            row["count"] for row in original_by_tile(df, *columns).count().collect()
        )
        return original_by_tile(df, *columns)

    tile_sizes = []
    original_by_tile = tile_joins._by_tile
    monkeypatch.setattr(tile_joins, "_by_tile", spy_by_tile)
    base = words(random.Random(2), 150)
    texts = [
        " ".join([*base[: n % 150], f"edit{n}", *base[n % 150 + 1 :]])
        for n in range(3000)
    ]
    groups_df = near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(), chunk_shingles=20_000
    )
    assert set(values(groups_df, "component_id")) == {(0,)}
    assert max(tile_sizes) < 100 and sum(tile_sizes) < 5 * len(texts)


def test_candidate_filter_drops_singletons_with_bounded_shuffle(spark):
    rng = random.Random(3)
    similarity = SimilarityConfig()
    texts = [" ".join(words(rng, 700)) for _ in range(100)]
    docs = documents(spark, [*texts, texts[0] + " more"])
    sizes_df = docs.select(
        "doc_id",
        shingle_blocks.text_key().alias("key"),
        similarity.set_size("text").alias("size"),
    )
    candidates_df = shingle_blocks.filter_candidate_texts(sizes_df, docs, similarity)
    assert values(candidates_df, "doc_id") == [(0,), (100,)]
    assert count_shuffled_rows(spark, candidates_df.collect) < 10 * len(texts)


def test_signature_bucketing_preserves_all_links(spark, monkeypatch):
    monkeypatch.setattr(shingle_blocks, "_BUCKET_SIGNATURES", 500)
    texts = make_near_duplicate_corpus(4)
    groups_df = near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(), count_links=True
    )
    assert values(groups_df, *COLUMNS) == brute_force_components(
        texts, list(range(len(texts))), SimilarityConfig()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicate_groups(
            documents(spark, []), SimilarityConfig(), count_links=True
        ).collect()
        == []
    )


@pytest.mark.parametrize("settings", [(0, 0.8), (5, 0.4), (5, 1.1)])
def test_rejects_invalid_similarity_config(settings):
    with pytest.raises(ValueError):
        SimilarityConfig(*settings)
