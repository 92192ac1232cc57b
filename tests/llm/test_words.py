"""Tests for the vectorised word helpers against pure-Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.frames import iter_batch_slices, stored, sanitize_text, word_count
from shelfcast.llm.shingles import SimilarityConfig
from shelfcast.llm.words import Words, window_hashes
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, values

TEXTS = st.lists(st.text("aAb\x00é \n\x1c", max_size=60).map(str.encode), max_size=6)
fast_settings = settings(max_examples=200, deadline=None, database=None)


@fast_settings
@given(TEXTS)
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    words = Words.of(texts)
    expected = [word for text in texts for word in text.split()]
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    assert words.strings().to_pylist() == [word.decode() for word in expected]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_long_word_hash_depends_on_every_byte_and_block_order():
    variants = [b"a" * pos + b"b" + b"a" * (40 - pos) for pos in range(41)]
    assert len(set(Words.of(variants).hashes())) == 41


def test_window_hashes_depend_on_word_order():
    hashes = Words.of([b"a b c c b a a b c"]).hashes()
    windows = window_hashes(hashes, 3)
    assert windows[0] == windows[6] and len(set(windows[:7])) == 6


@fast_settings
@given(TEXTS, st.integers(1, 5))
def test_set_sizes_count_distinct_shingles(texts, width):
    tokenized = [tuple(text.lower().split()) for text in texts]
    expected = [
        len(
            {
                tokens[i : i + width]
                for i in range(max(len(tokens) - width + 1, bool(tokens)))
            }
        )
        for tokens in tokenized
    ]
    assert SimilarityConfig(width).sets(texts).sizes.tolist() == expected


def test_batch_slices_cover_all_rows_and_stay_near_max_bytes():
    sizes = np.array([10] * 500 + [50_000] + [900] * 100)
    slices = list(
        iter_batch_slices(pa.array(["x" * size for size in sizes]), max_bytes=4000)
    )
    assert [
        i for batch_slice in slices for i in range(len(sizes))[batch_slice]
    ] == list(range(len(sizes)))
    assert all(sizes[batch_slice][1:].sum() <= 4000 for batch_slice in slices)


def test_spark_word_count_matches_python(spark):
    counts_df = documents(spark, EDGE_CASE_TEXTS).withColumn(
        "n", word_count(sanitize_text())
    )
    assert values(counts_df, "doc_id", "n") == list(
        enumerate(len((text or "").encode().split()) for text in EDGE_CASE_TEXTS)
    )


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    assert (
        spark.sql("SELECT string(x'61ff62') AS text").select(sanitize_text()).first()[0]
        == "a\ufffdb"
    )


def test_materializing_dataframe_preserves_session_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(config_key)
    materialized_df = stored(spark.range(5).repartition(2), "numbers")
    assert spark.conf.get(config_key) == original_value and materialized_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
