"""Detect documents that contain verbatim or paraphrased benchmark items, using latent semantic retrieval.

Every corpus passage is embedded in a latent space and compared with the benchmark passages by cosine similarity.
The text around each retrieved passage is then checked for a long common subsequence with the item and for its answer.
Texts are tokenized once and never shuffled; later passes read only the term ids.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfcast.llm.frames import (
    stored,
    text_udf,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
    with_lookup,
)
from shelfcast.llm.item_checks import ItemMatcher
from shelfcast.llm.latent_space import fit_latent_space, passage_frequencies
from shelfcast.llm.leak_search import LeakSearch, Pieces, RetrievalConfig
from shelfcast.llm.passages import Subvocabulary, Vocabulary, word_hashes

_MATCH = pa.struct(
    {
        "item_id": pa.int64(),
        "lcs_share": pa.float64(),
        "answer_share": pa.float64(),
        "evidence": pa.string(),
        "cosine": pa.float64(),
        "near_word": pa.int64(),
    }
)
_MATCHES_DDL = from_arrow_type(pa.list_(_MATCH)).simpleString()


class _EncodedItem(NamedTuple):
    item_id: int | None
    text: bytes
    answer: bytes


class _EncodedCorpus(NamedTuple):
    rows: DataFrame
    vocabulary: Vocabulary
    frequencies: np.ndarray


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: RetrievalConfig = RetrievalConfig()
) -> DataFrame:
    """Return one row per matching document and benchmark item, with the strongest evidence for the match.

    ``benchmark`` has an integer ``item_id``, a ``text`` and optionally an ``answer``. The result has ``doc_id``,
    ``text_hash``, ``item_id``, ``lcs_share``, ``answer_share``, ``evidence``, and the ``cosine`` and starting word
    offset (``near_word``) of the retrieved passage. Case, punctuation and whitespace are ignored.

    Documents and items with null or empty text never match; long texts are not truncated. Ids may be null.
    Duplicate items count once, while duplicate documents are each reported. Ties in evidence go to the more similar
    passage. Other columns are ignored. If either input is empty, the result is empty.
    """
    answer = sanitize_text("answer") if "answer" in benchmark.columns else F.lit("")
    items = benchmark.select(
        F.col("item_id").cast("long"),
        sanitize_text().alias("text"),
        answer.alias("answer"),
    )
    n_bytes = (
        items.agg(F.sum(F.octet_length("text") + F.octet_length("answer") + 1)).first()[
            0
        ]
        or 1
    )
    n_shards = math.ceil(n_bytes / config.volume_bytes)

    hashed_docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    matches = hashed_docs.limit(0).select(
        "doc_id", "text_hash", F.inline(F.lit(None).cast(_MATCHES_DDL))
    )
    for shard in range(n_shards):
        shard_rows = (
            items.where(F.pmod(F.xxhash64("*"), F.lit(n_shards)) == shard)
            .distinct()
            .collect()
        )
        matches = reduce(
            DataFrame.union, _matches_by_block(hashed_docs, shard_rows, config), matches
        )
    return matches


def with_contamination(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Add ``contaminated``, the matched ``item_ids``, and the best match's ``evidence`` and ``lcs_share`` or nulls."""
    item_ids = F.sort_array(F.collect_set("item_id")).alias("item_ids")
    best_match = F.max(F.struct("lcs_share", "evidence")).alias("best")
    doc_matches = stored(
        matches.groupBy("doc_id", "text_hash").agg(item_ids, best_match), "leaks"
    )
    match_col = unique_column_name(docs, "leak")
    joined = with_lookup(
        docs,
        doc_matches,
        {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")},
        match_col,
    )
    new_cols = {
        "contaminated": F.col(match_col).isNotNull(),
        "item_ids": F.coalesce(F.col(match_col)["item_ids"], F.array()),
    }
    return with_struct_fields(
        joined.withColumns(new_cols),
        F.col(match_col)["best"],
        ["evidence", "lcs_share"],
    ).drop(match_col)


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the documents that have no benchmark match, preserving the input schema."""
    match_keys = stored(matches.select("doc_id", "text_hash").distinct(), "leaks")
    match_col = unique_column_name(docs, "leak")
    joined = with_lookup(
        docs,
        match_keys,
        {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")},
        match_col,
    )
    return joined.where(F.col(match_col).isNull()).drop(match_col)


def _matches_by_block(
    docs: DataFrame, shard_rows: list[Row], config: RetrievalConfig
) -> Iterator[DataFrame]:
    """Yield the matches for each block of a benchmark shard, encoding texts and counting terms once per shard."""
    shard_rows = sorted(shard_rows, key=lambda row: (row.text, row.answer))
    texts, answers = (
        [row[column].encode() for row in shard_rows] for column in ("text", "answer")
    )
    vocabulary = Vocabulary(np.unique(word_hashes(texts + answers)[0]))
    encoded = (vocabulary.encode(values).to_pylist() for values in (texts, answers))
    items = [
        item
        for item in map(_EncodedItem, [row.item_id for row in shard_rows], *encoded)
        if item.text
    ]
    if not items:
        return

    terms = text_udf(vocabulary.encode, "binary")(sanitize_text())
    encoded_docs = stored(
        docs.select("doc_id", "text_hash", terms.alias("terms")), "terms"
    )
    corpus = _EncodedCorpus(
        encoded_docs, vocabulary, passage_frequencies(encoded_docs, vocabulary)
    )
    n_blocks = min(
        math.ceil(sum(map(len, texts + answers)) / config.block_bytes), len(items)
    )
    for block in range(n_blocks):
        yield stored(_block_matches(corpus, items[block::n_blocks], config), "matches")


def _block_matches(
    corpus: _EncodedCorpus, items: list[_EncodedItem], config: RetrievalConfig
) -> DataFrame:
    item_ids, texts, answers = map(list, zip(*items))
    vocabulary = Subvocabulary(corpus.vocabulary, texts + answers)
    item_terms = vocabulary.decode(texts)
    answer_terms = vocabulary.decode(answers)
    pieces = Pieces.of(item_terms)
    frequencies = corpus.frequencies[vocabulary.terms]
    space = fit_latent_space(
        corpus.rows,
        pieces.passages,
        vocabulary,
        frequencies,
        config.rank,
        config.svd_passes,
    )
    matchers = [
        ItemMatcher(*pair, space.idf, config.thresholds)
        for pair in zip(item_terms, answer_terms)
    ]
    search = LeakSearch(space, pieces, matchers, config)

    def find_leaked_items(encoded_texts: list[bytes]) -> pa.Array:
        matches: list[list[tuple]] = [[] for _ in encoded_texts]
        for (text_idx, item_idx), (result, cosine, start) in search.best_findings(
            vocabulary.decode(encoded_texts)
        ).items():
            matches[text_idx].append((item_ids[item_idx], *result, cosine, start))
        return pa.array(matches, pa.list_(_MATCH))

    # Mark the UDF nondeterministic, or Spark runs it twice: to filter out unmatched documents and to explode matches.
    doc_matches = text_udf(find_leaked_items, _MATCHES_DDL).asNondeterministic()(
        "terms"
    )
    return corpus.rows.select("doc_id", "text_hash", F.inline(doc_matches))
