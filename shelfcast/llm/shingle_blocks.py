"""Candidate filtering and blocking for shingle sets: most texts are pruned, and every similar pair shares a block.

Both filters are lossless: they may produce false positives, but never false negatives.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.frames import as_bytes, iter_batch_slices, stored, sanitize_text
from shelfcast.llm.shingles import Sets, SimilarityConfig, is_run_start
from shelfcast.llm.words import segment_sums

# Approximate number of signatures that a task sorts at a time.
_BUCKET_SIGNATURES = 1 << 20

# A signature's owner ID (``holders``) is the text key followed by two bits identifying the partitioning, or cut.
_ONLY_CUT, _FINE_CUT, _COARSE_CUT = range(3)
_MULTIPLE_OWNERS = -1


def text_key() -> Column:
    """Return a 61-bit hash key for the text. Collisions only make the filter less selective."""
    return F.shiftrightunsigned(F.xxhash64(sanitize_text()), 3)


def filter_candidate_texts(
    texts: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter the distinct ``texts(key, size, ...)`` of ``docs`` to those that may have a near-duplicate.

    Each set is hash-partitioned into more groups than the maximum number of shingles by which a similar set can
    differ. Each difference changes one group, so a text with more unique groups than that maximum has no match.
    Pairs are compared at the smaller set's granularity, so each set is also partitioned like its smallest match.
    """
    numerator, denominator = similarity.ratio
    n_signatures = (
        texts.agg(
            F.sum(F.col("size") * 3 * (denominator - numerator) / numerator + 3)
        ).first()[0]
        or 0
    )
    unique_counts = _count_unique_groups(
        docs, similarity, n_buckets=1 + int(n_signatures // _BUCKET_SIGNATURES)
    )
    texts_with_counts = texts.join(unique_counts, "key", "left")
    has_unique_key = F.count("*").over(Window.partitionBy("key")) == 1
    has_no_match = has_unique_key & (
        F.zeroifnull("n_private") * numerator
        > F.col("size") * (denominator - numerator)
    )
    return (
        texts_with_counts.withColumn("is_alone", has_no_match)
        .filter("size > 0 and not is_alone")
        .select(texts.columns)
    )


def assign_blocks(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``(node, size, block)`` for materialized ``sets(node, size, shingles)``; similar sets share a block.

    Uses prefix filtering with a positional bound (Xiao et al., 2008). Shingles are ordered by document frequency,
    so passages shared by many documents come last. Two sets can only overlap from their first common shingle
    onward, which bounds the size of a match found at each shingle. A shingle's block key combines the lowest
    node ID containing it with the bit length of the smaller set's size, so a cluster of near-duplicates falls
    into a few blocks rather than one per shingle.
    """
    numerator, denominator = similarity.ratio
    size = F.col("size")
    postings = sets.select("node", size, F.explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("node").alias("leader")
    )
    shared_postings = postings.join(
        stored(shingle_stats.filter(F.col("holders") > 1), "shared-shingles"), "shingle"
    )
    frequency_window = Window.partitionBy("node", size).orderBy(
        F.desc("holders"), F.desc("leader")
    )
    max_match_size = (
        F.floor(
            F.sum("count").over(frequency_window)
            * (numerator + denominator)
            / numerator
        )
        - size
    )
    min_match_size = F.ceil(size * numerator / denominator)
    prefixes = (
        shared_postings.groupBy("node", size, "holders", "leader")
        .count()
        .withColumn("largest_partner", max_match_size)
        .filter(F.col("largest_partner") >= min_match_size)
        .groupBy("node", size, "leader")
        .agg(F.max("largest_partner").alias("largest_partner"))
    )
    magnitudes = F.sequence(
        _bit_length(min_match_size), _bit_length(F.least(size, "largest_partner"))
    )
    is_smaller_side = (F.col("magnitude") == _bit_length(size)) & (
        F.col("largest_partner") >= size
    )
    exploded_prefixes = prefixes.withColumn("magnitude", F.explode(magnitudes))
    block_cols = {
        "block": F.col("leader") * 32 + F.col("magnitude"),
        "is_smaller_side": is_smaller_side,
    }
    entries = stored(
        exploded_prefixes.withColumns(block_cols).drop("leader", "magnitude"),
        "block-entries",
    )

    bound_aggs = [
        F.min(size).alias("smallest"),
        F.max("largest_partner").alias("largest"),
    ]
    block_bounds = stored(
        entries.filter("is_smaller_side").groupBy("block").agg(*bound_aggs),
        "block-limits",
    )
    eligible_entries = entries.join(block_bounds, "block").filter(
        "largest_partner >= smallest and size <= largest"
    )
    return eligible_entries.select("node", size, "block")


def _bit_length(size: Column) -> Column:
    return F.length(F.bin(size))


def _count_unique_groups(
    docs: DataFrame, similarity: SimilarityConfig, n_buckets: int
) -> DataFrame:
    """Return ``(key, n_private)``: the number of groups unique to each text, minimized over its partitionings.

    A text has hundreds of groups, so they are packed into buckets and shuffled first by signature, then by text.
    """

    def bucket_by_signature(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[rows].columns
            for batch in batches
            for rows in iter_batch_slices(batch[1])
        )
        signature_batches = (
            _compute_group_signatures(keys.to_numpy(), as_bytes(texts), similarity)
            for keys, texts in slices
        )
        for signature_batch in _coalesce_signatures(signature_batches):
            signatures, holders = _deduplicate_signatures(*signature_batch)
            yield _pack_buckets(n_buckets, signatures=signatures, holders=holders)

    def rebucket_unique_by_text(bucket: pa.Table) -> pa.Table:
        _, holders = _deduplicate_signatures(
            _unpack_buckets(bucket["signatures"]), _unpack_buckets(bucket["holders"])
        )
        return pa.table(
            _pack_buckets(
                n_buckets, holders=np.sort(holders[holders != _MULTIPLE_OWNERS])
            )
        )

    def count_groups_per_text(bucket: pa.Table) -> pa.Table:
        holders, n_groups = np.unique(
            _unpack_buckets(bucket["holders"]), return_counts=True
        )
        keys, text_indices = np.unique(holders >> 2, return_inverse=True)
        group_counts = np.zeros((3, len(keys)), np.int64)
        group_counts[holders & 3, text_indices] = n_groups
        return pa.table(
            {
                "key": keys,
                "n_private": group_counts[_ONLY_CUT]
                + group_counts[[_FINE_CUT, _COARSE_CUT]].min(axis=0),
            }
        )

    schema = "bucket bigint, signatures binary, holders binary"
    packed_signatures = docs.select(text_key(), sanitize_text()).mapInArrow(
        bucket_by_signature, schema
    )
    unique_groups = packed_signatures.groupBy("bucket").applyInArrow(
        rebucket_unique_by_text, "bucket bigint, holders binary"
    )
    return unique_groups.groupBy("bucket").applyInArrow(
        count_groups_per_text, "key bigint, n_private bigint"
    )


def _compute_group_signatures(
    keys: np.ndarray, texts: list[bytes], similarity: SimilarityConfig
) -> np.ndarray:
    """Return a two-row array with the non-negative signature and the owner ID of each shingle group."""
    numerator, denominator = similarity.ratio

    def get_partition_bits(sizes: np.ndarray) -> np.ndarray:
        return np.ceil(
            np.log2(1.25 * sizes * (denominator - numerator) / numerator + 2)
        ).astype(np.uint64)

    def hash_groups(
        mask: np.ndarray, bits: np.ndarray, granularity: np.ndarray | int
    ) -> np.ndarray:
        sizes = sets.sizes * mask
        shingles = sets.members[np.repeat(mask, sets.sizes)]
        bits = np.repeat(bits, sizes)
        is_group_start = is_run_start(shingles >> (64 - bits), sizes)
        group_starts = np.flatnonzero(is_group_start)
        n_groups = segment_sums(is_group_start, sizes)
        signatures = (
            np.add.reduceat(shingles, group_starts) + bits[group_starts]
        ).view(np.int64) & np.iinfo(np.int64).max
        return np.stack([signatures, np.repeat(keys << 2 | granularity, n_groups)])

    sets = similarity.sets(texts)
    fine_bits = get_partition_bits(sets.sizes)
    coarse_bits = get_partition_bits(-(-sets.sizes * numerator // denominator))
    base_granularity = np.where(coarse_bits < fine_bits, _FINE_CUT, _ONLY_CUT)
    return np.hstack(
        [
            hash_groups(sets.sizes > 0, fine_bits, base_granularity),
            hash_groups(coarse_bits < fine_bits, coarse_bits, _COARSE_CUT),
        ]
    )


def _coalesce_signatures(batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate signature arrays into batches of about ``_BUCKET_SIGNATURES`` signatures."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.shape[1]
        if n_buffered >= _BUCKET_SIGNATURES:
            yield np.hstack(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.hstack(buffer)


def _deduplicate_signatures(
    signatures: np.ndarray, holders: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct signatures in ascending order, each with its sole owner ID or ``_MULTIPLE_OWNERS``."""
    order = np.argsort(signatures)
    signatures = signatures[order]
    holders = holders[order]
    is_first = np.diff(signatures, prepend=-1) > 0
    distinct_signatures = signatures[is_first]
    owner_ids = holders[is_first]
    shared_signatures = signatures[1:][~is_first[1:] & (holders[1:] != holders[:-1])]
    owner_ids[np.searchsorted(distinct_signatures, shared_signatures)] = (
        _MULTIPLE_OWNERS
    )
    return distinct_signatures, owner_ids


def _pack_buckets(n_buckets: int, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack columns as bytes, one row per ``bucket``, range-partitioned on the first column's ascending 63-bit hashes."""
    buckets = (next(iter(columns.values())) >> 32) * n_buckets >> 31
    offsets = np.flatnonzero(np.diff(buckets, prepend=-1, append=n_buckets))
    packed_columns = {
        name: pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, *map(pa.py_buffer, (8 * offsets, values))],
        )
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets[offsets[:-1]]}
        | {name: packed_columns[name].cast(pa.binary()) for name in packed_columns}
    )


def _unpack_buckets(packed_column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(packed_column.to_pylist()), np.int64)
