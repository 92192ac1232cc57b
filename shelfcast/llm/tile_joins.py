"""Similarity self-join within each block, using bounded-size tiles to avoid materializing all pairs of a cluster.

A block's sets are hash-partitioned into chunks, and a tile pairs a chunk with itself or another chunk. Each tile
indexes one side's count vectors in an R-tree, probes it with the other side, and verifies candidates on shingles.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.graphs import connected_components
from shelfcast.llm.count_tree import OverlapCounter, find_candidate_pairs
from shelfcast.llm.frames import stored
from shelfcast.llm.shingles import Sets, SimilarityConfig

# Approximate number of shingles per chunk. A fixed overhead per set also bounds the number of sets in a chunk.
CHUNK_SHINGLES = 1 << 17
_SET_OVERHEAD = 384
_MAX_ANCHORS = 16
_MAX_TASK_LINKS = 200_000


def block_members(entries: DataFrame, chunk_shingles: int) -> DataFrame:
    """Drop singleton blocks from materialized ``entries(node, size, block)`` and add each set's fraction of a chunk."""
    entries_with_load = entries.withColumn(
        "load", F.least((F.col("size") + _SET_OVERHEAD) / chunk_shingles, F.lit(0.5))
    )
    block_stats = entries_with_load.groupBy("block").agg(
        F.count("*").alias("n_sets"), F.ceil(F.sum("load")).alias("n_chunks")
    )
    return entries_with_load.drop("size").join(
        stored(block_stats.filter(F.col("n_sets") > 1), "block-sizes"), "block"
    )


def components(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(node, component)`` for every set that is similar to another.

    The first pass joins each chunk with itself and a few anchors replicated across its block, which connects most
    of a large near-duplicate cluster in linear time. The second joins sets outside a block's largest component with
    the whole block. Only pairs within that component are skipped, since they cannot change the result.
    """
    n_sets = F.col("n_sets")
    n_chunks = F.col("n_chunks")
    is_anchor = F.pmod(F.xxhash64("block", "node"), n_sets) < F.least(
        n_sets / n_chunks / 4, F.lit(_MAX_ANCHORS)
    )
    chunks = F.when(is_anchor, F.sequence(F.lit(0), n_chunks - 1)).otherwise(
        F.array(_chunk_index(n_chunks))
    )
    singletons = members.select(
        "block", "node", F.col("node").alias("component"), chunks.alias("chunks")
    )
    diagonal_tiles = (
        singletons.join(sets, "node")
        .withColumn("chunk", F.explode("chunks"))
        .withColumn("other", F.col("chunk"))
    )
    edges = _spanning_links(diagonal_tiles, similarity)
    labels = _label_components(edges)

    unresolved_members = _rechunk_by_component(members.filter(n_chunks > 1), labels)
    if unresolved_members.isEmpty():
        return labels
    return _label_components(
        edges.union(
            _spanning_links(_replicate_to_tiles(unresolved_members, sets), similarity)
        )
    )


def link_counts(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(node, n_links)``, summing ``copies`` over similar sets. Pairs count only in their first shared block."""

    def count_tile_links(tile: pa.Table) -> pa.Table:
        tile, overlap_counter, candidate_pairs = _probe_tile(tile, similarity)
        earlier_blocks = OverlapCounter(Sets.from_arrow(tile["earlier_blocks"]))
        copies = tile["copies"].to_numpy()
        n_links = np.zeros(len(tile), np.int64)
        for probe, candidates in candidate_pairs:
            matches = overlap_counter.similar(
                probe,
                candidates[earlier_blocks.between(probe, candidates) == 0],
                similarity,
            )
            n_links[probe] += copies[matches].sum()
            n_links[matches] += copies[probe]
        return pa.table({"node": tile["node"], "n_links": n_links})

    preceding_window = (
        Window.partitionBy("node")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_cols = {
        "chunk": _chunk_index(F.col("n_chunks")),
        "n_others": F.col("n_chunks"),
    }
    chunked_members = members.withColumns(
        {**chunk_cols, "earlier_blocks": F.collect_list("block").over(preceding_window)}
    )
    tile_counts = _by_tile(
        _replicate_to_tiles(chunked_members, sets), "copies", "earlier_blocks"
    ).applyInArrow(count_tile_links, "node long, n_links long")
    return tile_counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))


def _chunk_index(n_chunks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_chunks)


def _rechunk_by_component(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Reassign chunks in multi-component blocks so that the largest component is joined only with the others."""
    labelled_members = members.join(labels, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    component_loads = labelled_members.groupBy("block", "component").agg(
        F.sum("load").alias("load")
    )
    block_stats = component_loads.groupBy("block").agg(
        F.count("*").alias("n_components"),
        F.max_by("component", "load").alias("largest"),
        F.ceil(F.max("load")).alias("n_settled"),
        F.ceil(F.sum("load") - F.max("load")).alias("n_open"),
    )
    is_in_largest = F.col("component") == F.col("largest")
    n_remaining_chunks = F.col("n_open")
    n_largest_chunks = F.col("n_settled")
    chunk = F.when(
        is_in_largest, n_remaining_chunks + _chunk_index(n_largest_chunks)
    ).otherwise(_chunk_index(n_remaining_chunks))
    n_paired_chunks = F.when(is_in_largest, n_remaining_chunks).otherwise(
        n_remaining_chunks + n_largest_chunks
    )
    unresolved_members = labelled_members.join(
        stored(block_stats.filter(F.col("n_components") > 1), "open-blocks"), "block"
    )
    return stored(
        unresolved_members.select(
            "block",
            "node",
            "component",
            chunk.alias("chunk"),
            n_paired_chunks.alias("n_others"),
        ),
        "open",
    )


def _replicate_to_tiles(chunked_members: DataFrame, sets: DataFrame) -> DataFrame:
    """Replicate each set once for each of the first ``n_others`` chunks in its block."""
    return chunked_members.join(sets, "node").withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("n_others") - 1))
    )


def _by_tile(rows: DataFrame, *columns: str):
    tile_keys = [
        F.least("chunk", "other").alias("low"),
        F.greatest("chunk", "other").alias("high"),
    ]
    return rows.select(
        "block", *tile_keys, "chunk", "node", "shingles", *columns
    ).groupBy("block", "low", "high")


def _probe_tile(
    tile: pa.Table, similarity: SimilarityConfig
) -> tuple[pa.Table, OverlapCounter, Iterator[tuple[int, np.ndarray]]]:
    """Return the tile sorted with its indexed side first, an exact overlap counter, and the R-tree candidate pairs."""
    tile = tile.sort_by([("chunk", "descending"), ("node", "ascending")])
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    sets = Sets.from_arrow(tile["shingles"])
    n_indexed = np.count_nonzero(tile["chunk"].to_numpy() == high)
    return (
        tile,
        OverlapCounter(sets),
        find_candidate_pairs(
            sets, n_indexed, 1 if low == high else n_indexed, similarity
        ),
    )


def _spanning_links(rows: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return verified edges that form a spanning forest of each tile's similarity graph."""

    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        tile, overlap_counter, candidate_pairs = _probe_tile(tile, similarity)
        labels = tile["component"].to_numpy().copy()
        edges = []
        for probe, candidates in candidate_pairs:
            batch_size = 4
            while len(candidates := candidates[labels[candidates] != labels[probe]]):
                for neighbour in overlap_counter.similar(
                    probe, candidates[:batch_size], similarity
                ):
                    if labels[neighbour] != labels[probe]:
                        labels[labels == labels[probe]] = labels[neighbour]
                        edges.append((probe, neighbour))
                candidates = candidates[batch_size:]
                batch_size = 4 * batch_size
        endpoints = tile["node"].to_numpy()[np.array(edges, np.int64).reshape(-1, 2)]
        return pa.table({"node": endpoints[:, 0], "neighbour": endpoints[:, 1]})

    return stored(
        _by_tile(rows, "component").applyInArrow(
            find_spanning_edges, "node long, neighbour long"
        ),
        "spanning-links",
    )


def _label_components(edges: DataFrame) -> DataFrame:
    labels = connected_components(edges.withColumn("graph", F.lit(0)), _MAX_TASK_LINKS)
    return stored(labels.drop("graph"), "components")
