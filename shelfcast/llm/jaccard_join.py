"""Cluster near-duplicate documents with an exact Jaccard self-join on word shingles.

Identical texts are deduplicated first. ``shingle_blocks`` partitions the rest without losing any similar pair, and
``tile_joins`` finds candidate pairs with an R-tree of count vectors and verifies them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import (
    prefilter_by_keys,
    stored,
    unique_column_name,
    sanitize_text,
    with_lookup,
)
from shelfcast.llm.shingle_blocks import assign_blocks, text_key, filter_candidate_texts
from shelfcast.llm.shingles import SimilarityConfig
from shelfcast.llm.tile_joins import (
    CHUNK_SHINGLES,
    block_members,
    components,
    link_counts,
)


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool = False,
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

    ``count_links`` adds ``n_links``, the number of other rows similar to each row. This verifies every candidate
    pair, which is quadratic in the number of distinct near-duplicates in a group; grouping alone is not.

    Null, empty and wordless texts are never linked. Long texts are not truncated, and the threshold is inclusive.
    Repeated rows are treated like any other duplicates. Rows with a null id are linked as usual, and a group with
    only null ids has a null ``component_id``. Other columns are ignored; empty input gives an empty result.
    """
    fingerprints = _compute_fingerprints(docs, similarity)
    grouped = fingerprints.join(
        _cluster_texts(docs, fingerprints, similarity, count_links, chunk_shingles),
        "digest",
    )
    component_id = F.when(F.col("size") > 0, F.col("head.doc_id")).otherwise(
        F.col("doc_id")
    )
    link_cols = ["n_links"] if count_links else []
    return grouped.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        *link_cols
    )


def drop_near_duplicates(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Keep the row with the smallest id in each of the ``near_duplicate_groups``, preserving the input schema.

    A row with a null id is kept only if all ids in its group are null. Ties between different texts with the same id
    go to the smaller digest. Texts without words belong to no group and are all kept. Rows with identical id and
    text are deduplicated.
    """
    fingerprints = _compute_fingerprints(docs, similarity)
    match_col = unique_column_name(docs, "winner")
    canonical = _cluster_texts(
        docs, fingerprints, similarity, False, CHUNK_SHINGLES
    ).filter("digest = head.digest")
    wordless = fingerprints.filter(F.col("size") == 0).select("doc_id", "digest")
    retained = _join_by_id_and_digest(
        docs,
        stored(
            canonical.select("head.doc_id", "digest").union(wordless).distinct(),
            "winners",
        ),
        match_col,
    )
    has_duplicates = (
        not fingerprints.groupBy("doc_id", "digest")
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    )
    return (retained.dropDuplicates([match_col]) if has_duplicates else retained).drop(
        match_col
    )


def _text_digest() -> Column:
    return F.unhex(F.md5(sanitize_text()))


def _join_by_id_and_digest(
    docs: DataFrame, lookup_df: DataFrame, name: str
) -> DataFrame:
    """Inner join ``lookup_df`` on id and text digest, adding the matching row as the struct ``name``."""
    joined = with_lookup(
        docs, lookup_df, {"doc_id": F.col("doc_id"), "digest": _text_digest()}, name
    )
    return joined.filter(F.col(name).isNotNull())


def _compute_fingerprints(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    size = similarity.set_size(sanitize_text()).alias("size")
    return stored(
        docs.select(
            "doc_id", _text_digest().alias("digest"), text_key().alias("key"), size
        ),
        "fingerprints",
    )


def _cluster_texts(
    docs: DataFrame,
    fingerprints: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
    chunk_shingles: int,
) -> DataFrame:
    """Return the ``digest`` of each distinct text in ``fingerprints``, with its group's canonical row as ``head``."""
    canonical = F.min(
        F.struct(F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "digest")
    ).alias("head")
    distinct_texts = fingerprints.groupBy("key", "digest", "size").agg(
        canonical, F.count("*").alias("copies")
    )

    candidates = filter_candidate_texts(distinct_texts, docs, similarity)
    nodes = stored(
        candidates.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )
    node_lookup = nodes.withColumn("doc_id", F.col("head.doc_id"))
    node_docs = _join_by_id_and_digest(
        prefilter_by_keys(docs.select("doc_id", "text"), node_lookup, "doc_id"),
        node_lookup,
        "of",
    )
    shingles = similarity.shingles(sanitize_text()).alias("shingles")
    deduplicated = node_docs.select(
        "of.node", "of.size", "of.copies", "text"
    ).dropDuplicates(["node"])
    shingle_sets = stored(
        deduplicated.select("node", "size", "copies", shingles), "shingle-sets"
    )
    members = block_members(
        stored(assign_blocks(shingle_sets, similarity), "blocks"), chunk_shingles
    )

    node_components = nodes.join(components(members, shingle_sets, similarity), "node")
    canonical_by_component = stored(
        node_components.groupBy("component").agg(F.min("head").alias("group_head")),
        "group-heads",
    )
    canonical_by_digest = node_components.join(
        canonical_by_component, "component"
    ).select("digest", "group_head")
    groups = distinct_texts.join(canonical_by_digest, "digest", "left")
    output_cols = [F.coalesce("group_head", "head").alias("head")]
    if count_links:
        counts_by_digest = nodes.join(
            link_counts(members, shingle_sets, similarity), "node"
        ).select("digest", "n_links")
        groups = groups.join(counts_by_digest, "digest", "left")
        n_links = F.when(
            F.col("size") > 0, F.zeroifnull("n_links") + F.col("copies") - 1
        ).otherwise(0)
        output_cols.append(n_links.alias("n_links"))
    return stored(groups.select("digest", *output_cols), "text-groups")
