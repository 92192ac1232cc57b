"""Connected components of many independent graphs."""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.tables import materialize


def symmetrize_pairs(pairs: DataFrame, first: str, second: str) -> DataFrame:
    """Emit each row twice: once unchanged and once with ``first`` and ``second`` swapped."""
    forward = F.struct(F.col(first), F.col(second))
    backward = F.struct(F.col(second).alias(first), F.col(first).alias(second))
    other_cols = [name for name in pairs.columns if name not in (first, second)]
    return pairs.select(*other_cols, F.inline(F.array(forward, backward)))


def connected_components(
    links: DataFrame, max_task_links: int = 500_000, seed: int = 0
) -> DataFrame:
    """Label each node in the edge list ``links(graph, node, neighbour)`` with a representative ``component`` node.

    A graph is processed in a single task only once it has at most ``max_task_links`` edges. Until then it is
    contracted by merging each node into the node with the lowest hash in its neighbourhood, which shrinks
    any graph by a constant factor in expectation (Bögeholz, Brand and Todor, 2020).
    """
    if links.groupBy("graph").count().filter(F.col("count") > max_task_links).isEmpty():
        schema = links.select(
            "graph", "node", F.col("node").alias("component")
        ).schema.simpleString()
        return (
            links.select("graph", "node", "neighbour")
            .groupBy("graph")
            .applyInArrow(_flood_fill, schema)
        )

    min_hash_node = F.least(
        *[
            F.struct(
                F.xxhash64(F.lit(seed), endpoint).alias("hash"),
                F.col(endpoint).alias("node"),
            )
            for endpoint in ("node", "neighbour")
        ]
    )
    neighbourhoods = symmetrize_pairs(links, "node", "neighbour").groupBy(
        "graph", "node"
    )
    node_mapping = materialize(
        neighbourhoods.agg(F.min(min_hash_node)["node"].alias("merged")), "merges"
    )

    contracted = links
    for endpoint in ("node", "neighbour"):
        joined = contracted.join(
            node_mapping.withColumnRenamed("node", endpoint), ["graph", endpoint]
        )
        contracted = joined.drop(endpoint).withColumnRenamed("merged", endpoint)
    remaining_edges = contracted.filter(F.col("node") != F.col("neighbour")).select(
        "graph",
        F.least("node", "neighbour").alias("node"),
        F.greatest("node", "neighbour").alias("neighbour"),
    )
    labels = connected_components(
        materialize(remaining_edges.distinct(), "links"), max_task_links, seed + 1
    )
    labelled = node_mapping.join(
        labels.withColumnRenamed("node", "merged"), ["graph", "merged"], "left"
    )
    return labelled.select(
        "graph", "node", F.coalesce("component", "merged").alias("component")
    )


def _flood_fill(links: pa.Table) -> pa.Table:
    adjacency = defaultdict(list)
    for node, neighbour in zip(
        links["node"].to_pylist(), links["neighbour"].to_pylist()
    ):
        adjacency[node].append(neighbour)
        adjacency[neighbour].append(node)
    component_by_node = {}
    for root in adjacency:
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in component_by_node:
                component_by_node[node] = root
                stack.extend(adjacency[node])
    node_type = links["node"].type
    return pa.table(
        {
            "graph": pa.repeat(links["graph"][0], len(component_by_node)),
            "node": pa.array(component_by_node.keys(), node_type),
            "component": pa.array(component_by_node.values(), node_type),
        }
    )
