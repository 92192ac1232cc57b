"""Mix sources to target weights by allocating a token budget over a hierarchy such as domain, language, source.

Each node splits its budget among its children by weight. A child's unused budget is redistributed to its siblings,
and returns to the ancestors only when all siblings are at capacity. Each leaf then samples its documents epoch by
epoch, in a different seeded order each time, until its budget is reached.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.frames import (
    get_shuffle_partitions,
    stored,
    unique_column_name,
    with_lookup,
)


@dataclass(frozen=True)
class MixtureConfig:
    """Hierarchy, weights and token budget of a data mixture.

    ``levels`` names the columns that form the tree, from the root down. ``weights[level]`` sets each node's weight
    relative to its siblings, keyed by value or by full path such as ``("books", "de")``; paths take precedence.
    Unlisted and null values have weight 1, and a weight of 0 excludes a subtree. The budget is ``total_tokens`` if
    set, otherwise ``corpus_share`` times the corpus token count. No document is used more than ``max_epochs`` times.
    """

    levels: Mapping[str, Column]
    weights: Mapping[str, Mapping[str | tuple[str, ...], float]] = field(
        default_factory=dict
    )
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.levels or set(self.weights) - set(self.levels):
            raise ValueError("A mixture needs levels, and weights only for those")
        weights = [
            weight for level in self.weights.values() for weight in level.values()
        ]
        if (
            min(
                self.total_tokens or 0, self.corpus_share, self.max_epochs - 1, *weights
            )
            < 0
        ):
            raise ValueError(
                "Weights and the budget must not be negative, and max_epochs must be at least 1"
            )

    def leaf(self) -> Column:
        """Return a document's root-to-leaf path."""
        return F.array(*[level.cast("string") for level in self.levels.values()])

    def weight(self, path: Column, depth: int) -> Column:
        """Return the weight of the node identified by the first ``depth`` elements of ``path``."""
        level_weights = self.weights.get(list(self.levels)[depth - 1], {})
        weight = F.lit(1.0)
        for key in sorted(level_weights, key=lambda key: isinstance(key, tuple)):
            matches = (
                F.slice(path, 1, depth) == F.lit(list(key))
                if isinstance(key, tuple)
                else path[depth - 1] == key
            )
            weight = F.when(matches, float(level_weights[key])).otherwise(weight)
        return weight

    def rank(self, epoch: Column) -> Column:
        """Return a document's seeded pseudorandom sort key for an epoch."""
        return F.xxhash64(F.lit(self.seed), epoch, F.col("doc_id").cast("long"))


def mix_corpus(
    docs: DataFrame,
    config: MixtureConfig,
    tokens: Column,
    epoch_column: str | None = "epoch",
) -> DataFrame:
    """Return the mixed corpus, with one copy of each selected row per zero-based epoch in which it is sampled.

    ``tokens`` is a document's size. A leaf includes the document that reaches its budget, so it overshoots by less
    than that document's size; texts are never truncated. Null or negative sizes count as 0, and such rows are
    included at no cost if they rank within their leaf's cutoff. A null level value forms its own node.
    Rows of a leaf with the same or a null ``doc_id`` tie: all are counted, and are selected or dropped together.
    The epoch is added or replaced as ``epoch_column``, unless that is ``None``. Empty input returns an empty result.

    Only ids and sizes are shuffled to find each leaf's cutoff.
    """
    size = F.greatest(tokens.cast("long"), F.lit(0))
    sizes = stored(
        docs.select("doc_id", config.leaf().alias("path"), size.alias("tokens")),
        "sizes",
    )
    budgets = allocate_leaf_budgets(
        stored(sizes.groupBy("path").agg(F.sum("tokens").alias("tokens")), "leaves"),
        config,
    )
    epoch_exprs = {
        "full_epochs": F.expr("budget div tokens").cast("int"),
        "rest": F.col("budget") % F.col("tokens"),
    }
    leaves = stored(
        budgets.filter(F.col("budget") > 0)
        .withColumns(epoch_exprs)
        .select("path", *epoch_exprs),
        "budgets",
    )
    plans = stored(
        leaves.join(_find_cutoff_ranks(sizes, leaves, config), "path", "left"),
        "reading-plans",
    )

    plan_col = unique_column_name(docs, "plan")
    temp_col = unique_column_name(docs, "read_in")
    full_epochs = F.col(plan_col)["full_epochs"]
    cutoff_rank = F.col(plan_col)["last_rank"]
    n_epochs = full_epochs + F.when(
        config.rank(full_epochs) <= cutoff_rank, 1
    ).otherwise(0)
    docs_with_plan = with_lookup(docs, plans, {"path": config.leaf()}, plan_col)
    sampled = docs_with_plan.withColumn(
        temp_col, F.explode(F.when(n_epochs > 0, F.sequence(F.lit(0), n_epochs - 1)))
    )
    return (
        sampled.withColumn(epoch_column, F.col(temp_col)) if epoch_column else sampled
    ).drop(plan_col, temp_col)


def allocate_leaf_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add each leaf's allocated token ``budget`` to ``leaves(path, tokens)``."""
    path = F.col("path")
    depths = range(1, len(config.levels) + 1)
    is_included = (
        F.array_min(F.array(*[config.weight(path, depth) for depth in depths])) > 0
    )
    capacity = F.sum(F.when(is_included, F.col("tokens") * config.max_epochs)).alias(
        "capacity"
    )
    total_budget = (
        F.sum("tokens") * config.corpus_share
        if config.total_tokens is None
        else F.lit(config.total_tokens)
    )

    budgets = leaves.groupBy(F.slice(path, 1, 0).alias("path")).agg(
        total_budget.cast("double").alias("budget")
    )
    for depth in depths:
        nodes = (
            leaves.groupBy(F.slice(path, 1, depth).alias("path"))
            .agg(capacity)
            .filter(F.col("capacity") > 0)
        )
        children = nodes.withColumns(
            {
                "parent": F.slice(path, 1, depth - 1),
                "weight": config.weight(path, depth),
            }
        )
        budgets = _allocate_sibling_budgets(
            children.join(budgets.withColumnRenamed("path", "parent"), "parent")
        )
    return leaves.join(budgets, "path", "left").withColumn(
        "budget", F.round(F.zeroifnull("budget")).cast("long")
    )


def _allocate_sibling_budgets(children: DataFrame) -> DataFrame:
    """Allocate by water-filling: siblings get equal tokens per unit of weight, each capped at its capacity."""
    siblings = Window.partitionBy("parent")
    asc_window = siblings.orderBy(F.col("capacity") / F.col("weight"), "path")
    preceding_capacity = F.zeroifnull(
        F.sum("capacity").over(asc_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    desc_window = siblings.orderBy(
        (F.col("capacity") / F.col("weight")).desc(), F.desc("path")
    )
    remaining_weight = F.sum("weight").over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    rates = children.withColumn(
        "rate", (F.col("budget") - preceding_capacity) / remaining_weight
    )
    return rates.select(
        "path",
        F.least("capacity", F.col("weight") * F.max("rate").over(siblings)).alias(
            "budget"
        ),
    )


def _find_cutoff_ranks(
    sizes: DataFrame, leaves: DataFrame, config: MixtureConfig
) -> DataFrame:
    """For each leaf with a partial epoch, return the rank at which that epoch's cumulative tokens reach ``rest``.

    Tokens are first aggregated by rank range, so only documents in the range containing the cutoff are sorted.
    """
    range_bits = max(8, (4 * get_shuffle_partitions(sizes)).bit_length())
    partial_epoch_docs = sizes.join(leaves.filter(F.col("rest") > 0), "path")
    ranked = partial_epoch_docs.withColumn("rank", config.rank(F.col("full_epochs")))
    ranked = ranked.withColumn("range", F.shiftright("rank", 64 - range_bits))
    cutoff_ranges = stored(_find_budget_cutoff(ranked, "range"), "last-ranges")
    cutoff_ranks = _find_budget_cutoff(
        ranked.drop("rest").join(cutoff_ranges, ["path", "range"]), "rank"
    )
    return cutoff_ranks.select("path", F.col("rank").alias("last_rank"))


def _find_budget_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Per path, return the ``order_col`` value where cumulative tokens reach ``rest``, and the budget left for it."""
    totals = df.groupBy("path", "rest", order_col).agg(F.sum("tokens").alias("tokens"))
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(order_col)
    ) - F.col("tokens")
    remaining = totals.withColumn("rest", F.col("rest") - preceding_tokens)
    return remaining.filter(F.col("rest").between(1, F.col("tokens"))).select(
        "path", order_col, "rest"
    )
