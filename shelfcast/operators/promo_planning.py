"""Promotion planning: conflict-free scheduling and profitability."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.arithmetic import EPSILON, clip_negative, null_to_zero
from shelfcast.keys import ROW_KEY
from shelfcast.operators.cross_effects import compute_rival_sums
from shelfcast.operators.promotions import is_promoted
from shelfcast.sources.tables import materialize

STORE_WEEK = ["store_nbr", "week_start"]


def schedule_promotions(candidates: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Greedily accept each store-week's candidates by descending volume, unless they conflict with an accepted one.

    ``conflicts`` is a ``conflict_matrix``. Adds ``accepted``, and ``blocked_by`` for rejected candidates.

    All of a family's candidates in a store-week get the same decision as its top-priority candidate, and only that
    one can block others. The sequential step therefore streams at most one row per family and store-week, listing
    the proposed families it conflicts with, regardless of the number of candidates.
    """
    priority = F.struct(
        F.isnull("volume").alias("unsized"),
        (-F.col("volume")).alias("falling"),
        "candidate_id",
    )
    top_candidates = candidates.groupBy(*STORE_WEEK, "family").agg(
        F.min(priority).alias("priority")
    )
    conflict_lists = (
        conflicts.filter("is_conflict")
        .groupBy("family")
        .agg(F.collect_list("other_family").alias("enemies"))
    )
    rejections = (
        top_candidates.withColumn(
            "proposed", F.collect_list("family").over(Window.partitionBy(*STORE_WEEK))
        )
        .join(materialize(conflict_lists, "enemies"), "family")
        .select(
            *STORE_WEEK,
            "family",
            "priority",
            F.array_intersect("enemies", "proposed").alias("enemies"),
        )
        .repartition(*STORE_WEEK)
        .sortWithinPartitions(*STORE_WEEK, "priority")
        .select(*STORE_WEEK, "family", "enemies", "priority.candidate_id")
        .mapInArrow(
            _find_rejected_candidates,
            "store_nbr bigint, week_start date, blocked_by bigint, family string",
        )
    )
    decisions = candidates.join(rejections, [*STORE_WEEK, "family"], "left")
    return decisions.select(
        *candidates.columns, F.isnull("blocked_by").alias("accepted"), "blocked_by"
    )


def _find_rejected_candidates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the families that conflict with an accepted one. Input must be sorted by store-week and priority."""
    current_store_week, blocked = None, set()
    for batch in batches:
        blocker_indices, rejected_families = [], []
        for i, (*store_week, family, conflicts) in enumerate(
            zip(*(col.to_pylist() for col in batch.columns[:4]))
        ):
            if store_week != current_store_week:
                current_store_week, blocked = store_week, set()
            if family not in blocked:
                newly_blocked = set(conflicts) - blocked
                blocked |= newly_blocked
                blocker_indices += [i] * len(newly_blocked)
                rejected_families += newly_blocked
        blockers = batch.select([*STORE_WEEK, "candidate_id"]).take(
            pa.array(blocker_indices, pa.int64())
        )
        rejections = blockers.append_column(
            "family", pa.array(rejected_families, batch["family"].type)
        )
        yield rejections.rename_columns({"candidate_id": "blocked_by"})


def compute_net_promo_profit(
    events: DataFrame, baselines: DataFrame, pairs: DataFrame, margins: DataFrame
) -> DataFrame:
    """Compute each event's margin, net of the baseline margin and the margin cannibalized from competing families.

    ``baselines`` has every series' ``sales`` and ``baseline``, and ``events`` is a subset of its promoted rows.
    ``veto`` flags unprofitable events.
    """
    unit_margins = margins.select(
        "family",
        (F.col("unit_price") - F.col("unit_cost")).alias("unit_margin"),
        (F.col("promo_price") - F.col("unit_cost")).alias("promo_unit_margin"),
    )
    lost_margin = clip_negative(F.col("baseline") - F.col("sales")) * F.col(
        "unit_margin"
    )
    cannibalized = compute_rival_sums(
        baselines.join(unit_margins, "family", "left"),
        pairs,
        lost_margin,
        is_promoted(),
    )
    event_margins = (
        events.join(cannibalized, ROW_KEY, "left")
        .join(unit_margins, "family", "left")
        .select(
            *ROW_KEY,
            (F.col("promo_unit_margin") * F.col("sales")).alias("promo_margin"),
            (F.col("unit_margin") * F.col("baseline")).alias("baseline_margin"),
            null_to_zero("rival_sum").alias("cannibalized_margin"),
        )
    )
    net_profit = (
        F.col("promo_margin") - F.col("baseline_margin") - F.col("cannibalized_margin")
    )
    return event_margins.withColumns(
        {"net_profit": net_profit, "veto": net_profit <= EPSILON}
    )
