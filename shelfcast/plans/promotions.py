"""Promotion queries: lift, cannibalization and scheduling."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import (
    cannibalization,
    cross_effects,
    promo_planning,
    promotions,
)
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.tables import materialize


def promo_lift(
    spark: SparkSession, data_dir: str, baseline_rows: int = promotions.BASELINE_ROWS
) -> DataFrame:
    """Compute each promoted family's daily sales lift over its trailing baseline (four weeks by default)."""
    return promotions.promo_lift(Inputs(spark, data_dir).series, baseline_rows)


def lift_by_promo_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each family's lift by the number of items on promotion."""
    return promotions.compute_lift_by_depth(promo_lift(spark, data_dir))


def promo_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of each promotion episode and the sales dip in the following week."""
    return promotions.find_promo_episodes(Inputs(spark, data_dir).series)


def promo_residual_matrix(
    spark: SparkSession,
    data_dir: str,
    wide: bool = False,
    families: list[str] | None = None,
) -> DataFrame:
    """Return detrended promoted sales with one row per store and date, as arrays or pivoted by family if ``wide``.

    Passing ``families`` implies the wide format and limits it to those families.
    """
    residuals = cannibalization.promoted_residuals(_load_baselines(spark, data_dir))
    if wide or families:
        return cannibalization.residual_columns(residuals, families)
    return cannibalization.residual_lists(residuals)


def cannibal_pairs(
    spark: SparkSession,
    data_dir: str,
    promo_threshold: int = 0,
    correlation_threshold: float = cannibalization.CORRELATION_THRESHOLD,
) -> DataFrame:
    """Find each store's family pairs whose detrended sales are negatively correlated while both are promoted."""
    return cannibalization.cannibal_pairs(
        _load_baselines(spark, data_dir), promo_threshold, correlation_threshold
    )


def cannibal_pair_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cannibalizing pair's t-statistic and p-value to separate real effects from small-sample noise."""
    return cannibalization.with_significance(cannibal_pairs(spark, data_dir))


def cannibal_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each store's families into connected components of the cannibalization graph."""
    return cannibalization.cluster_rival_families(cannibal_pairs(spark, data_dir))


def promo_conflict_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chain-wide list of families that shouldn't be promoted together."""
    return cannibalization.conflict_matrix(cannibal_pairs(spark, data_dir))


def promo_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select each store's weekly promotions in descending volume order, skipping conflicts."""
    candidates = Inputs(spark, data_dir).promo_candidates
    return promo_planning.schedule_promotions(
        candidates, promo_conflict_matrix(spark, data_dir)
    )


def net_promo_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each promoted day's profit net of baseline margin and margin cannibalized from rival families."""
    baselines = materialize(_load_baselines(spark, data_dir), "baselines")
    pairs = cannibalization.cannibal_pairs(baselines)
    return promo_planning.compute_net_promo_profit(
        promotions.lift_events(baselines),
        baselines,
        pairs,
        Inputs(spark, data_dir).margins,
    )


def cross_promo_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the units each unpromoted family loses or gains while another is promoted in the same store."""
    return cross_effects.compute_cross_promo_effects(_load_baselines(spark, data_dir))


def _load_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotions.with_baseline(Inputs(spark, data_dir).series.drop("id"))
