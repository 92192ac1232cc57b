"""Tests for lift, cannibalization and promotion planning against brute-force references."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators.cannibalization import (
    cannibal_pairs,
    promoted_residuals,
    to_rival_pairs,
    with_significance,
)
from shelfcast.operators.cross_effects import (
    compute_cross_promo_effects,
    compute_rival_sums,
)
from shelfcast.operators.family_correlations import compute_residual_correlations
from shelfcast.operators.promo_planning import schedule_promotions
from shelfcast.operators.promotions import is_promoted, promo_lift, with_baseline
from shelfcast.plans import promotions
from shelfcast.plans.promotions_sql import PROMO_CONFLICT_MATRIX
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import get_table_ddl
from shelfcast.sources.tables import create_local_dataframe
from tests.builders import day, read_input, make_sales_df, make_series_rows
from tests.comparison import assert_same_rows, run_sql


def reference_schedule(candidates: list, conflicts: set) -> list[tuple]:
    """Return each candidate with its greedy scheduling decision, checked against all previously accepted ones."""
    accepted, decisions = [], []
    for candidate in sorted(
        candidates, key=lambda c: (c.volume is None, -(c.volume or 0), c.candidate_id)
    ):
        same_week = [
            c
            for c in accepted
            if (c.store_nbr, c.week_start)
            == (candidate.store_nbr, candidate.week_start)
        ]
        blocker_id = next(
            (
                c.candidate_id
                for c in same_week
                if (c.family, candidate.family) in conflicts
            ),
            None,
        )
        decisions.append((*candidate, blocker_id is None, blocker_id))
        if blocker_id is None:
            accepted.append(candidate)
    return sorted(decisions)


def test_lift_requires_nonzero_baseline(spark):
    sales = make_sales_df(
        spark, make_series_rows([0, 0, 6, None, 9, 18], [1, 0, 1, 1, 2, 1])
    )
    events = promo_lift(sales, baseline_rows=2).select("date", "baseline", "lift")
    assert sorted(events.collect()) == [(day(4), 6, 0.5), (day(5), 9, 1)]


def test_pair_thresholds_are_configurable(spark, odd_dir):
    sales = read_input(odd_dir).sort_values("date")
    baseline = sales.groupby(["store_nbr", "family"]).sales.transform(
        lambda x: x.rolling(28, 1, closed="left").mean()
    )
    promoted = sales.assign(residual=sales.sales - baseline).query("onpromotion > 1")
    expected = {}
    for store, store_sales in promoted.groupby("store_nbr"):
        correlations = (
            store_sales.pivot(index="date", columns="family", values="residual")
            .corr()
            .stack()
        )
        expected |= {
            (store, a, b): value
            for (a, b), value in correlations.items()
            if a < b and value < 0.2
        }

    pairs = promotions.cannibal_pairs(
        spark, odd_dir, promo_threshold=1, correlation_threshold=0.2
    )
    assert {pair[:3]: pair.r for pair in pairs.collect()} == pytest.approx(expected)


def test_correlations_are_independent_of_block_size(odd):
    residuals = promoted_residuals(with_baseline(odd.series))
    assert_same_rows(
        compute_residual_correlations(residuals, families_per_block=2),
        compute_residual_correlations(residuals),
    )


def test_cross_family_sums_are_independent_of_block_size(odd):
    baseline_df = with_baseline(odd.series)
    assert_same_rows(
        compute_cross_promo_effects(baseline_df, families_per_block=2),
        compute_cross_promo_effects(baseline_df),
    )
    args = (
        baseline_df,
        cannibal_pairs(baseline_df, correlation_threshold=0.5),
        F.abs("sales"),
        is_promoted(),
    )
    assert_same_rows(
        compute_rival_sums(*args, families_per_block=2), compute_rival_sums(*args)
    )


def test_tile_pruning_preserves_lowest_correlation_per_family(odd):
    residuals = promoted_residuals(with_baseline(odd.series))
    unpruned, pruned = (
        compute_residual_correlations(residuals, lowest=k, families_per_block=4)
        for k in (None, 1)
    )
    assert pruned.count() < unpruned.count()
    assert_same_rows(
        *[
            to_rival_pairs(pairs).groupBy("store_nbr", "family").min("r")
            for pairs in (pruned, unpruned)
        ]
    )


def test_p_values_match_numerical_integration_of_t_density(spark, data_dir):
    pairs = promotions.cannibal_pair_significance(spark, data_dir).dropna().collect()
    assert pairs
    for pair in pairs:
        dof = pair.n - 2
        t = np.linspace(0, abs(pair.t_stat), 200_001)
        norm_constant = math.exp(
            math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
        ) / math.sqrt(dof * math.pi)
        central_probability = 2 * np.trapezoid(
            norm_constant * (1 + t * t / dof) ** (-(dof + 1) / 2), t
        )
        assert pair.t_stat == pytest.approx(pair.r * math.sqrt(dof / (1 - pair.r**2)))
        assert pair.p_value == pytest.approx(1 - central_probability, abs=1e-9)


def test_p_value_is_null_for_two_samples_and_zero_for_perfect_correlation(spark):
    pairs = create_local_dataframe(spark, [(2, -1.0), (3, -1.0)], "n bigint, r double")
    assert sorted(with_significance(pairs).collect()) == [
        (2, -1, None, None),
        (3, -1, None, 0),
    ]


def test_wide_residual_matrix_matches_array_format(spark, odd_dir):
    array_rows = {
        row[:2]: row
        for row in promotions.promo_residual_matrix(spark, odd_dir).collect()
    }
    wide_rows = promotions.promo_residual_matrix(spark, odd_dir, wide=True).collect()
    assert len(wide_rows) == len(array_rows)
    for row in wide_rows:
        residuals = {
            name.removesuffix(" (2)"): row[name]
            for name in row.__fields__[2:]
            if row[name] is not None
        }
        assert residuals == dict(
            zip(array_rows[row[:2]].families, array_rows[row[:2]].residuals)
        )


def test_explicit_families_bypass_pivot_max_values(spark, odd_dir, configure):
    configure({"spark.sql.pivotMaxValues": "1"})
    array_rows = promotions.promo_residual_matrix(spark, odd_dir).collect()
    residuals = {row[:2]: dict(zip(row.families, row.residuals)) for row in array_rows}
    families = sorted({family for row in array_rows for family in row.families})[:2]
    expected = {
        key: tuple(map(by_family.get, families))
        for key, by_family in residuals.items()
        if by_family.keys() & families
    }
    wide_df = promotions.promo_residual_matrix(spark, odd_dir, families=families)
    assert len(families) == 2
    assert {row[:2]: row[2:] for row in wide_df.collect()} == expected


def test_schedule_matches_greedy_reference(spark, data_dir):
    matrix = run_sql(PROMO_CONFLICT_MATRIX, data_dir).to_pylist()
    conflicts = {
        (row["family"], row["other_family"]) for row in matrix if row["is_conflict"]
    }
    expected = reference_schedule(
        Inputs(spark, data_dir).promo_candidates.collect(), conflicts
    )
    assert sorted(promotions.promo_schedule(spark, data_dir).collect()) == expected


def test_schedule_handles_week_spanning_multiple_arrow_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(5)
    families = [f"F{n}" for n in range(40)]
    conflicts = {
        pair[::step]
        for pair in rng.sample(list(combinations(families, 2)), 70)
        for step in (1, -1)
    }
    candidate_rows = [
        (
            n,
            rng.choice([1, 1, 1, 2]),
            day(1),
            rng.choice(families),
            rng.choice([None, 1.0, 2.0, 3.0]),
        )
        for n in range(300)
    ]
    candidates = create_local_dataframe(
        spark, candidate_rows, get_table_ddl("promo_candidates")
    )
    conflict_rows = [(*pair, True) for pair in conflicts]
    matrix = create_local_dataframe(
        spark, conflict_rows, "family string, other_family string, is_conflict boolean"
    )
    expected = reference_schedule(candidates.collect(), conflicts)
    assert sorted(schedule_promotions(candidates, matrix).collect()) == expected
