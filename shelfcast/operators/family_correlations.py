"""Pairwise family correlations within each store. Pairs are filtered per tile before they are emitted as rows."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arithmetic import EPSILON
from shelfcast.operators.store_tiles import (
    FAMILIES_PER_BLOCK,
    to_matrices,
    replicate_to_tiles,
    pack_series,
    apply_per_tile,
)

_PAIR_SCHEMA = "store_nbr long, family string, partner string, n long, r double"


def compute_residual_correlations(
    residuals: DataFrame,
    below: float = math.inf,
    lowest: int | None = None,
    families_per_block: int = FAMILIES_PER_BLOCK,
) -> DataFrame:
    """Compute Pearson's ``r`` per store and family pair over their ``n`` overlapping dates, keeping ``r < below``.

    If ``lowest`` is set to k, each tile prunes the pairs that cannot be in the bottom k of either family.
    """
    tiles = replicate_to_tiles(
        pack_series(residuals, "residual").filter(F.size("cells") >= 2),
        families_per_block,
    )

    def correlate_and_filter(tile: pa.Table) -> pa.Table:
        family_idx, partner_idx, n, r = _correlate_tile(tile)
        mask = r < below
        if lowest is not None:
            mask &= _bottom_k_candidate_mask(family_idx, partner_idx, r, lowest)
        family_columns = {
            "family": tile["family"].take(family_idx[mask]),
            "partner": tile["family"].take(partner_idx[mask]),
        }
        return pa.table(
            {
                "store_nbr": tile["store_nbr"].take(family_idx[mask]),
                **family_columns,
                "n": n[mask],
                "r": r[mask],
            }
        )

    pairs = apply_per_tile(tiles, correlate_and_filter, _PAIR_SCHEMA)
    canonical_pair = [
        F.least("family", "partner").alias("family_i"),
        F.greatest("family", "partner").alias("family_j"),
    ]
    return pairs.select("store_nbr", *canonical_pair, "n", "r")


def _correlate_tile(tile: pa.Table) -> tuple[np.ndarray, ...]:
    """Correlate a tile's left and right blocks. Return both row indices, n and r for the pairs where r is defined."""
    _, matrix = to_matrices(tile)
    left_idx, right_idx = (
        np.flatnonzero(pc.equal(tile["block"], tile[side]))
        for side in ("left", "right")
    )
    is_same_block = tile["left"][0] == tile["right"][0]
    results = [(np.empty(0, int), np.empty(0, int), np.empty(0, int), np.empty(0))]
    for family_idx in left_idx:
        partner_idx = right_idx[right_idx > family_idx] if is_same_block else right_idx
        day_idx = np.flatnonzero(~np.isnan(matrix[family_idx]))
        is_defined, n, r = _correlate_one_to_many(
            matrix[family_idx, day_idx], matrix[np.ix_(partner_idx, day_idx)]
        )
        results.append((np.full(len(n), family_idx), partner_idx[is_defined], n, r))
    return tuple(map(np.concatenate, zip(*results)))


def _correlate_one_to_many(
    target: np.ndarray, others: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of the rows of ``others`` (NaN if missing) with a defined r against ``target``, and their n and r."""
    stacked = np.stack([np.where(np.isnan(others), np.nan, target), others])
    value_ranges = np.fmax.reduce(stacked, axis=2) - np.fmin.reduce(stacked, axis=2)
    is_defined = (value_ranges >= EPSILON).all(axis=0)
    overlap_mask = ~np.isnan(others[is_defined])
    n = overlap_mask.sum(axis=1)
    stacked = np.where(overlap_mask, stacked[:, is_defined], 0.0)
    x, y = np.where(
        overlap_mask, stacked - stacked.sum(axis=2, keepdims=True) / n[:, None], 0.0
    )
    r = (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    return is_defined, n, r.clip(-1, 1)


def _bottom_k_candidate_mask(
    family_idx: np.ndarray, partner_idx: np.ndarray, r: np.ndarray, k: int
) -> np.ndarray:
    """Return a mask of the pairs among the ``k`` lowest correlations of either family, including near ties."""
    size = max(family_idx.max(initial=0), partner_idx.max(initial=0), k) + 1
    matrix = np.full((size, size), np.inf)
    matrix[family_idx, partner_idx] = matrix[partner_idx, family_idx] = r
    cutoffs = np.partition(matrix, k - 1, axis=1)[:, k - 1] + 2 * EPSILON
    return r <= np.maximum(cutoffs[family_idx], cutoffs[partner_idx])
