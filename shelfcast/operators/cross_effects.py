"""Cross-family aggregations per store and date, computed as matrix products using ``store_tiles``."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arithmetic import flag, null_to_zero, ratio
from shelfcast.keys import ROW_KEY, SERIES_KEY
from shelfcast.operators.cannibalization import to_rival_pairs
from shelfcast.operators.promotions import is_promoted
from shelfcast.operators.store_tiles import (
    FAMILIES_PER_BLOCK,
    to_matrices,
    family_block_id,
    replicate_to_tiles,
    pack_series,
    apply_per_tile,
)


def compute_rival_sums(
    rows: DataFrame,
    pairs: DataFrame,
    value: Column,
    output_filter: Column,
    families_per_block: int = FAMILIES_PER_BLOCK,
) -> DataFrame:
    """Compute ``rival_sum``, the same-day sum of ``value`` over rivals in ``pairs``, for rows matching ``output_filter``.

    Null values count as 0, and rows whose sum is 0 may be omitted.
    """

    def compute_tile_sums(tile: pa.Table) -> pa.Table:
        calendar, values, output_flags = to_matrices(tile)
        sums = _sum_over_rivals(tile, values)
        series_idx, day_idx = np.nonzero((output_flags == 1) & (sums != 0))
        keys = (
            tile.select(SERIES_KEY)
            .take(series_idx)
            .append_column("date", pa.array(calendar[day_idx], pa.date32()))
        )
        return keys.append_column("rival_sum", pa.array(sums[series_idx, day_idx]))

    cells = rows.select(
        *ROW_KEY,
        null_to_zero(value).alias("value"),
        flag(output_filter).alias("wanted")
    )
    vectors = pack_series(cells.filter("value != 0 OR wanted = 1"), "value", "wanted")
    tiles = _build_rival_tiles(vectors, pairs, families_per_block)
    partial_sums = apply_per_tile(
        tiles,
        compute_tile_sums,
        "store_nbr long, family string, date date, rival_sum double",
    )
    return partial_sums.groupBy(*ROW_KEY).agg(F.sum("rival_sum").alias("rival_sum"))


def with_rival_sums(
    rows: DataFrame,
    pairs: DataFrame,
    value: Column,
    families_per_block: int = FAMILIES_PER_BLOCK,
) -> DataFrame:
    """Add ``rival_sum``, as defined in ``compute_rival_sums``, to every row.

    Only nonzero values are shuffled to the tiles. Each series' sums are returned as a dense vector indexed by day.
    """

    def compute_tile_sums(tile: pa.Table) -> pa.Table:
        calendar, values = to_matrices(tile)
        day_ranges = zip(tile["first_day"].to_pylist(), tile["last_day"].to_pylist())
        vectors = []
        for (first_day, last_day), sums in zip(
            day_ranges, _sum_over_rivals(tile, values)
        ):
            in_range = (calendar >= first_day) & (calendar <= last_day)
            vectors.append(
                np.bincount(
                    calendar[in_range] - first_day,
                    sums[in_range],
                    last_day - first_day + 1,
                ).astype(float)
            )
        return tile.select([*SERIES_KEY, "first_day"]).append_column(
            "sums", pa.array(vectors)
        )

    day = F.unix_date("date")
    day_ranges = (
        rows.groupBy(*SERIES_KEY)
        .agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"))
        .dropna()
    )
    sparse_vectors = pack_series(
        rows.select(*ROW_KEY, value.alias("value")).dropna().filter("value != 0"),
        "value",
    )
    tiles = _build_rival_tiles(
        day_ranges.join(sparse_vectors, SERIES_KEY, "left"), pairs, families_per_block
    )
    partial_sums = apply_per_tile(
        tiles,
        compute_tile_sums,
        "store_nbr long, family string, first_day int, sums array<double>",
    )
    vector_sum_sql = "reduce(slice(parts, 2, size(parts)), parts[0], (so_far, part) -> zip_with(so_far, part, (a, b) -> a + b))"
    collected_sums = partial_sums.groupBy(*SERIES_KEY).agg(
        F.min("first_day").alias("first_day"), F.collect_list("sums").alias("parts")
    )
    joined = rows.join(
        collected_sums.select(
            *SERIES_KEY, "first_day", F.expr(vector_sum_sql).alias("sums")
        ).hint("merge"),
        SERIES_KEY,
        "left",
    )
    return joined.select(
        *rows.columns,
        null_to_zero(F.get("sums", day - F.col("first_day"))).alias("rival_sum")
    )


def _build_rival_tiles(
    vectors: DataFrame, pairs: DataFrame, families_per_block: int
) -> DataFrame:
    rival_lists = (
        to_rival_pairs(pairs)
        .groupBy(*SERIES_KEY)
        .agg(F.collect_list("rival").alias("rivals"))
    )
    other_block_rivals = F.filter(
        "rivals", lambda rival: family_block_id(rival) == F.col("other")
    )
    return replicate_to_tiles(
        vectors.join(rival_lists, SERIES_KEY), families_per_block
    ).withColumn("rivals", other_block_rivals)


def _sum_over_rivals(tile: pa.Table, values: np.ndarray) -> np.ndarray:
    rivals = tile["rivals"].combine_chunks()
    # Map rivals missing from the tile to a sentinel column, which is excluded from the product.
    rival_idx = pc.index_in(
        rivals.flatten(), tile["family"].combine_chunks()
    ).fill_null(len(tile))
    adjacency = np.zeros((len(tile), len(tile) + 1))
    adjacency[pc.list_parent_indices(rivals).to_numpy(), rival_idx.to_numpy()] = 1
    return adjacency[:, :-1] @ np.nan_to_num(values)


def compute_cross_promo_effects(
    baseline_rows: DataFrame, families_per_block: int = FAMILIES_PER_BLOCK
) -> DataFrame:
    """Sum each family pair's ``with_baseline`` residuals over the days on which only the first was promoted.

    An observation is a store and date where the first is promoted, the second is known not to be, and both have a
    residual. Observations are aggregated across all stores for each ordered pair.
    """

    def compute_tile_effects(tile: pa.Table) -> pa.Table:
        _, promo_flags, residual, baseline = to_matrices(tile)
        promoted = (promo_flags == 1).astype(float)
        unpromoted = (promo_flags == 0).astype(float)
        residual = np.nan_to_num(residual)
        baseline = np.nan_to_num(baseline)
        sums = {
            "n": promoted @ unpromoted.T,
            "lift_units": promoted * residual @ unpromoted.T,
            "affected_units": promoted @ (unpromoted * residual).T,
            "affected_baseline": promoted @ (unpromoted * baseline).T,
        }
        block_pair_mask = tile["other"].to_numpy()[:, None] == tile["block"].to_numpy()
        promoted_idx, affected_idx = np.nonzero(block_pair_mask & (sums["n"] > 0))
        family_columns = {
            "promoted_family": tile["family"].take(promoted_idx),
            "affected_family": tile["family"].take(affected_idx),
        }
        return pa.table(
            family_columns
            | {
                name: values[promoted_idx, affected_idx]
                for name, values in sums.items()
            }
        )

    valid_rows = (
        baseline_rows.filter(F.col("onpromotion") >= 0)
        .dropna(subset="residual")
        .withColumn("state", flag(is_promoted()))
    )
    store_effects = apply_per_tile(
        replicate_to_tiles(
            pack_series(valid_rows, "state", "residual", "baseline"), families_per_block
        ),
        compute_tile_effects,
        "promoted_family string, affected_family string, n double, lift_units double, affected_units double, "
        "affected_baseline double",
    )
    lift_units = F.sum("lift_units")
    affected_units = F.sum("affected_units")
    return store_effects.groupBy("promoted_family", "affected_family").agg(
        F.sum("n").cast("long").alias("n"),
        F.count("*").alias("n_stores"),
        lift_units.alias("lift_units"),
        affected_units.alias("affected_units"),
        (lift_units + affected_units).alias("net_units"),
        ratio(affected_units, F.sum("affected_baseline")).alias("affected_change"),
    )
