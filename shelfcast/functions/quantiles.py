"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module first builds a
coarse histogram to find the bucket, or *band*, containing each target rank. Only those bands are refined:
they are subdivided while too large, then counted by distinct value. Every pass aggregates before the
shuffle, and no task sorts more than one band.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.joins import join_null_safe, split_by_keys
from shelfcast.functions.windows import so_far
from shelfcast.sources.tables import materialize

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}

_CELLS_PER_E_FOLD = 16
_CELLS_PER_BAND = 4096

# Above this count the bands may be too large to broadcast, so values are pre-filtered to reduce the join's shuffle.
_FEW_BANDS = 2000


def describe_groups(
    rows: DataFrame,
    value: str,
    by: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
    max_band_rows: int = 1_000_000,
    frequency: str | None = None,
) -> DataFrame:
    """Compute ``n``, ``mean``, ``min``, quantiles and ``max`` for each group with non-null values.

    Quantile p interpolates linearly between the sorted values around position ``(n - 1) * p``.
    ``max_band_rows`` limits the number of rows sorted by one task; it never affects the result.
    ``frequency`` optionally names a column of frequency weights, each of which must be at least 1.
    """
    levels = list(quantiles.values())
    x = F.col("_value")
    weight = F.col(frequency) if frequency else F.lit(1)
    values = (
        rows.select(
            *by, F.col(value).cast("double").alias("_value"), weight.alias("_times")
        )
        .filter(x.isNotNull())
        .withColumn(
            "_coarse", F.floor(F.signum(x) * F.log(1 + F.abs(x)) * _CELLS_PER_E_FOLD)
        )
    )
    coarse_bands = materialize(
        _filter_quantile_cells(_coarse_cells(values, by), by, levels), "bands"
    )

    bands = coarse_bands
    needs_split = (F.col("_size") > max_band_rows) & (F.col("_low") < F.col("_high"))
    finer_cell = F.floor(
        F.try_divide(x - F.col("_low"), F.col("_high") - F.col("_low"))
        * _CELLS_PER_BAND
    )
    while not bands.filter(needs_split).isEmpty():
        bands = materialize(
            _filter_quantile_cells(
                _split_bands(bands, values, by, finer_cell), by, levels
            ),
            "bands",
        )
    ranked_values = _filter_quantile_cells(
        _split_bands(bands, values, by, x), by, levels
    )

    quantiles_df = ranked_values.groupBy(*by).agg(
        *[_interpolate_quantile(p).alias(name) for name, p in quantiles.items()]
    )
    stats_df = coarse_bands.select(*by, "n", "mean", "min", "max").dropDuplicates(
        list(by)
    )
    return join_null_safe(stats_df, quantiles_df, by).select(
        *by, "n", "mean", "min", *quantiles, "max"
    )


def _cell_aggregates() -> list[Column]:
    return [
        F.sum("_times").alias("_size"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    ]


def _coarse_cells(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate values into a bounded number of log-scale histogram cells per group and add group statistics."""
    cells = values.groupBy(*by, "_coarse").agg(
        *_cell_aggregates(), F.expr("sum(_value * _times)").alias("_sum")
    )
    group_window = Window.partitionBy(*by)
    return cells.withColumns(
        {
            "n": F.sum("_size").over(group_window),
            "mean": F.sum("_sum").over(group_window)
            / F.sum("_size").over(group_window),
            "min": F.min("_low").over(group_window),
            "max": F.max("_high").over(group_window),
            "_below": F.lit(0).cast("long"),
        }
    )


def _split_bands(
    bands: DataFrame, values: DataFrame, by: Sequence[str], cell: Column
) -> DataFrame:
    """Count the values in each band by ``cell``, which must be a non-decreasing function of the value."""
    band_bounds = bands.select(*by, "_coarse", "n", "_below", "_low", "_high")
    if bands.count() > _FEW_BANDS:
        values, _ = split_by_keys(values, bands, [*by, "_coarse"])
    band_values = join_null_safe(values, band_bounds, [*by, "_coarse"]).filter(
        F.col("_value").between(F.col("_low"), F.col("_high"))
    )
    return band_values.groupBy(*by, "_coarse", "n", "_below", cell.alias("_cell")).agg(
        *_cell_aggregates()
    )


def _filter_quantile_cells(
    cells: DataFrame, by: Sequence[str], levels: Sequence[float]
) -> DataFrame:
    """Keep the cells that contain a target rank. ``_below`` counts the group's values below a band or cell."""
    running_window = so_far(Window.partitionBy(*by, "_below").orderBy("_low"))
    ranked_cells = cells.withColumn(
        "_below", F.col("_below") + F.sum("_size").over(running_window) - F.col("_size")
    )
    ranks = [
        round_fn(_quantile_position(p))
        for p in levels
        for round_fn in (F.floor, F.ceil)
    ]
    return ranked_cells.filter(reduce(or_, map(_contains_rank, ranks)))


def _quantile_position(level: float) -> Column:
    return (F.col("n") - 1) * level


def _contains_rank(rank: Column) -> Column:
    return (F.col("_below") <= rank) & (rank < F.col("_below") + F.col("_size"))


def _interpolate_quantile(level: float) -> Column:
    position = _quantile_position(level)
    lower = F.max(F.when(_contains_rank(F.floor(position)), F.col("_low")))
    upper = F.max(F.when(_contains_rank(F.ceil(position)), F.col("_low")))
    return lower + (upper - lower) * F.max(position - F.floor(position))
