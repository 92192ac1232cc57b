"""Forecast reconciliation across the series, store, family and chain levels.

Stores and families are crossed dimensions, not a strict hierarchy. This is weighted least-squares reconciliation
of grouped series (Hyndman, Lee and Wang, 2016) with variances proportional to volume. The normal equations
are solved iteratively with aggregations and joins, so the summing matrix is never built.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arithmetic import clip_negative, null_to_zero
from shelfcast.functions.joins import union_all
from shelfcast.functions.windows import WEEK
from shelfcast.keys import ROW_KEY, SERIES_KEY
from shelfcast.operators.splits import latest_date, is_within_last_days
from shelfcast.session import map_concurrently
from shelfcast.sources.tables import materialize

# Aggregation levels above the series level, mapped to their grouping keys.
UPPER_LEVELS = {
    "store": ["store_nbr", "date"],
    "family": ["family", "date"],
    "chain": ["date"],
}


def base_forecasts(
    sales: DataFrame, future_days: DataFrame, weeks: int = 5
) -> DataFrame:
    """Compute an independent ``base_forecast`` per ``level``: the same-weekday median of the last ``weeks`` weeks.

    Medians are robust to spikes but not additive. Upper levels include only the series requested for the date,
    and impute a series' missing weeks with its median.
    """
    max_date = latest_date(sales)
    week_columns = [f"week_{i}" for i in range(weeks)]
    weeks_ago = F.floor(F.datediff(max_date, "date") / WEEK)
    history = (
        sales.filter(is_within_last_days(weeks * WEEK, max_date))
        .groupBy(*SERIES_KEY, F.weekday("date").alias("weekday"))
        .agg(
            *[
                F.max(F.when(weeks_ago == i, clip_negative("sales"))).alias(name)
                for i, name in enumerate(week_columns)
            ]
        )
    )
    series = (
        future_days.withColumn("weekday", F.weekday("date"))
        .join(history, [*SERIES_KEY, "weekday"], "left")
        .withColumn("typical", null_to_zero(_median(week_columns)))
        .select(
            *ROW_KEY,
            *[F.coalesce(name, "typical").alias(name) for name in week_columns],
        )
    )
    levels = _aggregate_all_levels(materialize(series, "series-weeks"), week_columns)
    return levels.select(
        "level", *ROW_KEY, _median(week_columns).alias("base_forecast")
    )


def reconcile(base: DataFrame, iterations: int = 6) -> DataFrame:
    """Add a non-negative ``reconciled_forecast`` that equals the sum of the underlying series at every level.

    Each series is scaled by a factor m. The optimal factors satisfy m + (the volume-weighted means of m in
    its store, family and chain) = 1 + (the ratios of those three forecasts to their series' sums). That
    system's eigenvalues lie between 1 and 4, so Chebyshev iteration reduces the error by a factor of 3
    per step. The forecasts sum exactly after any number of iterations.
    """
    base = materialize(base, "base-forecasts")
    series = base.filter(F.col("level") == "series").select(
        *ROW_KEY,
        clip_negative("base_forecast").alias("volume"),
        F.lit(1.0).alias("factor"),
    )

    def compute_ratios(level: str, key: list[str]) -> DataFrame:
        level_forecast = F.max(F.when(F.col("level") == level, F.col("base_forecast")))
        series_total = F.sum(
            F.when(F.col("level") == "series", clip_negative("base_forecast"))
        )
        groups = base.filter(F.col("level").isin("series", level)).groupBy(*key)
        return groups.agg(
            F.coalesce(F.try_divide(level_forecast, series_total), F.lit(1.0)).alias(
                "value"
            )
        )

    fitted = (
        _with_upper_level_sum(series, compute_ratios)
        .withColumn("target", 1 + F.col("upper_sum"))
        .drop("upper_sum")
    )
    for step_size in _chebyshev_steps(1, 1 + len(UPPER_LEVELS), iterations):
        fitted = _update_scaling_factors(materialize(fitted, "factors"), step_size)

    reconciled = fitted.select(
        *ROW_KEY,
        clip_negative(F.col("volume") * F.col("factor")).alias("reconciled_forecast"),
    )
    levels = _aggregate_all_levels(
        materialize(reconciled, "reconciled"), ["reconciled_forecast"]
    )
    return (
        union_all([base, levels])
        .groupBy("level", *ROW_KEY)
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("base_forecast", "reconciled_forecast")
            ]
        )
    )


def _update_scaling_factors(series: DataFrame, step_size: float) -> DataFrame:
    mean_factor = F.coalesce(
        F.try_divide(F.sum(F.col("volume") * F.col("factor")), F.sum("volume")),
        F.lit(1.0),
    )
    df = _with_upper_level_sum(
        series, lambda _, key: series.groupBy(*key).agg(mean_factor.alias("value"))
    )
    residual = F.col("target") - F.col("factor") - F.col("upper_sum")
    return df.withColumn("factor", F.col("factor") + step_size * residual).drop(
        "upper_sum"
    )


def _with_upper_level_sum(
    series: DataFrame, compute_values: Callable[[str, list[str]], DataFrame]
) -> DataFrame:
    """Add ``upper_sum``, the sum of ``value`` across the row's store, family and chain levels.

    The values are materialized first, so Spark has size statistics and can avoid shuffling the series by date.
    """

    def materialize_level(level: str) -> DataFrame:
        return materialize(
            compute_values(level, UPPER_LEVELS[level]), f"{level}-values"
        )

    df = series.withColumn("upper_sum", F.lit(0.0))
    for key, values in zip(
        UPPER_LEVELS.values(),
        map_concurrently(series.sparkSession, materialize_level, UPPER_LEVELS),
    ):
        df = (
            df.join(values, key)
            .withColumn("upper_sum", F.col("upper_sum") + F.col("value"))
            .drop("value")
        )
    return df


def _chebyshev_steps(
    min_eigenvalue: float, max_eigenvalue: float, n_steps: int
) -> list[float]:
    centre = (max_eigenvalue + min_eigenvalue) / 2
    radius = (max_eigenvalue - min_eigenvalue) / 2
    return [
        1 / (centre + radius * math.cos(math.pi * (i + 0.5) / n_steps))
        for i in range(n_steps)
    ]


def _aggregate_all_levels(series: DataFrame, value_columns: list[str]) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in value_columns]
    rollups = [
        series.groupBy(*key).agg(F.lit(level).alias("level"), *sums)
        for level, key in UPPER_LEVELS.items()
    ]
    return union_all([series.withColumn("level", F.lit("series")), *rollups])


def _median(columns: list[str]) -> Column:
    ordered = F.sort_array(F.array_compact(F.array(*columns)))
    midpoint = (F.size(ordered) - 1) / 2
    return (
        F.get(ordered, F.floor(midpoint).cast("int"))
        + F.get(ordered, F.ceil(midpoint).cast("int"))
    ) / 2
