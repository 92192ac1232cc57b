"""Window helpers for lags, leads and rolling statistics over time series and calendar tables.

All series windows share the same partitioning and ordering, so together they need only one shuffle and one
sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.keys import SERIES_KEY

SERIES_ORDER_SQL = f"PARTITION BY {', '.join(SERIES_KEY)} ORDER BY date"

WEEK = 7
YEAR = 365


def series_window() -> WindowSpec:
    """Return a window partitioned by series key and ordered by date."""
    return Window.partitionBy(*SERIES_KEY).orderBy("date")


def calendar_window(latest_first: bool = False) -> WindowSpec:
    """Return an unpartitioned window ordered by date. Use only on tables bounded to one row per date."""
    return Window.orderBy(F.desc("date") if latest_first else F.asc("date"))


def so_far(window: WindowSpec) -> WindowSpec:
    """Return a cumulative frame from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def lag_rows(column: str, n_rows: int) -> Column:
    """Return the value ``n_rows`` rows earlier in the series, regardless of date gaps."""
    return F.expr(f"lag(`{column}`, {n_rows:d}) OVER ({SERIES_ORDER_SQL})")


def lag_days(column: str, days: int) -> Column:
    """Return the value exactly ``days`` days earlier in the series, or null if that date has no row."""
    frame = f"RANGE BETWEEN {days:d} PRECEDING AND {days:d} PRECEDING"
    return F.expr(f"max(`{column}`) OVER ({SERIES_ORDER_SQL} {frame})")


def mean_of_next_days(column: str, days: int) -> Column:
    """Return the series mean over the ``days`` days following the current row's date."""
    frame = f"RANGE BETWEEN 1 FOLLOWING AND {days:d} FOLLOWING"
    return F.expr(f"avg(`{column}`) OVER ({SERIES_ORDER_SQL} {frame})")


def previous_non_null(column: str) -> Column:
    """Return the last non-null value before the current row in the series."""
    return F.last(column, ignorenulls=True).over(
        series_window().rowsBetween(Window.unboundedPreceding, -1)
    )


def next_non_null(column: str) -> Column:
    """Return the first non-null value after the current row in the series."""
    return F.expr(f"lead(`{column}`) IGNORE NULLS OVER ({SERIES_ORDER_SQL})")


def trailing_mean(column: str, n_rows: int) -> Column:
    """Return the mean of up to ``n_rows`` preceding rows in the series, ignoring nulls."""
    return F.avg(column).over(series_window().rowsBetween(-n_rows, -1))


def full_trailing_mean(column: str, n_rows: int, window: WindowSpec) -> Column:
    """Return the mean of the ``n_rows`` preceding rows, or null if any is missing or null."""
    frame = window.rowsBetween(-n_rows, -1)
    return F.when(F.count(column).over(frame) == n_rows, F.avg(column).over(frame))


def trailing_week_mean(column: str) -> Column:
    """Return the mean of the seven preceding rows in the series, or null if any is missing or null.

    Uses lags, which are cheaper than re-aggregating a sliding frame for every row.
    """
    return (
        sum(
            (lag_rows(column, n).cast("double") for n in range(WEEK, 0, -1)), F.lit(0.0)
        )
        / WEEK
    )


def with_rolling_stats(
    df: DataFrame, column: str, window_sizes: Sequence[int]
) -> DataFrame:
    """Add ``rolling_mean_<n>d`` and the sample ``rolling_std_<n>d`` over the n preceding rows of each series.

    Both are null unless all n rows are non-null. Spark re-aggregates a sliding frame for every row, so
    whole-week windows are pooled from lagged weekly statistics instead, at less than half the cost.
    """
    weeks = range(max((n // WEEK for n in window_sizes if n % WEEK == 0), default=0))
    moment_cols = ("_mean", "_variance")
    weekly_lags = {
        f"{name}{n}": lag_rows(name, n * WEEK) if n else F.col(name)
        for name in moment_cols
        for n in weeks
    }
    statistics = {}
    for n in window_sizes:
        mean, variance = (
            _sliding_moments(column, n) if n % WEEK else _pooled_moments(n // WEEK)
        )
        statistics[f"rolling_mean_{n}d"] = mean
        statistics[f"rolling_std_{n}d"] = F.sqrt(
            F.try_divide(variance * n, F.lit(n - 1))
        )
    return (
        _with_trailing_week_moments(df, column)
        .withColumns(weekly_lags)
        .withColumns(statistics)
        .drop(*moment_cols, *weekly_lags)
    )


def _with_trailing_week_moments(df: DataFrame, column: str) -> DataFrame:
    """Add the ``_mean`` and population ``_variance`` of the seven preceding rows; null if any is missing or null.

    Unrolls the ``avg`` and ``var_pop`` updates over lag columns so they run in Spark's generated code.
    """
    lags = {f"_lag{n}": lag_rows(column, n) for n in range(WEEK, 0, -1)}
    df = df.withColumns(lags | {"_mean": F.lit(0.0), "_squares": F.lit(0.0)})
    for count, lag in enumerate(lags, 1):
        delta = f"(double({lag}) - _mean)"
        mean = F.expr(f"_mean + {delta} / {count}")
        sum_squares = F.expr(f"_squares + {delta} * ({delta} - {delta} / {count})")
        df = df.withColumns({"_mean": mean, "_squares": sum_squares})
    total = F.expr(" + ".join(["0D", *(f"double({lag})" for lag in lags)]))
    return df.withColumns(
        {"_mean": total / WEEK, "_variance": F.col("_squares") / WEEK}
    ).drop(*lags, "_squares")


def _sliding_moments(column: str, n_rows: int) -> tuple[Column, Column]:
    """Return the mean and population variance of the ``n_rows`` preceding rows; null if any is missing or null."""
    frame = series_window().rowsBetween(-n_rows, -1)
    is_full = F.count(column).over(frame) == n_rows
    return F.when(is_full, F.avg(column).over(frame)), F.when(
        is_full, F.var_pop(column).over(frame)
    )


def _pooled_moments(weeks: int) -> tuple[Column, Column]:
    """Return the mean and population variance (within-week plus between-week) of the preceding weeks."""
    mean_sql = f"({' + '.join(f'_mean{week}' for week in range(weeks))}) / {weeks}"
    variance_sum_sql = " + ".join(
        f"_variance{week} + pow(_mean{week} - {mean_sql}, 2)" for week in range(weeks)
    )
    return F.expr(mean_sql), F.expr(f"({variance_sum_sql}) / {weeks}")


def with_run_start(df: DataFrame, condition: Column) -> DataFrame:
    """Add ``start_date``, the first date of the current run of consecutive days where ``condition`` is true.

    A missing date or a null condition ends the run. Rows outside any run get null.
    """
    continues_run = F.datediff("date", lag_rows("day_in_run", 1)).eqNullSafe(1)
    return (
        df.withColumn("day_in_run", F.when(condition, F.col("date")))
        .withColumn("start_date", F.when(~continues_run, F.col("day_in_run")))
        .withColumn(
            "start_date",
            F.when(condition, F.max("start_date").over(so_far(series_window()))),
        )
        .drop("day_in_run")
    )
