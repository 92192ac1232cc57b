"""Seasonal naive forecasts, the baseline for evaluating trained models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.arithmetic import null_to_zero
from shelfcast.functions.windows import WEEK, lag_days
from shelfcast.keys import ROW_KEY, SERIES_KEY
from shelfcast.operators.splits import latest_date, is_within_last_days


def with_seasonal_naive(
    sales: DataFrame,
    period: int = WEEK,
    rows_by: str | None = None,
    name: str = "prediction",
) -> DataFrame:
    """Add a prediction equal to the series' sales ``period`` days earlier.

    If ``rows_by`` is set, lag by ``period`` rows ordered by that column instead; no date column is required.
    """
    if "sales" not in sales.columns:
        raise ValueError("A seasonal naive forecast needs a 'sales' column")
    if period < 1:
        raise ValueError(f"A season must be at least 1 day long, not {period}")
    if rows_by is None:
        return sales.withColumn(name, lag_days("sales", period))
    return sales.withColumn(
        name,
        F.lag("sales", period).over(Window.partitionBy(*SERIES_KEY).orderBy(rows_by)),
    )


def recent_naive_forecasts(sales: DataFrame, days: int, max_date: Column) -> DataFrame:
    """Return the last ``days`` days with a weekly naive ``prediction``, reading only one week of lookback."""
    return with_seasonal_naive(
        sales.filter(is_within_last_days(days + WEEK, max_date))
    ).filter(is_within_last_days(days, max_date))


def forecast_seasonal_naive(sales: DataFrame, future_days: DataFrame) -> DataFrame:
    """Forecast each future day from the same weekday of the last observed week, defaulting to 0 if missing."""
    max_date = latest_date(sales)
    last_week = sales.filter(is_within_last_days(WEEK, max_date)).select(
        *SERIES_KEY, F.weekday("date").alias("weekday"), "sales"
    )
    joined = future_days.withColumn("weekday", F.weekday("date")).join(
        last_week, [*SERIES_KEY, "weekday"], "left"
    )
    return joined.select(
        "id",
        *ROW_KEY,
        F.datediff("date", max_date).alias("horizon"),
        null_to_zero("sales").alias("prediction"),
        F.col("sales").isNotNull().alias("has_history"),
    )
