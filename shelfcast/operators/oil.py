"""Oil price features, used as a market signal. Fills and windows are computed per date, not per sales row."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.joins import join_calendar
from shelfcast.functions.windows import calendar_window, full_trailing_mean, so_far

PRICE = "dcoilwtico"


def fill_oil(oil: DataFrame, backfill: bool = True) -> DataFrame:
    """Forward-fill null prices without adding dates.

    With ``backfill``, leading nulls take the first available price, which introduces look-ahead bias.
    """
    window = calendar_window()
    price = F.last(PRICE, ignorenulls=True).over(so_far(window))
    if backfill:
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        price = F.coalesce(price, F.first(PRICE, ignorenulls=True).over(full_window))
    return oil.withColumn(PRICE, price)


def with_oil(df: DataFrame, oil: DataFrame) -> DataFrame:
    """Add the filled oil price unless the column already exists. Dates missing from the feed stay null."""
    return df if PRICE in df.columns else join_calendar(df, fill_oil(oil))


def with_oil_history(calendar: DataFrame) -> DataFrame:
    """Add the price's 7-row lag and 28-row trailing mean to a table with one row per date."""
    if PRICE not in calendar.columns:
        return calendar
    return calendar.withColumns(
        {
            f"{PRICE}_lag_7d": F.lag(PRICE, 7).over(calendar_window()),
            f"{PRICE}_rolling_28d": full_trailing_mean(PRICE, 28, calendar_window()),
        }
    )


def with_daily_oil(df: DataFrame, oil: DataFrame) -> DataFrame:
    """Add the price, its lag and its rolling mean using a date spine, forward-filling non-trading days.

    ``is_filled`` flags the days whose price was imputed.
    """
    dates = df.select("date").distinct().union(oil.select("date"))
    date_spine = dates.agg(
        F.explode(F.sequence(F.min("date"), F.max("date"))).alias("date")
    )
    daily_prices = join_calendar(date_spine, oil).withColumn(
        "is_filled", F.col(PRICE).isNull()
    )
    return join_calendar(df, with_oil_history(fill_oil(daily_prices)))
