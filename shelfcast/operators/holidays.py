"""Holiday features. A date can have several holidays, so they are deduplicated by join key before joining to sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.arithmetic import flag, null_to_zero
from shelfcast.functions.joins import join_calendar, union_all
from shelfcast.functions.windows import calendar_window

# Maps each locale, from broadest to narrowest, to the store column that its locale_name is joined on.
LOCALE_SCOPES = {"National": None, "Regional": "state", "Local": "city"}

NO_HOLIDAY = "non_holiday"


def get_active_holidays(holidays: DataFrame, locale: str | None = None) -> DataFrame:
    """Return the holidays where ``transferred`` is false (nulls are excluded), optionally filtered by locale."""
    active = holidays.filter(~F.col("transferred"))
    return active if locale is None else active.filter(F.col("locale") == locale)


def with_national_holiday(rows: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``is_national_holiday`` unless the column already exists."""
    if "is_national_holiday" in rows.columns:
        return rows
    holiday_dates = get_active_holidays(holidays, "National").select("date").distinct()
    joined = join_calendar(
        rows, holiday_dates.withColumn("is_national_holiday", F.lit(1))
    )
    return joined.withColumn("is_national_holiday", null_to_zero("is_national_holiday"))


def with_locale_holidays(rows: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add holiday flags based on each row's ``date``, ``state`` and ``city``.

    Adds ``is_national_holiday``, ``is_regional_holiday`` and ``is_local_holiday`` for observed holidays, and
    ``is_transferred`` if a holiday in any of these locales was moved to another date.
    """
    rows = rows.withColumn("is_transferred", F.lit(0))
    for locale, location_column in LOCALE_SCOPES.items():
        locale_holidays = holidays.filter(F.col("locale") == locale)
        flag_aggs = [
            F.bool_or(~F.col("transferred")).alias("held"),
            F.bool_or("transferred").alias("moved"),
        ]
        if location_column is None:
            joined = join_calendar(
                rows, locale_holidays.groupBy("date").agg(*flag_aggs)
            )
        else:
            location_flags = locale_holidays.groupBy(
                "date", F.col("locale_name").alias(location_column)
            ).agg(*flag_aggs)
            joined = rows.join(location_flags, ["date", location_column], "left")
        rows = joined.withColumns(
            {
                f"is_{locale.lower()}_holiday": flag(F.col("held")),
                "is_transferred": F.greatest("is_transferred", flag(F.col("moved"))),
            }
        ).drop("held", "moved")
    return rows


def get_primary_holiday_per_date(holidays: DataFrame) -> DataFrame:
    """Return one active holiday per date, preferring the broadest locale, then the first type in code point order."""
    locale_rank = F.nullif(
        F.array_position(F.lit(list(LOCALE_SCOPES)), F.col("locale")), F.lit(0)
    )
    tie_breakers = map(
        F.asc_nulls_last, ["type", "locale", "locale_name", "description"]
    )
    priority_window = Window.partitionBy("date").orderBy(
        locale_rank.asc_nulls_last(), *tie_breakers
    )
    ranked = get_active_holidays(holidays).withColumn(
        "rank", F.row_number().over(priority_window)
    )
    return ranked.filter(F.col("rank") == 1).drop("rank", "transferred")


def with_holiday_type(rows: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``holiday_type``: the type of the date's primary holiday, or ``non_holiday``."""
    holiday_types = get_primary_holiday_per_date(holidays).select(
        "date", F.col("type").alias("holiday_type")
    )
    return join_calendar(rows, holiday_types).fillna({"holiday_type": NO_HOLIDAY})


def with_holiday_distance(calendar: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``days_to_nearest_holiday`` (past or future, in any locale) to a table with one row per date.

    This is a bidirectional as-of join: holiday dates are unioned with the calendar, then forward-filled
    and backward-filled. The distance is 0 if there are no active holidays.
    """
    holiday_dates = (
        get_active_holidays(holidays)
        .select("date")
        .distinct()
        .withColumn("holiday", F.col("date"))
    )
    days_since = F.datediff("date", F.max("holiday").over(calendar_window()))
    days_until = F.datediff(
        F.min("holiday").over(calendar_window(latest_first=True)), "date"
    )
    return (
        union_all([calendar, holiday_dates])
        .withColumn(
            "days_to_nearest_holiday", null_to_zero(F.least(days_since, days_until))
        )
        .filter(F.col("holiday").isNull())
        .drop("holiday")
    )
