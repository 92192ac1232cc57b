"""Feature engineering for sales forecasting.

Each step is a no-op when its input column is missing, so the same pipeline handles labelled and unlabelled
rows. To avoid target leakage, history features never use sales from the current date or later.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arithmetic import flag
from shelfcast.functions.joins import join_calendar
from shelfcast.functions.skew import with_group_total
from shelfcast.functions.windows import (
    lag_days,
    trailing_week_mean,
    lag_rows,
    with_rolling_stats,
)
from shelfcast.keys import STORE_DAY_KEY
from shelfcast.operators.holidays import with_holiday_distance, with_national_holiday
from shelfcast.operators.oil import PRICE, with_oil, with_oil_history
from shelfcast.operators.panel import sales_with_traffic, with_stores, with_traffic
from shelfcast.sources.inputs import Inputs

LAGS = (1, 7, 14, 28)
WINDOWS = (7, 14, 28)

# Store types, in the order of their codes 0 to 4.
STORE_TYPES = ["A", "B", "C", "D", "E"]

CALENDAR_PARTS = [
    "day_of_week",
    "day_of_month",
    "week_of_year",
    "month",
    "quarter",
    "year",
    "is_weekend",
]


def sales_history_columns(
    lags: Sequence[int] = LAGS, windows: Sequence[int] = WINDOWS
) -> list[str]:
    """Return the names of the columns added by ``with_sales_history``."""
    rolling_columns = [
        f"rolling_{statistic}_{n}d" for n in windows for statistic in ("mean", "std")
    ]
    return [*(f"sales_lag_{n}d" for n in lags), *rolling_columns]


def feature_columns(
    lags: Sequence[int] = LAGS, windows: Sequence[int] = WINDOWS
) -> list[str]:
    """Return the names of the columns added by ``build_features`` when all sources are provided."""
    return [
        *(
            "city",
            "state",
            "store_type",
            "cluster",
            PRICE,
            "transactions",
            "is_national_holiday",
        ),
        *CALENDAR_PARTS,
        "days_to_nearest_holiday",
        *sales_history_columns(lags, windows),
        *(
            "onpromotion_lag_1d",
            "onpromotion_rolling_7d",
            f"{PRICE}_lag_7d",
            f"{PRICE}_rolling_28d",
        ),
        *("transactions_lag_7d", "other_family_sales_lag_7d"),
    ]


def with_calendar_parts(rows: DataFrame) -> DataFrame:
    """Add date part columns. Monday is day 0, and weeks are ISO weeks."""
    extractors = [F.weekday, F.dayofmonth, F.weekofyear, F.month, F.quarter, F.year]
    values = [
        *(extract("date") for extract in extractors),
        flag(F.weekday("date") >= 5),
    ]
    return rows.withColumns(dict(zip(CALENDAR_PARTS, values, strict=True)))


def with_store_type_code(rows: DataFrame) -> DataFrame:
    """Encode the ``type`` letter as the integer ``store_type``. Unrecognized values become null."""
    rows = rows.withColumnRenamed("type", "store_type")
    if dict(rows.dtypes).get("store_type") != "string":
        return rows
    position = F.nullif(
        F.array_position(F.lit(STORE_TYPES), F.col("store_type")), F.lit(0)
    )
    return rows.withColumn("store_type", (position - 1).cast("int"))


def with_sales_history(
    rows: DataFrame, lags: Sequence[int] = LAGS, windows: Sequence[int] = WINDOWS
) -> DataFrame:
    """Add sales lags and rolling statistics. Offsets are row-based, so date gaps extend the lookback period."""
    if "sales" not in rows.columns:
        return rows
    _validate_lags_and_windows(lags, windows)
    lagged = rows.withColumns({f"sales_lag_{n}d": lag_rows("sales", n) for n in lags})
    return with_rolling_stats(lagged, "sales", windows)


def with_calendar_sales_history(
    rows: DataFrame, lags: Sequence[int] = LAGS, windows: Sequence[int] = WINDOWS
) -> DataFrame:
    """Add the ``with_sales_history`` features using calendar-day offsets. A missing day yields null."""
    if "sales" not in rows.columns:
        return rows
    _validate_lags_and_windows(lags, windows)
    # A window of the n previous rows has no date gaps exactly when its first row is n days back.
    gapless_flags = {
        f"gapless_{n}": F.datediff("date", lag_rows("date", n)) == n for n in windows
    }
    lagged = rows.withColumns(
        {f"sales_lag_{n}d": lag_days("sales", n) for n in lags} | gapless_flags
    )
    masked_stats = {
        name: F.when(F.col(f"gapless_{n}"), F.col(name))
        for n in windows
        for name in sales_history_columns(lags=(), windows=[n])
    }
    return (
        with_rolling_stats(lagged, "sales", windows)
        .withColumns(masked_stats)
        .drop(*gapless_flags)
    )


def with_promotion_history(rows: DataFrame) -> DataFrame:
    """Add the previous row's promotion count and the mean count over the previous 7 rows."""
    if "onpromotion" not in rows.columns:
        return rows
    return rows.withColumns(
        {
            "onpromotion_lag_1d": lag_rows("onpromotion", 1),
            "onpromotion_rolling_7d": trailing_week_mean("onpromotion"),
        }
    )


def with_traffic_history(rows: DataFrame) -> DataFrame:
    """Add the store's transaction count, lagged by 7 rows within the series."""
    if "transactions" not in rows.columns:
        return rows
    return rows.withColumn("transactions_lag_7d", lag_rows("transactions", 7))


def with_other_family_history(
    rows: DataFrame, hot_store_days: bool = False
) -> DataFrame:
    """Add the total sales of the store's other families, lagged by 7 rows, as a proxy for cannibalization."""
    if not {"sales", "onpromotion"} <= set(rows.columns):
        return rows
    return (
        with_group_total(rows, STORE_DAY_KEY, "sales", hot_store_days)
        .withColumn("other_family_sales", F.col("group_total") - F.col("sales"))
        .withColumn("other_family_sales_lag_7d", lag_rows("other_family_sales", 7))
        .drop("group_total", "other_family_sales")
    )


def build_date_features(
    rows: DataFrame, oil: DataFrame | None, holidays: DataFrame | None
) -> DataFrame:
    """Build the date-level features, with one row per distinct date in ``rows``."""
    date_level_columns = [
        name for name in ("date", PRICE, "is_national_holiday") if name in rows.columns
    ]
    calendar = rows.select(*date_level_columns).dropDuplicates(["date"])
    if oil is not None:
        calendar = with_oil(calendar, oil)
    if holidays is not None:
        calendar = with_holiday_distance(
            with_national_holiday(calendar, holidays), holidays
        )
    return with_calendar_parts(with_oil_history(calendar))


def build_features(
    rows: DataFrame,
    stores: DataFrame | None = None,
    oil: DataFrame | None = None,
    holidays: DataFrame | None = None,
    traffic: DataFrame | None = None,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
    hot_store_days: bool = False,
    store_tasks: int | None = None,
) -> DataFrame:
    """Build the feature table from sales or a merged panel. Optional sources supply only the missing columns.

    Set ``hot_store_days`` if a single store and date may have too many rows for one task. Set ``store_tasks`` to
    repartition by store into that many partitions, so that the window functions need one shuffle instead of two.
    """
    panel = rows if traffic is None else with_traffic(rows, traffic)
    if store_tasks:
        panel = panel.repartition(store_tasks, "store_nbr")
    return _with_features(
        panel,
        build_date_features(rows, oil, holidays),
        stores,
        lags,
        windows,
        hot_store_days,
    )


def build_features_from_inputs(
    inputs: Inputs, lags: Sequence[int] = LAGS, windows: Sequence[int] = WINDOWS
) -> DataFrame:
    """Build the feature table from the datasets in an input folder."""
    calendar = build_date_features(inputs.store_day_counts, inputs.oil, inputs.holidays)
    return _with_features(
        sales_with_traffic(inputs),
        calendar,
        inputs.stores,
        lags,
        windows,
        inputs.has_hot_store_day,
    )


def _with_features(
    rows: DataFrame,
    calendar: DataFrame,
    stores: DataFrame | None,
    lags: Sequence[int],
    windows: Sequence[int],
    hot_store_days: bool,
) -> DataFrame:
    """Compute window features before joining the date and store dimensions, to keep shuffled rows narrow."""
    features = (
        rows.drop(*[name for name in calendar.columns if name != "date"])
        .transform(with_other_family_history, hot_store_days)
        .transform(with_traffic_history)
        .transform(with_promotion_history)
        .transform(with_sales_history, lags, windows)
        .transform(join_calendar, calendar)
    )
    features = with_store_type_code(
        features if stores is None else with_stores(features, stores)
    )

    derived_columns = [
        name for name in feature_columns(lags, windows) if name in features.columns
    ]
    passthrough_columns = [
        name
        for name in rows.columns
        if name in features.columns and name not in derived_columns
    ]
    return features.select(*passthrough_columns, *derived_columns)


def _validate_lags_and_windows(lags: Sequence[int], windows: Sequence[int]) -> None:
    if any(n < 1 for n in (*lags, *windows)):
        raise ValueError(
            "Lag and window lengths must be at least 1, or features would see their own target"
        )
