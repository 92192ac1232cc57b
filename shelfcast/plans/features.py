"""Queries that derive features for every sales row."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.joins import union_all
from shelfcast.functions.windows import WEEK, YEAR
from shelfcast.keys import ROW_KEY
from shelfcast.models.matrix import FEATURES, TrainingData
from shelfcast.operators.cannibalization import build_rival_features, find_top_rivals
from shelfcast.operators.encoding import CategoryCodes, with_location_means
from shelfcast.operators.features import (
    LAGS,
    build_features,
    build_features_from_inputs,
    with_calendar_sales_history,
)
from shelfcast.operators.holidays import with_locale_holidays
from shelfcast.operators.leakage import as_known_on, leaking_features, worst_verdicts
from shelfcast.operators.oil import PRICE, with_daily_oil
from shelfcast.operators.panel import with_stores
from shelfcast.operators.promotions import with_promo_lifecycle
from shelfcast.operators.splits import (
    BASELINE_HOLDOUT_DAYS,
    Timeline,
    latest_date,
    is_within_last_days,
)
from shelfcast.session import configured
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.tables import materialize

# Clean up shuffle files after each feature rebuild, and compare co-partitioned series without another shuffle.
_AUDIT_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def model_matrix(
    spark: SparkSession, data_dir: str, feature_dir: str | None = None
) -> DataFrame:
    """Return the null-free numeric feature matrix and log-transformed target that all models train on."""
    return TrainingData.prepare(Inputs(spark, data_dir), feature_dir).matrix


def oil_features_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's oil price, forward-filled over market closures, with its 7-day lag and 28-day mean."""
    inputs = Inputs(spark, data_dir)
    sales_with_oil = with_daily_oil(inputs.sales, inputs.oil)
    return sales_with_oil.select(
        *ROW_KEY,
        "dcoilwtico",
        "is_filled",
        "dcoilwtico_lag_7d",
        "dcoilwtico_rolling_28d"
    )


def calendar_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales lags (including yearly) and rolling statistics by calendar day, so date gaps don't shift them."""
    sales = Inputs(spark, data_dir).series.select(*ROW_KEY, "sales")
    return with_calendar_sales_history(sales, lags=(*LAGS, YEAR)).drop("sales")


def locale_holiday_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the national, regional, local and transferred holidays that apply to each row's store."""
    inputs = Inputs(spark, data_dir)
    flagged_df = with_locale_holidays(
        with_stores(inputs.sales, inputs.stores), inputs.holidays
    )
    return flagged_df.select(
        *ROW_KEY,
        "is_national_holiday",
        "is_regional_holiday",
        "is_local_holiday",
        "is_transferred"
    )


def target_encode_location(
    spark: SparkSession, data_dir: str, holdout_days: int = BASELINE_HOLDOUT_DAYS
) -> DataFrame:
    """Target-encode city and state as leave-one-out mean sales, fitted on rows before the holdout."""
    inputs = Inputs(spark, data_dir)
    is_training = ~is_within_last_days(holdout_days, latest_date(inputs.sales))
    encoded_df = with_location_means(inputs.sales, inputs.stores, is_training)
    split = F.when(is_training, "train").otherwise("test").alias("split")
    return encoded_df.select(*ROW_KEY, split, "city_mean_sales", "state_mean_sales")


def promo_lifecycle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's days into the current promotion, since the previous one and until the next one."""
    return with_promo_lifecycle(
        Inputs(spark, data_dir).series.select(*ROW_KEY, "onpromotion")
    ).drop("onpromotion")


def rival_family_features(
    spark: SparkSession, data_dir: str, holdout_days: int = BASELINE_HOLDOUT_DAYS
) -> DataFrame:
    """Return lagged sales and current promotions of each series' top three rivals, ranked on pre-holdout data."""
    inputs = Inputs(spark, data_dir)
    train_df = inputs.series.filter(
        ~is_within_last_days(holdout_days, latest_date(inputs.sales))
    )
    return build_rival_features(inputs.series, find_top_rivals(train_df))


def feature_leakage_audit(
    spark: SparkSession, data_dir: str, holdout_days: int = BASELINE_HOLDOUT_DAYS
) -> DataFrame:
    """Detect leakage by rebuilding the model features as of the start of past dates and reporting which differ.

    The as-of dates are the first seven holdout days, since a source may have no data on some weekdays, and the
    date of the first oil quote, before which prices can only have been backfilled. Each rebuild shuffles the
    whole table, so they run sequentially.
    """
    inputs = Inputs(spark, data_dir)
    timeline = Timeline.of(inputs.store_day_counts)
    holdout_start = timeline.last - dt.timedelta(holdout_days - 1)
    first_quote_date = (
        inputs.oil.dropna().agg(F.min("date")).first()[0] or timeline.first
    )
    as_of_dates = {
        first_quote_date,
        *(holdout_start + dt.timedelta(offset) for offset in range(WEEK)),
    }

    def with_category_codes(features: DataFrame, sales: DataFrame) -> DataFrame:
        return CategoryCodes.fit(with_stores(sales, inputs.stores)).apply(
            features, suffix="_code"
        )

    def audit_as_of(as_of_date: dt.date) -> DataFrame:
        cutoff = F.lit(as_of_date)
        sales = as_known_on(
            full_df.select(*ROW_KEY, "sales", "onpromotion"), cutoff, "sales"
        )
        oil = as_known_on(inputs.oil, cutoff, PRICE)
        traffic = as_known_on(inputs.traffic, cutoff, "transactions")
        is_skewed = inputs.has_hot_store_day
        as_of_df = build_features(
            sales,
            inputs.stores,
            oil,
            inputs.holidays,
            traffic,
            hot_store_days=is_skewed,
        )
        return materialize(
            leaking_features(
                full_df, with_category_codes(as_of_df, sales), cutoff, FEATURES
            ),
            "audit",
        )

    with configured(spark, _AUDIT_SPARK_CONF):
        full_df = materialize(
            with_category_codes(
                build_features_from_inputs(inputs), inputs.as_stored("daily_sales")
            ),
            "features",
        )
        return worst_verdicts(union_all(map(audit_as_of, as_of_dates)))
