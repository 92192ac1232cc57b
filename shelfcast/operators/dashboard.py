"""Sales dashboard metrics. Each query reads only its reporting period and the lookback it needs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions import metrics
from shelfcast.functions.arithmetic import EPSILON, null_to_zero, relative_change, total
from shelfcast.functions.joins import union_all
from shelfcast.functions.windows import WEEK, calendar_window
from shelfcast.operators.cannibalization import to_rival_pairs
from shelfcast.operators.naive import recent_naive_forecasts, with_seasonal_naive
from shelfcast.operators.promotions import BASELINE_ROWS, is_promoted, with_baseline
from shelfcast.operators.splits import (
    nth_latest_date,
    latest_date,
    filter_with_lookback,
    is_within_last_days,
)

PERIOD_DAYS = 30

# Number of trading days in each trend period.
TREND_PERIODS = {"weekly": 7, "monthly": 30, "yearly": 365}

# Recommendation title and description templates by priority, where %s is the family.
TITLES = {
    "High": "Increase Stock: %s",
    "Medium": "Cannibalization Warning",
    "Low": "Reduce %s Orders",
}
DESCRIPTIONS = {
    "High": "%s is forecast above the previous period, so order more.",
    "Medium": "%s loses sales to a rival when both are promoted, so stagger them.",
    "Low": "%s is forecast below the previous period, so order less.",
}


def kpi_overview(sales: DataFrame, days: int = PERIOD_DAYS) -> DataFrame:
    """Return one KPI row for the latest period: total sales, family count, active promotions and forecast RMSLE."""
    end_date = latest_date(sales)
    family_stats = (
        recent_naive_forecasts(sales, days, end_date)
        .groupBy("family")
        .agg(
            F.sum("sales").alias("sales"),
            F.bool_or(is_promoted() & (F.col("date") == end_date)).alias("promoted"),
            F.sum(metrics.squared_log_error()).alias("squared_errors"),
            F.count(metrics.squared_log_error()).alias("scored"),
        )
    )
    return family_stats.agg(
        total("sales").alias("total_sales"),
        F.count("*").alias("num_products"),
        F.count_if("promoted").alias("active_promotions"),
        null_to_zero(
            F.sqrt(F.try_divide(F.sum("squared_errors"), F.sum("scored")))
        ).alias("forecast_accuracy"),
    )


def sales_trend(
    sales: DataFrame, periods: Mapping[str, int] = TREND_PERIODS
) -> DataFrame:
    """Return daily total sales and the weekly seasonal naive forecast for each period's latest trading days."""
    start_date = nth_latest_date(sales, max(periods.values()))
    daily_totals = (
        with_seasonal_naive(sales.filter(F.col("date") >= F.date_sub(start_date, WEEK)))
        .filter(F.col("date") >= start_date)
        .groupBy("date")
        .agg(total("sales").alias("sales"), F.sum("prediction").alias("forecast"))
        .withColumn("age", F.row_number().over(calendar_window(latest_first=True)))
    )
    period_lengths = F.create_map(
        *[F.lit(part) for period in periods.items() for part in period]
    )
    period_rows = daily_totals.select(
        "*", F.explode(period_lengths).alias("period", "length")
    ).filter("age <= length")
    position = (
        F.row_number()
        .over(Window.partitionBy("period").orderBy(F.desc("age")))
        .alias("position")
    )
    return period_rows.select("period", _date_label(), position, "sales", "forecast")


def compute_promo_impact(sales: DataFrame, trading_days: int = 14) -> DataFrame:
    """Split daily sales into promotional lift and normal sales for the latest trading days."""
    start_date = nth_latest_date(sales, trading_days)
    has_lift = is_promoted() & relative_change("sales", "baseline").isNotNull()
    promo_lift = total(F.when(has_lift, F.col("residual")))
    return (
        with_baseline(filter_with_lookback(sales, start_date, BASELINE_ROWS))
        .filter(F.col("date") >= start_date)
        .groupBy(_date_label())
        .agg(
            (total("sales") - promo_lift).alias("normal_sales"),
            promo_lift.alias("promotional_sales"),
        )
    )


def compute_family_growth(sales: DataFrame, days: int = PERIOD_DAYS) -> DataFrame:
    """Return each current-period family's sales and forecast growth, as a percentage of previous-period sales."""
    end_date = latest_date(sales)
    in_current_period = is_within_last_days(days, end_date)
    forecast = total(F.when(in_current_period, F.col("prediction")))
    previous_sales = F.sum(F.when(~in_current_period, F.col("sales")))
    by_family = recent_naive_forecasts(sales, 2 * days, end_date).groupBy("family")
    return (
        by_family.agg(
            F.bool_or(in_current_period).alias("is_current"),
            total(F.when(in_current_period, F.col("sales"))).alias("sales"),
            F.when(
                previous_sales > 0,
                F.try_divide(100 * (forecast - previous_sales), previous_sales),
            ).alias("forecast_growth"),
        )
        .filter("is_current")
        .drop("is_current")
    )


def top_products(growth: DataFrame, limit: int = 5) -> DataFrame:
    """Return the best-selling families from ``compute_family_growth``. ``product_id`` is a stable hash of the name."""
    sort_order = [F.desc("sales"), F.asc("family")]
    return (
        growth.orderBy(*sort_order)
        .limit(limit)
        .select(
            F.col("family").alias("name"),
            F.md5("family").alias("product_id"),
            "sales",
            "forecast_growth",
            F.row_number().over(Window.orderBy(*sort_order)).alias("rank"),
        )
    )


def build_recommendations(growth: DataFrame, pairs: DataFrame) -> DataFrame:
    """Recommend more or less stock per family based on forecast growth, and warn of cannibalization by rivals."""
    forecast_growth = F.col("forecast_growth")
    priority = F.when(forecast_growth > EPSILON, "High").when(
        forecast_growth < -EPSILON, "Low"
    )
    stock_recommendations = growth.select(
        "family", priority.alias("priority"), forecast_growth.alias("evidence")
    ).dropna()
    rival_warnings = (
        to_rival_pairs(pairs)
        .groupBy("family")
        .agg(F.lit("Medium").alias("priority"), F.min("r").alias("evidence"))
    )
    title = _format_by_priority(TITLES).alias("title")
    description = _format_by_priority(DESCRIPTIONS).alias("description")
    return union_all([stock_recommendations, rival_warnings]).select(
        "family", "priority", title, description, "evidence"
    )


def _format_by_priority(templates: Mapping[str, str]) -> Column:
    messages = {
        priority: F.format_string(template, "family")
        for priority, template in templates.items()
    }
    return F.coalesce(
        *[
            F.when(F.col("priority") == priority, message)
            for priority, message in messages.items()
        ]
    )


def _date_label() -> Column:
    return F.col("date").cast("string").alias("date")
