"""Inventory planning: forecast error costs, stock quantities and stockout detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.arithmetic import EPSILON, clip_negative
from shelfcast.functions.windows import trailing_mean, with_run_start
from shelfcast.keys import ROW_KEY, SERIES_KEY
from shelfcast.operators.accuracy import with_residual
from shelfcast.operators.promotions import BASELINE_ROWS

STOCKOUT_DAYS = 7


def compute_error_costs(scored: DataFrame, margins: DataFrame) -> DataFrame:
    """Compute error costs per family, valuing overstock at cost minus salvage and lost sales at the unit margin."""
    error_units = (
        with_residual(scored)
        .dropna(subset="residual")
        .groupBy("family")
        .agg(
            F.count("*").alias("n"),
            F.sum(clip_negative(-F.col("residual"))).alias("over_units"),
            F.sum(clip_negative("residual")).alias("under_units"),
        )
    )
    over_cost = F.col("over_units") * (F.col("unit_cost") - F.col("salvage_value"))
    under_cost = F.col("under_units") * (F.col("unit_price") - F.col("unit_cost"))
    return error_units.join(margins, "family", "left").select(
        *error_units.columns,
        over_cost.alias("over_cost"),
        under_cost.alias("under_cost"),
        (over_cost + under_cost).alias("total_cost"),
    )


def service_level(price: Column) -> Column:
    """Return the newsvendor critical ratio at ``price``: the in-stock probability that maximizes expected profit."""
    price_less_salvage = price - F.col("salvage_value")
    critical_ratio = F.when(
        price_less_salvage > 0,
        F.try_divide(price - F.col("unit_cost"), price_less_salvage),
    )
    return F.when(critical_ratio > 1, 1.0).otherwise(clip_negative(critical_ratio))


def compute_stock_quantities(
    forecasts: DataFrame, scored_history: DataFrame, margins: DataFrame
) -> DataFrame:
    """Compute stock as the forecast plus ``safety_units``, the service-level quantile of the series' past errors."""
    service_levels = margins.select(
        "family", service_level(F.col("unit_price")).alias("service_level")
    )
    residual_cdf = F.cume_dist().over(
        Window.partitionBy(*SERIES_KEY).orderBy("residual")
    )
    safety_stock = (
        with_residual(scored_history)
        .dropna(subset="residual")
        .withColumn("share", residual_cdf)
        .join(service_levels, "family")
        .filter(F.col("share") >= F.col("service_level") - EPSILON)
        .groupBy(*SERIES_KEY)
        .agg(F.min("residual").alias("safety_units"))
    )
    quantity = clip_negative(F.col("prediction") + F.col("safety_units")).alias(
        "quantity"
    )
    joined = forecasts.join(service_levels, "family", "left").join(
        safety_stock, SERIES_KEY, "left"
    )
    return joined.select(
        *ROW_KEY, "prediction", "service_level", "safety_units", quantity
    )


def find_zero_sales_runs(sales: DataFrame) -> DataFrame:
    """Return each run of consecutive zero-sales days, with the series' ``baseline`` before the run."""
    daily = with_run_start(sales, F.col("sales") == 0).withColumn(
        "before", trailing_mean("sales", BASELINE_ROWS)
    )
    runs = daily.dropna(subset="start_date").groupBy(*SERIES_KEY, "start_date")
    return runs.agg(
        F.max("date").alias("end_date"), F.min_by("before", "date").alias("baseline")
    )


def detect_stockouts(
    runs: DataFrame, min_days: int = STOCKOUT_DAYS, min_baseline: float = 1.0
) -> DataFrame:
    """Return likely stockouts: runs from ``find_zero_sales_runs`` that meet ``min_days`` and ``min_baseline``."""
    n_days = F.datediff("end_date", "start_date") + 1
    stockouts = runs.filter((n_days >= min_days) & (F.col("baseline") >= min_baseline))
    lost_units = (F.col("baseline") * n_days).alias("lost_units")
    return stockouts.select(
        *SERIES_KEY,
        "start_date",
        "end_date",
        n_days.alias("n_days"),
        "baseline",
        lost_units,
    )
