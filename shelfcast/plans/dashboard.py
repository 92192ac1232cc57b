"""Queries for the five dashboard views."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import dashboard
from shelfcast.operators.cannibalization import cannibal_pairs
from shelfcast.operators.promotions import with_baseline
from shelfcast.sources.inputs import Inputs


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary KPIs for the latest 30 days."""
    return dashboard.kpi_overview(Inputs(spark, data_dir).sales)


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily total sales and forecasts for the weekly, monthly and yearly trend charts."""
    return dashboard.sales_trend(Inputs(spark, data_dir).sales)


def promo_impact_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split sales for the latest 14 trading days into normal sales and promotional lift."""
    return dashboard.compute_promo_impact(Inputs(spark, data_dir).sales)


def top_products(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the best-selling families of the latest 30 days, with their forecast growth."""
    return dashboard.top_products(
        dashboard.compute_family_growth(Inputs(spark, data_dir).sales), count
    )


def stock_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-family recommendations to increase stock, reduce orders or monitor cannibalization."""
    inputs = Inputs(spark, data_dir)
    pairs = cannibal_pairs(with_baseline(inputs.series))
    return dashboard.build_recommendations(
        dashboard.compute_family_growth(inputs.sales), pairs
    )
