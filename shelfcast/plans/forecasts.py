"""Seasonal naive forecast queries: accuracy, error costs and stock quantities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.joins import union_all
from shelfcast.functions.windows import WEEK, YEAR, lag_days, trailing_mean
from shelfcast.keys import ROW_KEY, SERIES_KEY
from shelfcast.operators import accuracy, inventory
from shelfcast.operators.influences import store_type_label
from shelfcast.operators.naive import (
    recent_naive_forecasts,
    forecast_seasonal_naive,
    with_seasonal_naive,
)
from shelfcast.operators.panel import with_stores
from shelfcast.operators.splits import (
    MODEL_HOLDOUT_DAYS,
    latest_date,
    filter_with_lookback,
    is_within_last_days,
)
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.tables import create_local_dataframe


def seasonal_naive_forecast(
    spark: SparkSession, data_dir: str, period: int = WEEK
) -> DataFrame:
    """Return three forecasts per row: its series' sales lagged by ``period`` days, one year and ``period`` rows."""
    return (
        Inputs(spark, data_dir)
        .series.select(*ROW_KEY, "sales")
        .transform(with_seasonal_naive, period)
        .transform(with_seasonal_naive, YEAR, name="prediction_yearly")
        .transform(
            with_seasonal_naive, period, rows_by="date", name="prediction_by_rows"
        )
        .fillna({"prediction_by_rows": 0.0})
    )


def forecast_metrics_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five accuracy metrics for the weekly naive forecast: overall, per family and per store type."""
    inputs = Inputs(spark, data_dir)
    dimensions = {
        "all": F.lit("all"),
        "family": F.col("family"),
        "store_type": store_type_label(),
    }
    return accuracy.accuracy_by_group(
        with_stores(with_seasonal_naive(inputs.series), inputs.stores), dimensions
    )


def residual_bias_by_series(
    spark: SparkSession, data_dir: str, days: int = MODEL_HOLDOUT_DAYS
) -> DataFrame:
    """Measure the weekly naive forecast's bias per series over the holdout period."""
    sales = Inputs(spark, data_dir).sales
    return accuracy.residual_bias(
        recent_naive_forecasts(sales, days, latest_date(sales))
    )


def residuals_by_forecast_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the weekly naive forecast's residuals, binned by forecast magnitude."""
    return accuracy.residuals_by_level(
        with_seasonal_naive(Inputs(spark, data_dir).series)
    )


def model_leaderboard(
    spark: SparkSession, data_dir: str, days: int = MODEL_HOLDOUT_DAYS
) -> DataFrame:
    """Rank three rule-based forecasts on the holdout period and flag biased ones. All three are always listed."""
    sales = Inputs(spark, data_dir).sales
    forecast_exprs = {
        "naive_7d": lag_days("sales", WEEK),
        "naive_365d": lag_days("sales", YEAR),
        "mean_28": trailing_mean("sales", 28),
    }
    start = F.date_sub(latest_date(sales), days - 1)
    in_prior_year_window = F.col("date").between(
        F.date_sub(start, YEAR), F.date_sub(start, YEAR - days)
    )
    holdout = (
        filter_with_lookback(sales, start, 28, also=in_prior_year_window)
        .withColumns(forecast_exprs)
        .filter(F.col("date") >= start)
    )
    predictions = holdout.unpivot(
        "sales", list(forecast_exprs), "model", "prediction"
    ).fillna({"prediction": 0.0})
    model_names_df = create_local_dataframe(spark, zip(forecast_exprs), "model string")
    return accuracy.leaderboard(union_all([predictions, model_names_df]))


def top_series_fit(
    spark: SparkSession, data_dir: str, count: int = 5, days: int = MODEL_HOLDOUT_DAYS
) -> DataFrame:
    """Compare actual and predicted sales over the holdout period for the highest-volume series."""
    sales = Inputs(spark, data_dir).sales
    max_date = latest_date(sales)
    top_series = accuracy.largest_series(
        sales, count, is_within_last_days(days, max_date)
    )
    predictions = accuracy.with_residual(
        recent_naive_forecasts(sales.join(top_series, SERIES_KEY), days, max_date)
    )
    return predictions.select(
        *ROW_KEY, "series_rank", "total_sales", "sales", "prediction", "residual"
    )


def forecast_error_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each family's forecast error cost, using separate unit costs for overstock and lost sales."""
    inputs = Inputs(spark, data_dir)
    return inventory.compute_error_costs(
        with_seasonal_naive(inputs.series), inputs.margins
    )


def stock_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stock quantity that maximizes expected profit for each store, family and future day."""
    inputs = Inputs(spark, data_dir)
    forecasts = forecast_seasonal_naive(inputs.sales, inputs.future_days)
    return inventory.compute_stock_quantities(
        forecasts, with_seasonal_naive(inputs.series), inputs.margins
    )
