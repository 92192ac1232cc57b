"""Jobs that forecast future sales and backtest periodic retraining."""

import datetime as dt
import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions import metrics
from shelfcast.functions.joins import union_all
from shelfcast.functions.windows import WEEK
from shelfcast.keys import ROW_KEY
from shelfcast.models.demand import LOG_LINEAR
from shelfcast.models.horizon import (
    LATEST_BLOCK,
    REQUESTED_BLOCK,
    block_features,
    forecast_blocks,
)
from shelfcast.models.linear import fit_expanding
from shelfcast.models.matrix import TrainingData
from shelfcast.models.persistence import save_stage
from shelfcast.models.stages import Forecaster
from shelfcast.operators.naive import forecast_seasonal_naive
from shelfcast.operators.sampling import SEED
from shelfcast.sources import files
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.tables import new_scratch_path, write_forecast_csv, write_table


def naive_horizon_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast all requested days by repeating each series' last week, and write the forecasts as CSV."""
    inputs = Inputs(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "forecast")
    forecasts = forecast_seasonal_naive(inputs.sales, inputs.future_days)
    stored_df = write_table(forecasts, files.join_path(output_dir, "naive_forecasts"))
    write_forecast_csv(stored_df, files.join_path(output_dir, "naive_forecasts_csv"))
    return stored_df


def forecast_future_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast all requested days with a global model, and backtest the method on the last 16 days of sales.

    Saves the model and writes the future forecasts as CSV.
    """
    inputs = Inputs(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "forecast")
    sales = inputs.sales if inputs.has_hot_series else inputs.as_stored("daily_sales")
    features = block_features(sales, inputs.future_days, inputs.stores, inputs.holidays)
    backtest, future = forecast_blocks(features, [LATEST_BLOCK, REQUESTED_BLOCK])
    stages = {"future": future, "backtest": backtest}
    forecasts = union_all(
        stage.forecasts.select(F.lit(name).alias("stage"), "*")
        for name, stage in stages.items()
    )
    stored_df = write_table(forecasts, files.join_path(output_dir, "forecasts"))
    write_forecast_csv(
        stored_df.filter(F.col("stage") == "future"),
        files.join_path(output_dir, "forecasts_csv"),
    )
    save_stage(spark, future.model, files.join_path(output_dir, "horizon_model"))
    return stored_df


def weekly_retrain_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weeks: int = 4,
    forecaster: Forecaster = LOG_LINEAR,
) -> DataFrame:
    """Run a walk-forward backtest over the last ``weeks`` weeks, logging each weekly refit to ``refits``."""
    output_dir = output_dir or new_scratch_path(spark, "retraining")
    data = TrainingData.prepare(Inputs(spark, data_dir), output_dir)
    end_dates = {
        week: data.timeline.last - dt.timedelta(weeks=weeks - week)
        for week in range(1, weeks + 1)
    }
    nonempty_weeks = [
        week
        for week, end in end_dates.items()
        if data.timeline.between(end - dt.timedelta(WEEK - 1), end).n_rows
    ]
    splits = [data.timeline.holdout(WEEK, end_dates[week]) for week in nonempty_weeks]
    models = fit_expanding(
        forecaster, data.matrix, [split.train.condition for split in splits]
    )

    weekly_predictions = [
        model.transform(data.matrix.filter(split.test.condition)).select(
            *ROW_KEY,
            F.lit(week).alias("week"),
            F.lit(split.train.n_rows).cast("long").alias("n_train"),
            F.lit(split.train.last).alias("trained_through"),
            "sales",
            "prediction",
        )
        for week, split, model in zip(nonempty_weeks, splits, models)
    ]
    predictions = write_table(
        union_all(weekly_predictions), files.join_path(output_dir, "replay")
    )
    refits = predictions.groupBy("week", "n_train", "trained_through").agg(
        F.lit(json.dumps(asdict(forecaster))).alias("params"),
        F.lit(getattr(forecaster, "seed", SEED)).alias("seed"),
        *metrics.headline_metrics(),
    )
    write_table(refits, files.join_path(output_dir, "refits"))
    return predictions
