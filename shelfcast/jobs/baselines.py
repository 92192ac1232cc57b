"""Jobs that train the baseline models: seasonal naive and gradient-descent linear regression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions import metrics
from shelfcast.functions.joins import union_all
from shelfcast.keys import ROW_KEY
from shelfcast.models.linear import GradientDescent, RowShiftNaive
from shelfcast.models.matrix import TrainingData
from shelfcast.models.persistence import load_model, save_model
from shelfcast.models.validation import predictions_by_model, split_sizes
from shelfcast.operators.encoding import CategoryCodes
from shelfcast.operators.splits import (
    BASELINE_HOLDOUT_DAYS,
    Timeline,
    filter_with_lookback,
)
from shelfcast.session import run_concurrently
from shelfcast.sources import files
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.tables import new_scratch_path, write_table


def train_baseline_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fit_intercept: bool = False,
) -> DataFrame:
    """Fit, save and evaluate both baselines with a 15-day holdout, reusing features cached in ``output_dir``."""
    output_dir = output_dir or new_scratch_path(spark, "baselines")
    data = TrainingData.prepare(Inputs(spark, data_dir), output_dir)
    linear = GradientDescent(fit_intercept=fit_intercept)
    metrics_df = fit_baselines(
        data.matrix, data.timeline, data.codes, output_dir, linear
    )
    return write_table(metrics_df, files.join_path(output_dir, "baseline_metrics"))


def fit_baselines(
    matrix: DataFrame,
    timeline: Timeline,
    codes: CategoryCodes,
    model_dir: str,
    linear: GradientDescent,
) -> DataFrame:
    """Fit and save both baselines, write the linear model's loss curve, and return the holdout metrics."""
    spark = matrix.sparkSession
    split = timeline.holdout(BASELINE_HOLDOUT_DAYS)
    train_df = matrix.filter(split.train.condition)
    naive = RowShiftNaive()
    gd_result = linear.descend(linear.measure(train_df))
    models = {"seasonal_naive": naive.fit(train_df), "gd_linear": gd_result.model}
    run_concurrently(
        spark,
        lambda: save_model(
            naive,
            models["seasonal_naive"],
            codes,
            files.join_path(model_dir, "seasonal_naive"),
        ),
        lambda: save_model(
            linear, models["gd_linear"], codes, files.join_path(model_dir, "gd_linear")
        ),
        lambda: write_table(
            gd_result.loss_curve(spark), files.join_path(model_dir, "training_loss")
        ),
    )
    # The naive model's lag crosses the split boundary, so include the rows just before the holdout.
    naive_input_df = filter_with_lookback(
        matrix.select(*ROW_KEY, "sales"), F.lit(split.test.first), naive.period
    )
    model_inputs = {"seasonal_naive": naive_input_df, "gd_linear": matrix}
    scored_df = union_all(
        predictions_by_model({name: models[name]}, model_inputs[name])
        for name in models
    )
    return (
        scored_df.filter(split.test.condition)
        .groupBy("model")
        .agg(*split_sizes(split), *metrics.headline_metrics())
    )


def gd_linear_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the linear baseline with its scaler, then reload it and score the 15-day holdout."""
    data = TrainingData.prepare(Inputs(spark, data_dir), output_dir)
    train_df, holdout_df = data.holdout(BASELINE_HOLDOUT_DAYS)
    linear = GradientDescent()
    model_dir = files.join_path(
        output_dir or new_scratch_path(spark, "baselines"), "gd_linear"
    )
    save_model(linear, linear.fit(train_df), data.codes, model_dir)
    return (
        load_model(spark, model_dir)
        .model.transform(holdout_df)
        .select(*ROW_KEY, "sales", "score", "prediction")
    )
