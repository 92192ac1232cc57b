"""Tests for the linear models and the model-agnostic explainer against row-level NumPy references."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from shelfcast.keys import ROW_KEY
from shelfcast.models.linear import GradientDescent, Ridge, fit_expanding
from shelfcast.models.persistence import load_model, save_model
from shelfcast.models.sampled_shapley import explain_any_model
from shelfcast.models.stages import LinearScore, Standardizer, add_columns_stage
from tests.builders import day


@pytest.fixture(scope="module")
def planted():
    rng = np.random.default_rng(8)
    features = pd.DataFrame(rng.random((100, 3)), columns=["a", "b", "c"])
    return features.assign(
        label=features.to_numpy() @ [1.5, -2, 3] + rng.normal(0, 0.1, 100)
    )


@pytest.mark.parametrize(("l1", "l2"), [(0, 0), (5, 0), (0, 5), (5, 5)])
def test_gradient_descent_on_moments_matches_row_level_reference(
    spark, planted, l1, l2
):
    x = planted[["a", "b", "c"]].to_numpy()
    y = planted.label.to_numpy()
    weights, losses = np.zeros(3), []
    for _ in range(500):
        errors = x @ weights - y
        losses.append(np.mean(errors**2))
        weights = weights - 0.1 * (
            2 * errors @ x + l2 * weights + l1 * np.sign(weights)
        ) / len(y)

    estimator = GradientDescent(
        0.1, 500, l1, l2, standardize=False, features=["a", "b", "c"]
    )
    result = estimator.descend(
        estimator.measure(spark.createDataFrame(planted).repartition(3))
    )
    np.testing.assert_allclose(list(result.weights.values()), weights, rtol=1e-10)
    np.testing.assert_allclose(result.losses, losses, rtol=1e-10)


@pytest.mark.parametrize(
    "forecaster",
    [
        GradientDescent(0.2, 500, fit_intercept=True, features="abc"),
        Ridge({"x": "a", "y": "b + x", "z": "c"}, 0),
    ],
    ids=["descent", "ridge"],
)
def test_solvers_with_intercept_match_least_squares(spark, planted, forecaster):
    design_matrix = planted[["a", "b", "c"]].assign(constant=1.0).to_numpy()
    df = spark.createDataFrame(planted)
    scores = forecaster.fit(df).transform(df).toPandas().score
    np.testing.assert_allclose(
        scores,
        design_matrix @ np.linalg.lstsq(design_matrix, planted.label)[0],
        atol=1e-9,
    )


def test_expanding_window_fit_matches_independent_fits(spark, planted):
    df = spark.createDataFrame(planted.assign(constant=0.1))
    estimator = GradientDescent(features=["a", "b", "constant"])
    conditions = [F.col("a") < limit for limit in (0.3, 0.3, 0.6, 1)]
    for condition, model in zip(
        conditions, fit_expanding(estimator, df, conditions), strict=True
    ):
        reference_model = estimator.fit(df.where(condition))
        np.testing.assert_allclose(
            model.transform(df).toPandas(),
            reference_model.transform(df).toPandas(),
            rtol=1e-9,
        )


def test_fit_on_empty_data_and_transform_before_fit_raise(spark, planted):
    df = spark.createDataFrame(planted)
    with pytest.raises(ValueError, match="without rows"):
        GradientDescent(features=["a"]).fit(df.where("a < 0"))
    for unfitted_stage in (LinearScore(), Standardizer()):
        with pytest.raises(ValueError, match="has not been fitted"):
            unfitted_stage.transform(df)


def test_reloaded_model_reproduces_exact_scores_from_raw_features(
    spark, odd_training_data, tmp_path
):
    data = odd_training_data
    estimator = GradientDescent()
    model = estimator.fit(data.matrix)
    save_model(estimator, model, data.codes, str(tmp_path))
    expected = model.transform(data.matrix)
    actual = load_model(spark, str(tmp_path)).transform(data.features)
    assert sorted(actual.select(*ROW_KEY, "score").collect()) == sorted(
        expected.select(*ROW_KEY, "score").collect()
    )


def test_sampled_shapley_values_split_interaction_and_are_additive(spark, planted):
    samples = planted.assign(
        store_nbr=1, family="TEA", date=[day(n) for n in planted.index]
    )
    model = PipelineModel([add_columns_stage(score="a * b")])
    explanations = explain_any_model(
        model, spark.createDataFrame(samples), ["a", "b", "c"]
    ).toPandas()
    contributions = explanations.pivot(
        index="date", columns="feature", values="contribution"
    )

    a = samples.a
    b = samples.b
    background = samples[:50]
    base_value = (background.a * background.b).mean()
    exact_shapley_a = (
        a * background.b.mean() - base_value + a * b - b * background.a.mean()
    ) / 2
    np.testing.assert_allclose(explanations.base_value, base_value)
    np.testing.assert_allclose(
        contributions.sum(axis=1), a * b - base_value, atol=1e-12
    )
    np.testing.assert_allclose(contributions.a, exact_shapley_a, atol=0.05)
    np.testing.assert_allclose(contributions.c, 0, atol=1e-12)
