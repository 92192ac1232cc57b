"""Baseline forecasters: seasonal naive models and linear models of log sales.

The squared-error gradient depends on the data only through its means and covariances. Spark computes those
in one pass, after which neither full-batch gradient descent nor a closed-form solution needs another scan.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession

from shelfcast.functions.moments import Moments
from shelfcast.functions.windows import SERIES_ORDER_SQL
from shelfcast.models.matrix import FEATURES
from shelfcast.models.stages import (
    Forecaster,
    LinearScore,
    Standardizer,
    add_columns_stage,
    add_columns_isolated_stage,
    sales_units_stage,
)
from shelfcast.session import map_concurrently
from shelfcast.sources.tables import create_local_dataframe


@dataclass(frozen=True)
class SeasonalNaive:
    """Predicts the ``period``-row sales lag that is precomputed in the model matrix."""

    period: int = 7

    def fit(self, train: DataFrame) -> PipelineModel:
        """Build the prediction pipeline. No training is needed."""
        return PipelineModel(
            [add_columns_stage(prediction=f"sales_lag_{self.period}d")]
        )


@dataclass(frozen=True)
class RowShiftNaive:
    """Predicts each series' sales lagged by ``period`` rows within the scored DataFrame, defaulting to 0."""

    period: int = 7

    def fit(self, train: DataFrame) -> PipelineModel:
        """Build the prediction pipeline. No training is needed."""
        lagged_sales = f"lag(sales, {self.period:d}) OVER ({SERIES_ORDER_SQL})"
        return PipelineModel(
            [add_columns_stage(prediction=f"coalesce({lagged_sales}, 0)")]
        )


class MomentForecaster(ABC):
    """A forecaster fitted from moments alone. Moments of disjoint sets of rows can be merged by addition."""

    @abstractmethod
    def measure(self, train: DataFrame) -> Moments:
        """Compute the moments of the training data in one pass."""

    @abstractmethod
    def solve(self, moments: Moments) -> PipelineModel:
        """Fit the model from precomputed moments."""

    def fit(self, train: DataFrame) -> PipelineModel:
        """Fit a model that predicts ``label``. Fails on empty input."""
        return self.solve(self.measure(train))


class GradientDescentResult(NamedTuple):
    """A fitted model, its feature weights, and the mean squared error before each step."""

    model: PipelineModel
    weights: dict[str, float]
    losses: list[float]

    def loss_curve(self, spark: SparkSession) -> DataFrame:
        """Return the loss per ``iteration``, numbered from 1."""
        return create_local_dataframe(
            spark, enumerate(self.losses, 1), "iteration int, loss double"
        )


@dataclass(frozen=True)
class GradientDescent(MomentForecaster):
    """Linear regression by full-batch gradient descent, with weights initialized to zero.

    For m rows, a step subtracts ``learning_rate * (2 X'(Xw - y) + l2 w + l1 sign(w)) / m``. Without
    ``fit_intercept``, standardized features force the mean score to 0, far below typical log sales.
    """

    learning_rate: float = 0.01
    steps: int = 50
    l1: float = 0.0
    l2: float = 0.0
    fit_intercept: bool = False
    standardize: bool = True
    features: Sequence[str] = FEATURES

    def measure(self, train: DataFrame) -> Moments:
        return Moments.of(train, [*self.features, "label"])

    def solve(self, moments: Moments) -> PipelineModel:
        return self.descend(moments).model

    def descend(self, moments: Moments) -> GradientDescentResult:
        """Run gradient descent on moments from ``measure``, reusable for any learning rate, step count or penalty."""
        n_features = len(self.features)
        scaler = Standardizer.from_moments(moments.select(self.features))
        mean = moments.mean.copy()
        scale = np.ones(n_features + 1)
        if self.standardize:
            mean[:n_features], scale[:n_features] = 0, moments.scale[:n_features]
        second_moments = moments.covariance / np.outer(scale, scale)
        if not self.fit_intercept:
            second_moments += np.outer(mean, mean)
        gram = second_moments[:n_features, :n_features]
        xty = second_moments[:n_features, n_features]
        yty = second_moments[n_features, n_features]

        weights, losses = np.zeros(n_features), []
        for _ in range(self.steps):
            half_gradient = gram @ weights - xty
            losses.append(float(weights @ (half_gradient - xty) + yty))
            penalty_gradient = (
                self.l2 * weights + self.l1 * np.sign(weights)
            ) / moments.n
            weights = weights - self.learning_rate * (
                2 * half_gradient + penalty_gradient
            )

        score = LinearScore(
            columns=scaler.outputs if self.standardize else self.features,
            weights=weights.tolist(),
            intercept=(
                float(mean[n_features] - mean[:n_features] @ weights)
                if self.fit_intercept
                else 0.0
            ),
        )
        stages = (
            [scaler, score, sales_units_stage()]
            if self.standardize
            else [score, sales_units_stage()]
        )
        return GradientDescentResult(
            PipelineModel(stages), dict(zip(self.features, weights.tolist())), losses
        )


@dataclass(frozen=True)
class Ridge(MomentForecaster):
    """Ridge regression of ``label`` on named SQL ``terms``, solved in closed form after one pass.

    A term may reference earlier terms. ``penalty`` applies to the standardized terms and is independent of the
    row count.
    """

    terms: Mapping[str, str]
    penalty: float = 1e-4

    def measure(self, train: DataFrame) -> Moments:
        return Moments.of(
            add_columns_isolated_stage(self.terms).transform(train),
            [*self.terms, "label"],
        )

    def solve(self, moments: Moments) -> PipelineModel:
        names = list(self.terms)
        scale = moments.scale[:-1]
        correlations = moments.covariance[:-1, :-1] / np.outer(scale, scale)
        penalized = correlations + self.penalty * np.eye(len(names))
        weights = (
            np.linalg.solve(penalized, moments.covariance[:-1, -1] / scale) / scale
        )
        intercept = float(moments.mean[-1] - moments.mean[:-1] @ weights)
        score = LinearScore(
            columns=names, weights=weights.tolist(), intercept=intercept
        )
        return PipelineModel(
            [
                add_columns_isolated_stage(self.terms),
                score,
                add_columns_stage(prediction="greatest(expm1(score), 0)"),
            ]
        )


def fit_expanding(
    forecaster: Forecaster, df: DataFrame, conditions: Sequence[Column]
) -> list[PipelineModel]:
    """Fit one model per expanding window. Each condition must select a superset of the previous one's rows.

    The fits run concurrently, and a ``MomentForecaster`` aggregates each row only once.
    """
    spark = df.sparkSession
    if not isinstance(forecaster, MomentForecaster):
        return map_concurrently(spark, forecaster.fit, map(df.where, conditions))
    incremental_filters = [
        conditions[0],
        *(current & ~previous for previous, current in pairwise(conditions)),
    ]
    partial_moments = map_concurrently(
        spark, forecaster.measure, map(df.where, incremental_filters)
    )
    return [forecaster.solve(moments) for moments in accumulate(partial_moments)]
