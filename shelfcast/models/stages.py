"""Fitted Spark ML stages and the common forecaster interface."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from operator import add
from typing import Protocol

import numpy as np
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.moments import Moments

# A columnar batch of rows. A scalar represents a constant column.
Batch = dict[str, np.ndarray | float]


class Forecaster(Protocol):
    """A model configuration. Fitting returns a standard ``PipelineModel`` that can be saved and loaded.

    The fitted model's ``transform`` adds ``prediction`` in sales units and, for log sales models, the raw ``score``.
    """

    def fit(self, train: DataFrame) -> PipelineModel:
        """Fit on rows of the model matrix."""


def to_training_examples(
    df: DataFrame, features: Sequence[str], label: Column
) -> DataFrame:
    """Select ``features`` vectors and ``label``. Not materialized, since Spark ML estimators cache their input."""
    return df.select(
        array_to_vector(F.array(*features)).alias("features"), label.alias("label")
    )


def add_columns_stage(**expressions: str) -> SQLTransformer:
    """Build a stage that adds columns from SQL expressions."""
    columns = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__")


def add_columns_isolated_stage(expressions: Mapping[str, str]) -> SQLTransformer:
    """Like ``add_columns_stage``, but in its own codegen stage, since the JVM won't JIT-compile oversized methods.

    Coalescing to more partitions than exist moves no data, but forces a whole-stage codegen boundary.
    """
    statement = add_columns_stage(**expressions).getStatement()
    return SQLTransformer(
        statement=statement.replace(
            "__THIS__", "(SELECT /*+ COALESCE(10000000) */ * FROM __THIS__)"
        )
    )


def sales_units_stage() -> SQLTransformer:
    """Build the stage that converts a log sales ``score`` to a ``prediction``, without clipping."""
    return add_columns_stage(prediction="expm1(score)")


class _FittedStage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A stage that keeps all its state in params, which Spark ML serializes to JSON at full precision."""

    columns = Param(
        Params._dummy(), "columns", "input columns", TypeConverters.toListString
    )

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def _fitted(self, *params: Param) -> list:
        if not all(map(self.isSet, params)):
            raise ValueError(f"This {type(self).__name__} has not been fitted")
        return [self.getOrDefault(param) for param in params]


class Standardizer(_FittedStage):
    """Adds ``<column>_scaled``, the z-score based on the training mean and population standard deviation.

    Spark ML's built-in scaler works on vectors and divides by the sample standard deviation.
    """

    means = Param(
        Params._dummy(), "means", "training means", TypeConverters.toListFloat
    )
    scales = Param(
        Params._dummy(),
        "scales",
        "training deviations, 1 if constant",
        TypeConverters.toListFloat,
    )

    @classmethod
    def from_moments(cls, moments: Moments) -> "Standardizer":
        """Create a scaler from precomputed ``moments``."""
        return cls(
            columns=moments.columns,
            means=moments.mean.tolist(),
            scales=moments.scale.tolist(),
        )

    @property
    def statistics(self) -> list[tuple[str, float, float]]:
        """The ``(name, mean, scale)`` of each input column."""
        return list(zip(*self._fitted(self.columns, self.means, self.scales)))

    @property
    def outputs(self) -> list[str]:
        """The output column names."""
        return [f"{name}_scaled" for name, _, _ in self.statistics]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaled = [
            f"(`{name}` - {_double_literal(mean)}) / {_double_literal(scale)}"
            for name, mean, scale in self.statistics
        ]
        return dataset.withColumns(dict(zip(self.outputs, map(F.expr, scaled))))

    def on_batches(self) -> Callable[[Batch], Batch]:
        """Return a function that computes this stage's output columns for a batch."""
        output_stats = list(zip(self.outputs, self.statistics))
        return lambda batch: {
            output: (batch[name] - mean) / scale
            for output, (name, mean, scale) in output_stats
        }


class LinearScore(_FittedStage):
    """Adds a weighted sum of scalar columns, named ``score`` by default. Runs within whole-stage codegen."""

    weights = Param(
        Params._dummy(), "weights", "one weight per column", TypeConverters.toListFloat
    )
    intercept = Param(
        Params._dummy(), "intercept", "constant term", TypeConverters.toFloat
    )
    output = Param(Params._dummy(), "output", "column to add", TypeConverters.toString)

    def __init__(self, output: str = "score", **params):
        super().__init__(output=output, **params)

    @property
    def outputs(self) -> list[str]:
        """The output column name, as a single-element list."""
        return self._fitted(self.output)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns, weights, intercept, output = self._fitted(
            self.columns, self.weights, self.intercept, self.output
        )
        terms = [
            f"`{name}` * {_double_literal(weight)}"
            for name, weight in zip(columns, weights, strict=True)
        ]
        return dataset.withColumn(
            output, F.expr(" + ".join([_double_literal(intercept), *terms]))
        )

    def on_batches(self) -> Callable[[Batch], Batch]:
        """Return a function that computes this stage's output column for a batch."""
        columns, weights, intercept, output = self._fitted(
            self.columns, self.weights, self.intercept, self.output
        )
        terms = list(zip(columns, weights, strict=True))
        return lambda batch: {
            output: reduce(
                add, (batch[name] * weight for name, weight in terms), intercept
            )
        }


def make_batch_scorer(
    model: Transformer, inputs: Sequence[str], output: str
) -> Callable[[Batch], np.ndarray] | None:
    """Return a function mapping a batch of ``inputs`` to ``output``, or None if the stages can't run inside a task."""
    available_cols = set(inputs)
    steps = []
    to_units_sql = sales_units_stage().getStatement()
    for stage in model.stages if isinstance(model, PipelineModel) else [model]:
        if (
            output in available_cols
            and isinstance(stage, SQLTransformer)
            and stage.getStatement() == to_units_sql
        ):
            continue
        if not hasattr(stage, "on_batches") or not available_cols.issuperset(
            stage.getOrDefault("columns")
        ):
            return None
        available_cols.update(stage.outputs)
        steps.append(stage.on_batches())
    return partial(_score_batch, steps, output) if output in available_cols else None


def _score_batch(
    steps: Sequence[Callable[[Batch], Batch]], output: str, batch: Batch
) -> np.ndarray:
    for step in steps:
        batch = batch | step(batch)
    return batch[output]


def _double_literal(number: float) -> str:
    return f"double('{number!r}')"
