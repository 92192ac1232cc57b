"""Forecast expected demand and demand quantiles under a promotion plan."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arithmetic import flag, clip_negative, null_to_zero
from shelfcast.models.demand import as_effects, rounded_error
from shelfcast.models.horizon import HORIZON_MODEL
from shelfcast.models.linear import Ridge
from shelfcast.operators.cross_effects import with_rival_sums
from shelfcast.operators.promotions import is_promoted

PLAN_MODEL = Ridge(
    {**HORIZON_MODEL.terms, **as_effects({"rivals": "log1p(rivals_promoted)"})}
)

# Errors are bucketed by log forecast in steps of 0.5, and each bucket is summarized by evenly spaced quantiles.
_POOLS, _QUANTILES = 25, 100


def with_rival_promotions(df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add or replace ``rivals_promoted``, the number of the row's rivals in ``pairs`` on promotion that day."""
    with_counts = with_rival_sums(df, pairs, flag(is_promoted()))
    return with_counts.withColumn("rivals_promoted", F.col("rival_sum")).drop(
        "rival_sum"
    )


@dataclass(frozen=True)
class PlanDemand:
    """A log sales model, its bias correction factor for mean sales, and its error quantiles per forecast bucket."""

    model: PipelineModel
    to_mean: float
    errors: list[float]

    @classmethod
    def fit(cls, history: DataFrame) -> "PlanDemand":
        """Fit in two passes on labelled ``block_features`` rows that include ``rivals_promoted``."""
        model = PLAN_MODEL.fit(history)
        probabilities = [(index + 0.5) / _QUANTILES for index in range(_QUANTILES)]
        histogram = (
            model.transform(history)
            .groupBy(_score_bucket().alias("pool"), rounded_error().alias("error"))
            .agg(
                F.count("*").alias("rows"),
                F.sum(clip_negative("sales")).alias("sold"),
                F.sum("prediction").alias("predicted"),
            )
        )
        summary = histogram.rollup("pool").agg(
            F.sum("rows").alias("n"),
            F.percentile("error", probabilities, F.col("rows")).alias("errors"),
            F.try_divide(F.sum("sold"), F.sum("predicted")).alias("to_mean"),
        )
        buckets = {
            row.pool: row
            for row in summary.collect()
            if row.pool is None or row.n >= _QUANTILES
        }
        errors = [
            error
            for bucket in range(_POOLS)
            for error in buckets.get(bucket, buckets[None]).errors
        ]
        return cls(model, buckets[None].to_mean or 1.0, errors)

    def with_demand(self, df: DataFrame, name: str) -> DataFrame:
        """Add or replace the log forecast ``score``, and add the expected sales as ``name``."""
        base = df.drop("score")
        return self.model.transform(base).select(
            *base.columns, "score", (self.to_mean * F.col("prediction")).alias(name)
        )

    def quantile(self, probability: Column) -> Column:
        """Return the sales quantile at ``probability`` for ``with_demand`` rows, or null if ``probability`` is null."""
        index = (
            F.when(probability >= 1, _QUANTILES - 1)
            .otherwise(F.floor(probability * _QUANTILES))
            .cast("int")
        )
        errors = F.expr(f"array({', '.join(f'{error!r}D' for error in self.errors)})")
        return clip_negative(
            F.expm1(
                F.col("score") + F.get(errors, _score_bucket() * _QUANTILES + index)
            )
        )


def _score_bucket() -> Column:
    return F.least(F.floor(2 * clip_negative("score")), F.lit(_POOLS - 1)).cast("int")
