"""Model-agnostic Shapley values, estimated by permutation sampling (Štrumbelj and Kononenko, 2014)."""

import json
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.skew import repartition_for_compute
from shelfcast.keys import ROW_KEY
from shelfcast.models.matrix import FEATURES
from shelfcast.models.stages import Batch, make_batch_scorer
from shelfcast.operators.sampling import SEED

_STEP_TYPE = "array<struct<background: array<double>, revealed: int, upcoming: int>>"


def explain_any_model(
    model: Transformer,
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    output: str = "score",
    background_rows: int = 50,
    seed: int = SEED,
) -> DataFrame:
    """Return one row per input row and feature, with its ``contribution`` to the model's ``output``.

    The background set is the first rows in key order. Starting from each background row, the explained row's
    features are unmasked in a random permutation, and each change in output is attributed to the feature just
    unmasked. Contributions therefore always sum to ``score - base_value``, and are exact for additive models.

    A row's permutation steps are scored and aggregated within its partition, so they are never shuffled. Models that
    support in-task batch scoring evaluate one step for many rows at a time. Other models get one row per step.
    """
    background = df.orderBy(*ROW_KEY).select(*features).take(background_rows)
    steps = list(_permutation_steps(background, seed))
    repartitioned = repartition_for_compute(df, ROW_KEY)
    if scorer := make_batch_scorer(model, features, output):
        attributions = _attribute_in_batches(
            scorer, repartitioned, features, steps, len(background)
        )
    else:
        attributions = _attribute_with_transform(
            model, output, repartitioned, features, steps, len(background)
        )
    per_feature = F.inline(
        F.arrays_zip(F.lit(list(features)).alias("feature"), "contribution")
    )
    return attributions.select(*ROW_KEY, per_feature, "base_value", "score")


def _attribute_in_batches(
    scorer: Callable[[Batch], np.ndarray],
    df: DataFrame,
    features: Sequence[str],
    steps: list[dict],
    n_permutations: int,
) -> DataFrame:
    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (
                batch["values"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, len(features))
                .T.copy()
            )
            contribution_sums, (base_sums, scores) = np.zeros_like(values), np.zeros(
                (2, batch.num_rows)
            )
            for step in steps:
                masked = (
                    actual if baseline is None else baseline
                    for actual, baseline in zip(values, step["background"])
                )
                scores[:] = scorer(dict(zip(features, masked)))
                if step["revealed"] >= 0:
                    contribution_sums[step["revealed"]] += scores
                else:
                    base_sums += scores
                if step["upcoming"] >= 0:
                    contribution_sums[step["upcoming"]] -= scores
            offsets = np.arange(
                0, contribution_sums.size + 1, len(features), dtype=np.int32
            )
            contributions = pa.ListArray.from_arrays(
                offsets, contribution_sums.T.ravel() / n_permutations
            )
            attributions = {
                "contribution": contributions,
                "base_value": base_sums / n_permutations,
                "score": scores,
            }
            yield pa.record_batch(
                {name: batch[name] for name in ROW_KEY} | attributions
            )

    schema = f"{df.select(*ROW_KEY).schema.toDDL()}, contribution array<double>, base_value double, score double"
    return df.select(
        *ROW_KEY, F.array(*features).cast("array<double>").alias("values")
    ).mapInArrow(explain_batches, schema)


def _attribute_with_transform(
    model: Transformer,
    output: str,
    df: DataFrame,
    features: Sequence[str],
    steps: list[dict],
    n_permutations: int,
) -> DataFrame:
    # A key column may also be a feature, so alias the key of the explained row.
    key_aliases = {f"explained_{name}": name for name in ROW_KEY}
    masked = df.select(
        "*", F.inline(F.from_json(F.lit(json.dumps(steps)), _STEP_TYPE))
    ).selectExpr(
        *[f"{name} AS {alias}" for alias, name in key_aliases.items()],
        *[
            f"coalesce(background[{index}], `{name}`) AS `{name}`"
            for index, name in enumerate(features)
        ],
        "revealed",
        "upcoming",
    )

    def mean_output_sql(condition: str) -> str:
        return f"sum(if({condition}, `{output}`, 0)) / {n_permutations}"

    contribution_exprs = [
        f"sum(if(revealed = {index}, `{output}`, if(upcoming = {index}, -`{output}`, 0))) / {n_permutations}"
        for index in range(len(features))
    ]
    return (
        model.transform(masked)
        .groupBy(*key_aliases)
        .agg(
            F.array(*map(F.expr, contribution_exprs)).alias("contribution"),
            F.expr(mean_output_sql("revealed = -1")).alias("base_value"),
            F.max(F.when(F.col("upcoming") == -1, F.col(output))).alias("score"),
        )
        .withColumnsRenamed(key_aliases)
    )


def _permutation_steps(
    background: Sequence[Sequence[float]], seed: int
) -> Iterator[dict]:
    """Yield each step's remaining background values, the feature just unmasked and the next one (-1 if none).

    Every second permutation reverses the previous one (antithetic sampling), which cancels much of the sampling error.
    """
    rng = np.random.default_rng(seed)
    permutation: list[int] = []
    for index, background_row in enumerate(background):
        permutation = (
            permutation[::-1]
            if index % 2
            else rng.permutation(len(background_row)).tolist()
        )
        remaining: list[float | None] = [float(value) for value in background_row]
        for revealed, upcoming in zip([-1, *permutation], [*permutation, -1]):
            if revealed >= 0:
                remaining[revealed] = None
            yield {
                "background": list(remaining),
                "revealed": revealed,
                "upcoming": upcoming,
            }
