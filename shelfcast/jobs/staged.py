"""Resumable pipeline from raw inputs to baseline metrics, checkpointed after each stage."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.baselines import fit_baselines
from shelfcast.models.linear import GradientDescent
from shelfcast.models.matrix import FEATURE_SOURCES, drop_warm_up, to_matrix
from shelfcast.operators.encoding import CategoryCodes
from shelfcast.operators.features import build_features
from shelfcast.operators.panel import panel_of
from shelfcast.operators.splits import Timeline
from shelfcast.sources import files
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.tables import (
    get_or_build,
    new_scratch_path,
    create_local_dataframe,
)

STAGES = (
    "build_sales_panel",
    "build_feature_table",
    "model_matrix",
    "train_baseline_models",
)


def run_stages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage: str = STAGES[-1],
) -> DataFrame:
    """Run the pipeline up to and including ``stage``, which defaults to the last one.

    Each stage reads the previous stage's output table. Its own output is reused if it is complete and was
    derived from the current build of that upstream table, so a restart resumes at the first unfinished stage
    and changed inputs invalidate all stages.
    """
    if stage not in STAGES:
        raise ValueError(f"Unknown stage '{stage}'; choose one of {', '.join(STAGES)}")
    inputs = Inputs(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "stages")
    upstream_df = None
    upstream_version = inputs.fingerprint(FEATURE_SOURCES)
    report = []
    for position, (name, step) in enumerate(
        zip(STAGES, _steps(inputs, output_dir), strict=True), 1
    ):
        table = get_or_build(
            spark,
            files.join_path(output_dir, name),
            partial(step, upstream_df),
            upstream_version,
        )
        report.append(
            (name, position, "reused" if table.reused else "built", table.rows.count())
        )
        if name == stage:
            break
        upstream_df = table.rows
        upstream_version = table.build_id
    return create_local_dataframe(
        spark, report, "stage string, position int, status string, row_count bigint"
    )


def _steps(inputs: Inputs, output_dir: str) -> list[Callable[[DataFrame], DataFrame]]:
    """Return one function per stage that builds its table from the previous stage's output."""
    codes_path = files.join_path(output_dir, "category_codes")

    def build_panel(_: None) -> DataFrame:
        return panel_of(inputs)

    def build_panel_features(panel: DataFrame) -> DataFrame:
        partition_options = {
            "hot_store_days": inputs.has_hot_store_day,
            "store_tasks": inputs.store_tasks,
        }
        return build_features(panel, holidays=inputs.holidays, **partition_options)

    def build_matrix(features: DataFrame) -> DataFrame:
        filtered_df = drop_warm_up(features)
        return to_matrix(filtered_df, CategoryCodes.fit(filtered_df).save(codes_path))

    def train_baselines(matrix: DataFrame) -> DataFrame:
        codes = CategoryCodes.load(inputs.spark, codes_path)
        model_dir = files.join_path(output_dir, "models")
        return fit_baselines(
            matrix, Timeline.of(matrix), codes, model_dir, GradientDescent()
        )

    return [build_panel, build_panel_features, build_matrix, train_baselines]
