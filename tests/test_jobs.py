"""Tests for batch job outputs, idempotency and recovery after an interruption."""

import json
import os
import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from shelfcast.jobs import baselines, corrections, corrections_sql, preparation, reports
from shelfcast.jobs.baselines_sql import BASELINE_METRICS
from shelfcast.jobs.staged import STAGES, run_stages
from shelfcast.keys import ROW_KEY
from shelfcast.models.persistence import load_model
from shelfcast.models.stages import Standardizer
from shelfcast.operators.features import with_sales_history
from shelfcast.plans import exploration, forecasts
from shelfcast.plans.features_sql import MODEL_MATRIX
from shelfcast.sources.schemas import SchemaError
from shelfcast.sources.tables import create_local_dataframe
from tests.builders import copy_inputs_with_changes, read_input
from tests.comparison import assert_matches_sql, assert_same_rows


def test_sales_panel_is_written_sorted_with_report(spark, odd_dir, tmp_path):
    for _ in range(2):
        preparation.build_sales_panel(spark, odd_dir, str(tmp_path))
    panel = pd.concat(map(pd.read_parquet, sorted(tmp_path.glob("panel/*.parquet"))))
    report = json.loads((tmp_path / "panel_report.json").read_text())
    assert panel[ROW_KEY].values.tolist() == sorted(
        read_input(odd_dir)[ROW_KEY].values.tolist()
    )
    assert (report["rows"], report["nulls"]["transactions"]) == (
        len(panel),
        panel.transactions.isna().sum(),
    )


def test_sales_panel_rejects_duplicate_store_keys(spark, odd_dir, tmp_path):
    invalid_dir = copy_inputs_with_changes(
        odd_dir, tmp_path / "inputs", stores=lambda row: {"store_nbr": 1}
    )
    with pytest.raises(ValueError, match="repeats a key"):
        preparation.build_sales_panel(spark, invalid_dir)


def test_downcasting_preserves_integer_values_and_excluded_columns(
    spark, odd_dir, tmp_path
):
    preparation.narrow_column_types(spark, odd_dir, str(tmp_path), exclude=["sales"])
    panel = pd.read_parquet(tmp_path / "narrow_panel")
    dtypes = panel.dtypes[
        ["id", "store_nbr", "is_national_holiday", "dcoilwtico", "sales"]
    ]
    assert list(dtypes) == ["int64", "int32", "int16", "float32", "float64"]
    assert (
        len(panel.merge(read_input(odd_dir))) == len(panel) == len(read_input(odd_dir))
    )


def test_category_encoding_round_trips(spark, odd_dir, tmp_path):
    codes = preparation.encode_categories(spark, odd_dir, str(tmp_path)).where(
        "column_name = 'family'"
    )
    encoded = pd.read_parquet(tmp_path / "encoded_sales").set_index("id")
    decoded = encoded.family.map(dict(codes.select("code", "value").collect()))
    assert decoded.to_dict() == read_input(odd_dir).set_index("id").family.to_dict()


def test_standardized_training_features_have_zero_mean(spark, odd_dir, tmp_path):
    preparation.standardize_features(spark, odd_dir, str(tmp_path))
    scaler = Standardizer.load(str(tmp_path / "scaler"))
    standardized = pd.read_parquet(tmp_path / "standardized")
    train = standardized[standardized.split == "train"][scaler.outputs]
    assert set(standardized.split) == {"train", "test"} and set(
        train.std(ddof=0).round(9)
    ) == {0, 1}
    np.testing.assert_allclose(train.mean(), 0, atol=1e-9)


def test_baseline_training_saves_models_and_reuses_cached_features(
    spark, odd_dir, tmp_path
):
    def train_and_list_feature_files() -> list:
        baselines.train_baseline_models(spark, odd_dir, str(tmp_path))
        return sorted(tmp_path.glob("features/*.parquet"))

    assert train_and_list_feature_files() == train_and_list_feature_files() != []
    assert isinstance(
        load_model(spark, str(tmp_path / "gd_linear")).model.stages[0], Standardizer
    )
    assert load_model(spark, str(tmp_path / "seasonal_naive")).model.stages
    losses = pd.read_parquet(tmp_path / "training_loss").sort_values("iteration").loss
    assert len(losses) == 50 and losses.is_monotonic_decreasing


def test_stages_resume_after_interruption_and_rebuild_when_inputs_change(
    spark, odd_dir, tmp_path
):
    input_dir = shutil.copytree(odd_dir, tmp_path / "inputs")
    output_dir = tmp_path / "output"

    def run_and_get_statuses(stage: str) -> list[str]:
        return [
            row.status
            for row in run_stages(
                spark, str(input_dir), str(output_dir), stage
            ).collect()
        ]

    assert run_and_get_statuses("model_matrix") == ["built"] * 3
    (output_dir / "model_matrix" / "_manifest.json").unlink()
    shutil.copy(
        next(output_dir.glob("model_matrix/*.parquet")),
        output_dir / "model_matrix" / "left-over.parquet",
    )
    assert run_and_get_statuses(STAGES[-1]) == ["reused", "reused", "built", "built"]
    assert_matches_sql(
        spark.read.parquet(str(output_dir / "model_matrix")), MODEL_MATRIX, odd_dir
    )
    assert_matches_sql(
        spark.read.parquet(str(output_dir / STAGES[-1])), BASELINE_METRICS, odd_dir
    )

    os.utime(input_dir / "stores.parquet", (0, 0))
    assert run_and_get_statuses("build_feature_table") == ["built", "built"]


def test_report_merge_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    latest_dir = copy_inputs_with_changes(
        odd_dir,
        tmp_path / "newest",
        sales_reports=lambda row: {} if row["received_at"].day == 3 else None,
    )
    older_dir = copy_inputs_with_changes(
        odd_dir,
        tmp_path / "older",
        sales_reports=lambda row: {} if row["received_at"].day < 3 else None,
    )
    for input_dir in (latest_dir, older_dir, older_dir):
        merged = corrections.merge_sales_reports(
            spark, input_dir, str(tmp_path / "output")
        )
    assert_matches_sql(merged, corrections_sql.MERGED_SALES, odd_dir)

    received = read_input(odd_dir, "sales_reports")
    quarantined = pd.read_parquet(tmp_path / "output" / "incomplete_reports")
    assert sorted(quarantined.report_id) == sorted(
        received.report_id[received[ROW_KEY].isna().any(axis=1)]
    )


def test_incremental_feature_refresh_matches_full_rebuild(spark, odd, tmp_path):
    rebuilt = with_sales_history(corrections.merge_sales_reports(spark, odd.folder))
    for _ in range(2):
        corrections.refresh_changed_features(spark, odd.folder, str(tmp_path))
        assert_same_rows(
            corrections.sales_history_table(odd, str(tmp_path))
            .read()
            .select(rebuilt.columns),
            rebuilt,
        )


def test_corrections_handle_late_sales_and_out_of_order_reports(spark, odd, tmp_path):
    first_batch_dir = copy_inputs_with_changes(
        odd.folder,
        tmp_path / "first",
        daily_sales=lambda row: {} if row["date"].day > 12 else None,
        sales_reports=lambda row: {} if row["received_at"].day == 3 else None,
    )
    second_batch_dir = copy_inputs_with_changes(
        odd.folder,
        tmp_path / "second",
        daily_sales=lambda row: {} if row["date"].day < 20 else None,
        sales_reports=lambda row: {} if row["received_at"].day < 3 else None,
    )
    for input_dir in (first_batch_dir, second_batch_dir):
        merged = corrections.merge_sales_reports(spark, input_dir, str(tmp_path))
        changed_features = corrections.refresh_changed_features(
            spark, input_dir, str(tmp_path)
        )
    assert_matches_sql(merged, corrections_sql.MERGED_SALES, odd.folder)
    assert_matches_sql(changed_features, corrections_sql.CHANGED_FEATURES, odd.folder)
    rebuilt = with_sales_history(merged)
    assert_same_rows(
        corrections.sales_history_table(odd, str(tmp_path))
        .read()
        .select(rebuilt.columns),
        rebuilt,
    )


def test_eda_report_outputs_match_query_results(spark, odd_dir, tmp_path):
    published = reports.eda_report(spark, odd_dir, str(tmp_path)).collect()
    assert len(published) == 7
    for name, row_count, control_total, location in published:
        expected = getattr(exploration, name)(spark, odd_dir).toArrow()
        assert_same_rows(spark.read.parquet(location), expected)
        control_values = expected[reports.CONTROL_COLUMNS[name]].to_pandas()
        assert (row_count, control_total) == pytest.approx(
            (len(control_values), control_values.abs().sum())
        )
    status = json.loads((tmp_path / "status.json").read_text())
    assert status["status"] == "completed" and {
        row.location for row in published
    } <= set(status["outputs"])


def test_failed_report_writes_error_to_status_file(spark, tmp_path):
    with pytest.raises(AnalysisException):
        reports.eda_report(spark, str(tmp_path / "nowhere"), str(tmp_path))
    status = json.loads((tmp_path / "status.json").read_text())
    assert status["status"] == "failed" and "nowhere" in status["message"]


def test_empty_promotion_report_overwrites_previous_output_and_notes_no_pairs(
    spark, odd_dir, tmp_path
):
    no_promo_dir = copy_inputs_with_changes(
        odd_dir, tmp_path / "inputs", daily_sales=lambda row: {"onpromotion": 0}
    )
    assert not reports.promotion_report(spark, odd_dir, str(tmp_path)).isEmpty()
    assert reports.promotion_report(spark, no_promo_dir, str(tmp_path)).isEmpty()
    assert pd.read_parquet(tmp_path / "lift_events").empty
    assert "No cannibalizing pairs were found" in (tmp_path / "summary.md").read_text()


@pytest.mark.parametrize(
    ("kind", "value", "message"),
    [("double", None, "lacks a required field"), ("int", 1, "is int, expected double")],
)
def test_dashboard_validation_rejects_invalid_records(spark, kind, value, message):
    ddl = f"date string, normal_sales {kind}, promotional_sales double"
    with pytest.raises(SchemaError, match=message):
        reports.validate_dashboard_table(
            "promo_impact_daily",
            create_local_dataframe(spark, [("2017-01-01", value, 0.0)], ddl),
        )


def test_leaderboard_lists_all_models_when_sales_are_empty(spark, odd_dir, tmp_path):
    no_sales_dir = copy_inputs_with_changes(
        odd_dir, tmp_path / "inputs", daily_sales=lambda row: None
    )
    ranking = forecasts.model_leaderboard(spark, no_sales_dir).select(
        "rank", "model", "n"
    )
    assert sorted(ranking.collect()) == [
        (1, "mean_28", 0),
        (2, "naive_365d", 0),
        (3, "naive_7d", 0),
    ]
