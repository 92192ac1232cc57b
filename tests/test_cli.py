"""Tests for the command-line interface."""

import pandas as pd
import pytest

from shelfcast import cli
from shelfcast.plans.promotions import promo_lift
from tests.comparison import assert_same_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_help_lists_queries_jobs_and_streams(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert {"promo_lift", "build_feature_table", "stream_daily_totals"} <= set(
        capsys.readouterr().out.split()
    )


def test_query_accepts_parameters_and_writes_output_under_its_name(
    spark, odd_dir, tmp_path
):
    cli.main(
        [
            "promo_lift",
            odd_dir,
            "--output-dir",
            str(tmp_path),
            "--set",
            "baseline_rows=3",
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "promo_lift")),
        promo_lift(spark, odd_dir, baseline_rows=3),
    )


def test_job_receives_output_dir(odd_dir, tmp_path, capsys):
    cli.main(["naive_horizon_forecast", odd_dir, "--output-dir", str(tmp_path)])
    assert "has_history" in capsys.readouterr().out
    assert not pd.read_parquet(tmp_path / "naive_forecasts").empty


def test_unknown_parameter_is_rejected_before_execution(odd_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["promo_lift", odd_dir, "--set", "colour=red"])
    assert "colour" in capsys.readouterr().err
