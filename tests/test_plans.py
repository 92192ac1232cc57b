"""Tests for the physical plan properties that determine how queries scale on a large cluster."""

import re
import shutil

import pyarrow.parquet as pq
import pytest

from shelfcast.jobs.preparation_sql import FEATURE_TABLE
from shelfcast.operators.features import build_features_from_inputs
from shelfcast.plans import (
    dashboard,
    exploration,
    features,
    forecasts,
    promotions,
    quality,
)
from shelfcast.sources.inputs import Inputs
from shelfcast.streaming import runs, runs_sql
from tests.comparison import assert_matches_sql

# The JVM never JIT-compiles methods whose bytecode exceeds this size.
JIT_LIMIT = 8000

SERIES_QUERIES = [
    promotions.promo_lift,
    promotions.promo_episodes,
    quality.panel_gaps,
    quality.flag_sales_outliers,
    quality.zero_sales_taxonomy,
    features.calendar_lag_features,
    features.promo_lifecycle_features,
    forecasts.seasonal_naive_forecast,
    exploration.weekly_decomposition,
    exploration.yearly_decomposition,
    exploration.series_autocorrelation,
]


@pytest.fixture
def plan_of(capsys, configure):
    """Return a function that captures a DataFrame's physical plan with auto-broadcast joins and AQE disabled."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )

    def explain(df, mode: str = "simple") -> str:
        df.select("*").explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", SERIES_QUERIES, ids=lambda query: query.__name__)
def test_series_query_shuffles_once_without_python_udfs(spark, odd_dir, plan_of, query):
    plan = plan_of(query(spark, odd_dir))
    assert plan.count("Exchange") == 1
    assert "ReadSchema: struct<date:date" in plan and not re.search(
        "Python|Arrow|Pandas", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        dashboard.kpi_overview,
        dashboard.top_products,
        dashboard.sales_trend,
        forecasts.residual_bias_by_series,
    ],
    ids=lambda query: query.__name__,
)
def test_recent_days_query_pushes_down_date_filter(spark, odd_dir, plan_of, query):
    pushed_filters = re.findall(
        r"PushedFilters: (.*)", plan_of(query(spark, odd_dir), "formatted")
    )
    assert pushed_filters and all(
        re.search(r"GreaterThan\w*\(date", filters) for filters in pushed_filters
    )


def test_features_broadcast_only_calendars_and_shuffle_by_series_once(odd, plan_of):
    plan = plan_of(build_features_from_inputs(odd))
    assert set(re.findall(r"BroadcastHashJoin \[([a-z_]+)#\d+L?(.)", plan)) == {
        ("date", "]")
    }
    assert (
        len(re.findall(r"Exchange hashpartitioning\(store_nbr#\d+L, family", plan)) == 1
    )
    assert not re.search("Cartesian|NestedLoop|Python|Arrow", plan)
    assert_matches_sql(build_features_from_inputs(odd), FEATURE_TABLE, odd.folder)


def test_joins_for_unused_category_codes_are_eliminated(odd_training_data, plan_of):
    assert "Join" not in plan_of(
        odd_training_data.matrix.select("sales", "sales_lag_7d")
    )


def test_features_scan_sales_once(odd, plan_of):
    assert (
        plan_of(build_features_from_inputs(odd), "formatted").count(
            "daily_sales.parquet"
        )
        == 1
    )


def test_feature_files_are_sorted_by_date_and_holdout_filter_is_pushed_down(
    odd_training_data, plan_of
):
    _, holdout = odd_training_data.holdout(15)
    assert "GreaterThanOrEqual(date" in plan_of(holdout, "formatted")
    for path in odd_training_data.features.inputFiles():
        assert pq.read_table(path)["date"].to_pandas().is_monotonic_increasing


def test_duplicates_are_aggregated_before_shuffle_and_do_not_change_features(
    spark, odd_dir, tmp_path, plan_of
):
    input_dir = shutil.copytree(odd_dir, tmp_path / "flooded")
    sales = pq.read_table(input_dir / "daily_sales.parquet")
    pq.write_table(
        sales.take([*range(len(sales)), *[0] * 100_000]),
        input_dir / "daily_sales.parquet",
    )
    skewed_inputs = Inputs(spark, str(input_dir))

    _, before_shuffle = plan_of(skewed_inputs.series).split("Exchange")
    assert "Aggregate" in before_shuffle
    assert "sum(sales" not in plan_of(build_features_from_inputs(skewed_inputs))
    assert_matches_sql(
        build_features_from_inputs(skewed_inputs), FEATURE_TABLE, odd_dir
    )


def test_date_partitioned_sales_use_partition_pruning_and_match_sql(
    spark, odd, tmp_path, plan_of
):
    input_dir = str(
        shutil.copytree(
            odd.folder,
            tmp_path / "by date",
            ignore=shutil.ignore_patterns("daily_sales.*"),
        )
    )
    odd.as_stored("daily_sales").write.partitionBy("date").parquet(
        Inputs(spark, input_dir).path("daily_sales")
    )
    assert re.search(
        r"PartitionFilters: .*\(date#\d+ >",
        plan_of(dashboard.kpi_overview(spark, input_dir), "formatted"),
    )
    assert_matches_sql(
        build_features_from_inputs(Inputs(spark, input_dir)), FEATURE_TABLE, odd.folder
    )
    assert_matches_sql(
        runs.stream_daily_totals(spark, input_dir), runs_sql.DAILY_TOTALS, odd.folder
    )
