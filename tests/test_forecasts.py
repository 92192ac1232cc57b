"""Holdout accuracy and data leakage tests for forecasters that have no exact expected output."""

import datetime as dt
import re
from functools import cache

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from shelfcast.jobs.forecasting import (
    forecast_future_days,
    naive_horizon_forecast,
    weekly_retrain_backtest,
)
from shelfcast.jobs.planning import plan_stock_and_promotions
from shelfcast.keys import ROW_KEY
from shelfcast.models.local_trend import family_levels, forecast_each_series
from shelfcast.plans.features_sql import MODEL_MATRIX
from shelfcast.plans.promotions_sql import CANNIBAL_PAIRS
from tests.builders import day, read_input, rmsle, make_sales_df, make_series_rows
from tests.comparison import run_sql


@cache
def matrix_of(data_dir: str) -> pd.DataFrame:
    """Build the model matrix from the reference SQL, adding ``age`` as days before the latest date."""
    return run_sql(
        f"SELECT *, max(date) OVER () - date AS age FROM ({MODEL_MATRIX})", data_dir
    ).to_pandas()


def join_to_matrix(result, data_dir: str, row_filter: str = "age < 30") -> pd.DataFrame:
    """Join a result to the filtered model matrix, asserting a one-to-one match with no nulls."""
    joined = result.toPandas().merge(
        matrix_of(data_dir).query(row_filter), "outer", validate="1:1", indicator=True
    )
    assert (joined["_merge"] == "both").all() and not joined.isna().any(axis=None)
    return joined


def seasonal_naive_rmsle(data_dir: str, backtest: pd.DataFrame) -> float:
    """Return the RMSLE of a baseline that repeats each series' last week before the 16-day holdout."""
    sales = read_input(data_dir)
    age = (pd.Timestamp(sales.date.max()) - pd.to_datetime(sales.date)).dt.days
    last_train_week = sales[age.between(16, 22)][[*ROW_KEY, "sales"]]
    sales_by_weekday = {
        (*key, date.weekday()): units for *key, date, units in last_train_week.values
    }
    predictions = [
        sales_by_weekday.get((*key, date.weekday()))
        for *key, date in backtest[ROW_KEY].values
    ]
    return rmsle(
        backtest.sales, pd.Series(predictions, backtest.index, dtype=float).fillna(0)
    )


def test_weekly_models_train_only_on_earlier_weeks(spark, small_dir, tmp_path):
    backtest = join_to_matrix(
        weekly_retrain_backtest(spark, small_dir, str(tmp_path)), small_dir, "age < 28"
    )
    assert (backtest.week == 4 - backtest.age // 7).all()
    assert rmsle(backtest.sales, backtest.prediction) < rmsle(
        backtest.sales, backtest.sales_lag_7d
    )
    refits = pd.read_parquet(tmp_path / "refits").set_index("week")
    for week, fold in backtest.groupby("week"):
        train = matrix_of(small_dir).query(f"age >= {7 * (5 - week)}")
        assert set(zip(fold.n_train, fold.trained_through)) == {
            (len(train), train.date.max())
        }
        assert refits.rmsle[week] == pytest.approx(rmsle(fold.sales, fold.prediction))


def test_plan_cancels_unprofitable_promotions_and_stocks_for_final_demand(
    spark, medium_dir, tmp_path
):
    plan = plan_stock_and_promotions(spark, medium_dir, str(tmp_path)).toPandas()
    sales = read_input(medium_dir)
    future_days = read_input(medium_dir, "future_days")
    assert len(plan) == len(plan.merge(future_days)) == len(future_days)
    assert (plan[["base_demand", "planned_demand", "final_demand"]] >= 0).all(axis=None)
    recent_mean = sales.sales[sales.date > sales.date.max() - dt.timedelta(28)].mean()
    assert plan.planned_demand.mean() == pytest.approx(recent_mean, rel=0.3)

    plan = plan.merge(read_input(medium_dir, "family_margins"), how="left").eval(
        "margin = unit_price - unit_cost"
    )
    plan_by_key = plan.set_index(ROW_KEY)
    losses = (
        (
            (plan_by_key.base_demand - plan_by_key.planned_demand).clip(0)
            * plan_by_key.margin
        )
        .fillna(0)
        .to_dict()
    )
    pairs = (
        run_sql(CANNIBAL_PAIRS, medium_dir)
        .to_pandas()[["store_nbr", "family_i", "family_j"]]
        .to_numpy()
    )
    rivals = (
        pd.DataFrame([*pairs, *pairs[:, [0, 2, 1]]])
        .groupby([0, 1])[2]
        .agg(list)
        .to_dict()
    )
    promoted = plan.query("onpromotion > 0")
    cannibalized_margin = [
        sum(
            losses.get((store, rival, date), 0)
            for rival in rivals.get((store, family), ())
        )
        for store, family, date in promoted[ROW_KEY].values
    ]
    expected = (
        promoted.eval(
            "(promo_price - unit_cost) * planned_demand - margin * base_demand"
        )
        - cannibalized_margin
    )
    np.testing.assert_allclose(promoted.net_profit, expected, atol=1e-6)
    assert plan.veto.count() == expected.count()
    assert 0.4 < promoted.base_demand.sum() / promoted.planned_demand.sum() < 0.95

    vetoed = plan.net_profit <= 1e-9
    assert len(pd.read_parquet(tmp_path / "cancellations")) == vetoed.sum() > 0
    assert plan.final_demand[vetoed].sum() < plan.planned_demand[vetoed].sum()
    unaffected = plan[~vetoed.groupby([plan.store_nbr, plan.date]).transform("any")]
    assert len(unaffected) and unaffected.final_demand.equals(unaffected.planned_demand)
    price = plan.promo_price.where((plan.onpromotion > 0) & ~vetoed, plan.unit_price)
    service_level = (
        ((price - plan.unit_cost) / (price - plan.salvage_value))
        .clip(0, 1)
        .where(price > plan.salvage_value)
    )
    np.testing.assert_allclose(plan.service_level, service_level)
    assert plan.quantity.isna().equals(service_level.isna())
    assert (
        0.5 < plan.quantity.sum() / plan.final_demand[service_level.notna()].sum() < 1.5
    )


def test_forecast_covers_all_future_days_and_backtest_beats_seasonal_naive(
    spark, medium_dir, tmp_path
):
    forecasts = forecast_future_days(spark, medium_dir, str(tmp_path)).toPandas()
    future = forecasts.query("stage == 'future'")
    backtest = forecasts.query("stage == 'backtest'")
    sales = read_input(medium_dir)
    assert (
        sorted(future.id) == sorted(read_input(medium_dir, "future_days").id)
        and future.sales.isna().all()
    )
    assert sorted(backtest.id) == sorted(
        sales.id[sales.date > sales.date.max() - dt.timedelta(16)]
    )
    assert np.isfinite(forecasts.prediction).all() and (forecasts.prediction >= 0).all()
    assert rmsle(backtest.sales, backtest.prediction) < seasonal_naive_rmsle(
        medium_dir, backtest
    )

    exported = pd.concat(map(pd.read_csv, tmp_path.glob("forecasts_csv/*.csv")))
    assert dict(exported[["id", "sales"]].values) == pytest.approx(
        dict(future[["id", "prediction"]].values)
    )
    assert PipelineModel.load(str(tmp_path / "horizon_model")).stages


def test_naive_horizon_forecast_is_exported_as_csv(spark, odd_dir, tmp_path):
    forecasts = (
        naive_horizon_forecast(spark, odd_dir, str(tmp_path))
        .select("id", "prediction")
        .collect()
    )
    exported = pd.concat(map(pd.read_csv, tmp_path.glob("naive_forecasts_csv/*.csv")))
    assert dict(exported[["id", "sales"]].values) == pytest.approx(dict(forecasts))


def test_series_model_extrapolates_known_pattern_and_cold_starts_from_family_level(
    spark, odd
):
    days, origin = np.arange(216), day(199)
    synthetic_sales = np.expm1(3 + days / 365 + 0.3 * (days % 7 == 0))
    sales = make_sales_df(
        spark,
        make_series_rows(synthetic_sales.tolist()),
        make_series_rows([5] * 216, store=2)[210:],
    )
    forecasts = forecast_each_series(
        sales, family_levels(sales, origin), odd.stores, odd.holidays, origin
    )
    predictions = forecasts.orderBy(*ROW_KEY).toPandas().prediction
    np.testing.assert_allclose(predictions[:16], synthetic_sales[200:], rtol=0.03)
    np.testing.assert_allclose(
        np.log1p(predictions[16:]), [np.log1p(synthetic_sales[172:200]).mean()] * 6
    )
