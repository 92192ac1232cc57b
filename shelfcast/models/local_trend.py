"""An interpretable per-series model of log sales: trend + seasonality + holidays + promotions.

The model follows Taylor and Letham (2018): a piecewise linear trend with fixed changepoints, Fourier terms for
yearly seasonality, and priors that shrink rarely observed effects. The last residual decays over the forecast
horizon to account for an ongoing stock-out. Each series is bounded in size by the date range, so a single Spark
task fits it as a small weighted least-squares problem.
"""

import datetime as dt
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arithmetic import flag, log_units, null_to_zero
from shelfcast.keys import ROW_KEY, SERIES_KEY
from shelfcast.operators.holidays import with_locale_holidays
from shelfcast.operators.panel import with_stores
from shelfcast.operators.promotions import is_promoted
from shelfcast.sources.tables import materialize

HOLIDAY_FLAGS = ["is_national_holiday", "is_regional_holiday", "is_local_holiday"]
COVERAGE = 0.8

_DAYS_PER_YEAR = 365.25
_YEARLY_HARMONICS = 4
_TREND_CHANGEPOINTS = 8
_ROBUST_REFITS = 3
_HUBER_DELTA = 1.345

# The ridge penalty on each component's coefficients.
_PENALTIES = {
    "trend": 0.05,
    "weekly": 1.0,
    "yearly": 10.0,
    "holiday": 2.0,
    "promotion": 1.0,
}

COMPONENTS = [*_PENALTIES, "carryover"]

_RESULT_SCHEMA = (
    "store_nbr long, family string, date date, sales double, prediction double, lower double, upper double, "
    + "".join(f"{component} double, " for component in COMPONENTS)
    + "n_train long"
)


def family_levels(sales: DataFrame, origin: dt.date, days: int = 28) -> DataFrame:
    """Compute each family's mean log sales across all stores over the ``days`` days ending at ``origin``."""
    recent = sales.filter(
        F.col("date").between(origin - dt.timedelta(days - 1), origin)
    )
    return materialize(
        recent.groupBy("family").agg(F.avg(log_units("sales")).alias("family_level")),
        "family-levels",
    )


def forecast_each_series(
    sales: DataFrame,
    levels: DataFrame,
    stores: DataFrame,
    holidays: DataFrame,
    origin: dt.date,
) -> DataFrame:
    """Fit each series on data up to ``origin`` and forecast the rows after it.

    ``lower`` and ``upper`` bound an 80% prediction interval. The ``COMPONENTS`` sum to ``ln(1 + prediction)``
    before clipping at 0. A series without history falls back to its family's level in ``levels``.
    """
    features = with_locale_holidays(
        with_stores(sales.join(levels, "family", "left"), stores), holidays
    ).select(
        *ROW_KEY,
        "sales",
        null_to_zero("family_level").alias("family_level"),
        F.datediff("date", F.lit(origin)).alias("day"),
        F.when(F.col("date") <= origin, log_units("sales")).alias("label"),
        flag(is_promoted()).alias("promoted"),
        *HOLIDAY_FLAGS,
    )
    return features.groupBy(*SERIES_KEY).applyInArrow(_forecast_series, _RESULT_SCHEMA)


def _forecast_series(series: pa.Table) -> pa.Table:
    series = series.sort_by("day")
    day = series["day"].to_numpy()
    label = series["label"].to_numpy()
    train, future = ~np.isnan(label), day > 0
    regressors = _build_regressors(series, day, day[train])
    design = np.column_stack(list(regressors.values()))
    column_components = np.repeat(
        list(regressors), [block.shape[1] for block in regressors.values()]
    )

    penalty = np.array([_PENALTIES[name] for name in column_components])
    level = (
        np.median(label[train]) if train.any() else series["family_level"][0].as_py()
    )
    coefs, sigma = _robust_ridge(design[train], label[train] - level, penalty)
    effects = {
        name: block[future] @ coefs[column_components == name]
        for name, block in regressors.items()
    }
    effects["trend"] += level
    effects["carryover"] = _residual_carryover(
        label[train] - level - design[train] @ coefs, day[train], day[future]
    )

    score = sum(effects.values())
    margin = sigma * NormalDist().inv_cdf((1 + COVERAGE) / 2)
    log_forecasts = {
        "prediction": score,
        "lower": score - margin,
        "upper": score + margin,
    }
    return pa.table(
        {name: series[name].filter(future) for name in (*ROW_KEY, "sales")}
        | {name: np.expm1(value).clip(min=0) for name, value in log_forecasts.items()}
        | effects
        | {"n_train": np.full(len(score), train.sum())}
    )


def _build_regressors(
    series: pa.Table, day: np.ndarray, train_days: np.ndarray
) -> dict[str, np.ndarray]:
    first, last = (train_days[0], train_days[-1]) if len(train_days) else (0, 0)
    # Keep the last 20% of the history free of changepoints to estimate the slope that the forecast extrapolates.
    changepoints = np.linspace(
        first, last - (last - first) / 5, _TREND_CHANGEPOINTS + 1
    )
    angles = (
        np.outer(day, np.arange(1, _YEARLY_HARMONICS + 1)) * 2 * np.pi / _DAYS_PER_YEAR
    )
    has_full_year = last - first >= _DAYS_PER_YEAR
    return {
        "trend": np.column_stack(
            [
                np.ones(len(day)),
                (day[:, None] - changepoints).clip(min=0) / _DAYS_PER_YEAR,
            ]
        ),
        "weekly": np.eye(7)[day % 7] - 1 / 7,
        "yearly": np.column_stack([np.sin(angles), np.cos(angles)]) * has_full_year,
        "holiday": np.column_stack([series[name].to_numpy() for name in HOLIDAY_FLAGS]),
        "promotion": series["promoted"].to_numpy()[:, None],
    }


def _robust_ridge(
    design: np.ndarray, target: np.ndarray, penalty: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return ridge coefficients and residual scale under Huber loss, which downweights spikes and stock-outs."""
    if not len(target):
        return np.zeros(len(penalty)), 0.0
    sample_weights = np.ones(len(target))
    for _ in range(_ROBUST_REFITS):
        weighted = design.T * sample_weights
        coefs = np.linalg.solve(weighted @ design + np.diag(penalty), weighted @ target)
        abs_residuals = np.abs(target - design @ coefs)
        sigma = np.median(abs_residuals) / NormalDist().inv_cdf(0.75)
        threshold = _HUBER_DELTA * max(sigma, abs_residuals.mean(), 1e-9)
        sample_weights = threshold / np.maximum(abs_residuals, threshold)
    return coefs, float(sigma)


def _residual_carryover(
    residuals: np.ndarray, train_days: np.ndarray, forecast_days: np.ndarray
) -> np.ndarray:
    """Carry the last residual forward, decaying it by the lag-1 autocorrelation of the residuals."""
    if not residuals.any():
        return np.zeros(len(forecast_days))
    autocorrelation = max(residuals[1:] @ residuals[:-1] / (residuals @ residuals), 0.0)
    return residuals[-1] * autocorrelation ** (forecast_days - train_days[-1])
