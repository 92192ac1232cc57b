"""Tests for exploration queries with no SQL equivalent, checked against brute-force reference results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.keys import SERIES_KEY
from shelfcast.operators.sampling import sample_rows
from shelfcast.operators.seasonality import decompose
from shelfcast.plans import exploration
from shelfcast.plans.features_sql import LOCALE_HOLIDAY_FLAGS
from tests.builders import read_input, make_sales_df, make_series_rows
from tests.comparison import assert_same_rows, run_sql


def test_autocorrelation_solves_yule_walker_equations(spark, data_dir):
    actual = dict(
        list(
            exploration.series_autocorrelation(spark, data_dir)
            .toPandas()
            .groupby(SERIES_KEY)
        )
    )
    for key, series_pdf in read_input(data_dir).sort_values("date").groupby(SERIES_KEY):
        values = series_pdf.sales.fillna(0).to_numpy()
        if len(values) <= 56 or np.ptp(values) == 0:
            assert key not in actual
            continue
        deviations = values - values.mean()
        acf = np.correlate(deviations, deviations, "full")[len(values) - 1 :][:29] / (
            deviations @ deviations
        )
        toeplitz = acf[np.abs(np.subtract.outer(range(28), range(28)))]
        pacf = [
            np.linalg.solve(toeplitz[:lag, :lag], acf[1 : lag + 1])[-1]
            for lag in range(1, 29)
        ]
        np.testing.assert_allclose(
            actual[key].sort_values("lag")[["acf", "pacf"]].T,
            [acf[1:], pacf],
            atol=1e-9,
        )


@pytest.mark.parametrize("period", [4, 5, 40, 41])
def test_decomposition_recovers_known_trend_and_seasonality(spark, period):
    pattern = np.random.default_rng(period).normal(size=period)
    trend = 0.5 * np.arange(3 * period)
    seasonal = np.tile(pattern - pattern.mean(), 3)
    short_series = make_series_rows(range(2 * period - 1), family="SHORT")
    sales = make_sales_df(
        spark, make_series_rows((trend + seasonal).tolist()), short_series
    )
    actual = decompose(sales, period).orderBy("date").toPandas()

    trend[: period // 2] = trend[-(period // 2) :] = np.nan
    np.testing.assert_allclose(
        actual[["trend", "seasonal", "residual"]].T,
        [trend, seasonal, 0 * trend],
        atol=1e-9,
    )


def test_density_approximates_exact_gaussian_kde(spark, data_dir):
    values = read_input(data_dir).sales.dropna().to_numpy()
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    x = np.linspace(values.min(), values.max(), 200)
    exact = np.exp(-(((x[:, None] - values) / bandwidth) ** 2) / 2).mean(axis=1) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    actual = exploration.sales_density(spark, data_dir).orderBy("point").toPandas()
    np.testing.assert_allclose(actual.x, x)
    np.testing.assert_allclose(actual.bandwidth, bandwidth)
    np.testing.assert_allclose(
        actual.density, exact, rtol=0.005, atol=1e-9 * exact.max()
    )


def test_anova_matches_its_definition(spark, data_dir):
    pdf = (
        run_sql(LOCALE_HOLIDAY_FLAGS, data_dir)
        .to_pandas()
        .merge(read_input(data_dir))
        .dropna(subset="sales")
    )
    locales = ["national", "regional", "local"]
    groups = pdf.sales.groupby(
        np.select(
            [pdf[f"is_{locale}_holiday"] == 1 for locale in locales], locales, "none"
        )
    )
    means = groups.transform("mean")
    dof_between = groups.ngroups - 1
    dof_within = len(pdf) - groups.ngroups
    f_stat = (((means - pdf.sales.mean()) ** 2).sum() / dof_between) / (
        ((pdf.sales - means) ** 2).sum() / dof_within
    )
    simulated_p_value = (
        np.random.default_rng(0).f(dof_between, dof_within, 1_000_000) > f_stat
    ).mean()

    actual = exploration.holiday_anova(spark, data_dir).collect()
    assert {row.holiday_group: row.n for row in actual} == groups.size().to_dict()
    for row in actual:
        assert row[2:6] == pytest.approx(
            (groups.mean()[row.holiday_group], dof_between, dof_within, f_stat)
        )
        assert row.p_value == pytest.approx(simulated_p_value, abs=0.002)


def test_approximate_quartiles_are_observed_values_within_rank_tolerance(
    spark, medium_dir
):
    sales_by_family = dict(
        list(read_input(medium_dir).dropna(subset="sales").groupby("family").sales)
    )
    actual = exploration.approx_sales_quantiles(spark, medium_dir).collect()
    assert len(actual) == 3 * len(sales_by_family)
    for family, percentile, n, value in actual:
        values = sales_by_family[family]
        assert n == len(values) and (values == value).any()
        assert (values < value).sum() <= (percentile / 100 + 0.001) * n + 1
        assert (values <= value).sum() >= (percentile / 100 - 0.001) * n - 1


def test_sample_is_uniform_and_preserves_row_values(spark, medium_dir):
    population = read_input(medium_dir)
    sample = exploration.sample_sales_rows(spark, medium_dir).toPandas()
    assert len(sample) == sample.id.nunique() == len(sample.merge(population)) == 50_000
    for pdf in (population, sample):
        pdf["month"] = pd.to_datetime(pdf.date).dt.to_period("M")
    for column in ("family", "store_nbr", "month"):
        sample_shares, population_shares = (
            pdf[column].value_counts(normalize=True) for pdf in (sample, population)
        )
        assert sample_shares.sub(population_shares, fill_value=0).abs().max() < 0.01


def test_sample_depends_only_on_seed_and_distinct_rows(odd):
    raw_sales = odd.as_stored("daily_sales")
    sample = sample_rows(raw_sales, 100)
    assert_same_rows(
        sample_rows(raw_sales.union(raw_sales).repartition(7, F.rand(0)), 100), sample
    )
    assert sample_rows(raw_sales, 100, seed=1).intersect(sample).count() < 20
    assert_same_rows(sample_rows(raw_sales, 10**6), odd.sales)


@pytest.mark.parametrize("size", [2_000, 100_000])
def test_sampled_histogram_approximates_population_shares(spark, small_dir, size):
    counts, edges = np.histogram(read_input(small_dir).sales.dropna(), 50)
    shares = counts / counts.sum()
    actual = (
        exploration.sampled_sales_histogram(spark, small_dir, size)
        .orderBy("bin")
        .toPandas()
    )
    tolerance = (
        1e-4 + 5 * np.sqrt(shares * (1 - shares) / size)
        if size < counts.sum()
        else 1e-12
    )
    assert set(actual.n_sample) == {min(size, counts.sum())}
    assert (abs(actual.share - shares) <= tolerance).all()
    np.testing.assert_allclose(actual.bin_low, edges[:-1])
