"""Exploratory sales queries: distributions, seasonality and correlated factors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.windows import WEEK, YEAR
from shelfcast.operators import influences, profiling
from shelfcast.operators.features import build_features_from_inputs
from shelfcast.operators.narrowing import numeric_columns, compute_value_bounds
from shelfcast.operators.panel import panel_of
from shelfcast.operators.promotions import with_baseline
from shelfcast.operators.sampling import SEED, approx_distinct_rows, sample_rows
from shelfcast.operators.seasonality import compute_autocorrelation, decompose
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.tables import materialize


def describe_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation and exact quartiles of every numeric panel column."""
    panel = panel_of(Inputs(spark, data_dir))
    return profiling.describe_columns(
        materialize(panel.select(*numeric_columns(panel)), "panel")
    )


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every pair of numeric features over the rows where both are non-null."""
    return profiling.correlation_matrix(
        build_features_from_inputs(Inputs(spark, data_dir))
    )


def sales_histogram(
    spark: SparkSession, data_dir: str, bins: int = profiling.BINS
) -> DataFrame:
    """Compute equal-width histograms of ``sales`` and ``onpromotion``."""
    inputs = Inputs(spark, data_dir)
    bounds = compute_value_bounds(
        inputs.as_stored("daily_sales"), ["sales", "onpromotion"]
    )
    return profiling.histogram(inputs.series, bounds, bins)


def sales_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a smoothed density estimate of sales."""
    return profiling.density(
        materialize(Inputs(spark, data_dir).sales.select("sales"), "sales")
    )


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate sales quartiles per family using a single-pass sketch."""
    return profiling.approximate_quantiles(
        Inputs(spark, data_dir).sales, "sales", ["family"]
    )


def sample_sales_rows(
    spark: SparkSession, data_dir: str, size: int = 50_000, seed: int = SEED
) -> DataFrame:
    """Return a reproducible uniform sample of sales rows."""
    return sample_rows(Inputs(spark, data_dir).as_stored("daily_sales"), size, seed)


def sampled_sales_histogram(
    spark: SparkSession, data_dir: str, size: int = 100_000, seed: int = SEED
) -> DataFrame:
    """Estimate the share of rows in each sales bin from a uniform sample, without shuffling the table."""
    sales = Inputs(spark, data_dir).as_stored("daily_sales").dropna(subset="sales")
    population_size, *bounds = sales.agg(
        approx_distinct_rows(), F.min("sales"), F.max("sales")
    ).first()
    bin_counts = profiling.histogram(
        sample_rows(sales, size, seed, population=population_size),
        {"sales": tuple(bounds)},
    )
    n_sample = F.sum("n").over(Window.partitionBy("column_name"))
    return bin_counts.withColumns(
        {"n_sample": n_sample, "share": F.col("n") / n_sample}
    ).drop("column_name", "n")


def sales_group_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of daily sales by store, family, store type and national holiday flag."""
    inputs = Inputs(spark, data_dir)
    return influences.sales_spread_by_group(
        inputs.series, inputs.stores, inputs.holidays
    )


def holiday_type_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sales per holiday type, with holidays deduplicated to one per date."""
    inputs = Inputs(spark, data_dir)
    return influences.sales_by_holiday_type(inputs.sales, inputs.holidays)


def holiday_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether mean sales differ across national, regional and local holidays and non-holidays."""
    inputs = Inputs(spark, data_dir)
    return influences.holiday_anova(inputs.sales, inputs.stores, inputs.holidays)


def holiday_lift_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each family's lift over its trailing baseline by holiday group (national, regional, local or none)."""
    inputs = Inputs(spark, data_dir)
    return influences.holiday_lift(
        with_baseline(inputs.series), inputs.stores, inputs.holidays
    )


def disruption_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each family's sales before, during and after each known disruption."""
    return influences.disruption_impact(Inputs(spark, data_dir).sales)


def sales_factor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each family's sales with promotions, store traffic and the oil price."""
    return influences.factor_correlations(panel_of(Inputs(spark, data_dir)))


def traffic_vs_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each store's traffic with its daily sales."""
    inputs = Inputs(spark, data_dir)
    return influences.traffic_vs_sales(inputs.sales, inputs.traffic)


def daily_sales_vs_oil(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join chain-wide daily sales totals with the raw oil price."""
    inputs = Inputs(spark, data_dir)
    return influences.daily_sales_vs_oil(inputs.sales, inputs.oil)


def weekly_decomposition(
    spark: SparkSession, data_dir: str, period: int = WEEK
) -> DataFrame:
    """Decompose each series into trend, weekly seasonality and residual; ``period`` is trading days per week."""
    return decompose(Inputs(spark, data_dir).series, period)


def yearly_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series into trend, yearly seasonality and residual."""
    return decompose(Inputs(spark, data_dir).series, YEAR)


def series_autocorrelation(
    spark: SparkSession, data_dir: str, max_lag: int = 28
) -> DataFrame:
    """Compute each series' autocorrelation and partial autocorrelation to guide lag selection."""
    return compute_autocorrelation(Inputs(spark, data_dir).series, max_lag)
