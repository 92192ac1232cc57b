"""Seasonal decomposition and autocorrelation per series. Both use row-based offsets and treat null sales as 0."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.arithmetic import null_to_zero
from shelfcast.functions.windows import lag_rows, series_window, so_far
from shelfcast.keys import ROW_KEY, SERIES_KEY

# Above this period, moving averages use differences of a cumulative sum, whose cost doesn't grow with the period.
_LONGEST_SLIDING_PERIOD = 31


def decompose(sales: DataFrame, period: int = 7) -> DataFrame:
    """Decompose each series of at least two periods into additive ``trend``, ``seasonal`` and ``residual``.

    The trend is a centred moving average, null at the edges. The seasonal component is the mean detrended value
    of the row's phase, shifted so that a full period sums to 0. Requires a single shuffle.
    """
    if period < 2:
        raise ValueError(f"A period must span at least 2 rows, not {period}")
    indexed = sales.select(
        *ROW_KEY,
        null_to_zero("sales").alias("observed"),
        (F.row_number().over(series_window()) - 1).alias("position"),
        F.count("*").over(_full_series_window()).alias("length"),
    ).filter(F.col("length") >= 2 * period)

    detrended = F.col("observed") - F.col("trend")
    first_period_effect = F.when(F.col("position") < period, F.col("effect"))
    return (
        _with_trend(indexed, period)
        .withColumn("phase", F.col("position") % period)
        .withColumn(
            "effect", F.avg(detrended).over(Window.partitionBy(*SERIES_KEY, "phase"))
        )
        .withColumn(
            "seasonal",
            F.col("effect")
            - F.avg(first_period_effect).over(Window.partitionBy(*SERIES_KEY)),
        )
        .select(
            *ROW_KEY,
            "observed",
            "trend",
            "seasonal",
            (detrended - F.col("seasonal")).alias("residual"),
        )
    )


def compute_autocorrelation(sales: DataFrame, max_lag: int = 28) -> DataFrame:
    """Compute ``acf`` and ``pacf`` by ``lag`` for each non-constant series with more than ``2 * max_lag`` rows."""
    lags = range(1, max_lag + 1)
    observed = null_to_zero("sales")
    deviation = F.col("deviation")
    centred = sales.select(
        *ROW_KEY,
        (observed - F.avg(observed).over(_full_series_window())).alias("deviation"),
    )
    lag_products = centred.withColumns(
        {f"product_{lag}": deviation * lag_rows("deviation", lag) for lag in lags}
    )
    series_stats = lag_products.groupBy(*SERIES_KEY).agg(
        ((F.count("*") > 2 * max_lag) & (F.min(deviation) < F.max(deviation))).alias(
            "measurable"
        ),
        F.sum(deviation * deviation).alias("squares"),
        F.array(*[F.sum(f"product_{lag}") for lag in lags]).alias("products"),
    )
    return (
        series_stats.filter("measurable")
        .withColumn(
            "acf",
            F.transform(
                "products", lambda product: F.try_divide(product, F.col("squares"))
            ),
        )
        .withColumn("lag", F.sequence(F.lit(1), F.lit(max_lag)))
        .withColumn("pacf", _durbin_levinson(F.col("acf"), F.col("lag")))
        .select(*SERIES_KEY, F.inline(F.arrays_zip("lag", "acf", "pacf")))
    )


def _full_series_window() -> WindowSpec:
    return series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _with_trend(df: DataFrame, period: int) -> DataFrame:
    half_width, window = period // 2, series_window()
    first = F.lag("observed", half_width).over(window)
    last = F.lead("observed", half_width).over(window)
    if period <= _LONGEST_SLIDING_PERIOD:
        window_sum = F.sum("observed").over(window.rowsBetween(-half_width, half_width))
    else:
        df = df.withColumn("running", F.sum("observed").over(so_far(window)))
        window_sum = (
            F.lead("running", half_width).over(window)
            - F.lag("running", half_width).over(window)
            + first
        )
    if period % 2 == 0:
        # For an even period the centred window has one extra row, so both endpoints get half weight.
        window_sum -= (first + last) / 2
    has_full_window = F.col("position").between(
        half_width, F.col("length") - 1 - half_width
    )
    return df.withColumn("trend", F.when(has_full_window, window_sum / period))


def _durbin_levinson(acf: Column, lags: Column) -> Column:
    """Compute the PACF, the last Yule-Walker coefficient of each order, with the Durbin-Levinson recursion."""

    def fit_next_order(state: Column, lag: Column) -> Column:
        weights = state["weights"]
        terms = F.zip_with(
            F.reverse(weights), F.slice(acf, 1, lag - 1), lambda weight, r: weight * r
        )
        explained = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
        partial_corr = F.try_divide(
            F.element_at(acf, lag) - explained, state["unexplained"]
        )

        def update_state(p: Column) -> Column:
            new_weights = F.zip_with(
                weights,
                F.reverse(weights),
                lambda weight, rev_weight: weight - p * rev_weight,
            )
            return F.struct(
                F.array_append(new_weights, p).alias("weights"),
                (state["unexplained"] * (1 - p * p)).alias("unexplained"),
                F.array_append(state["pacf"], p).alias("pacf"),
            )

        # Wrap the coefficient in a one-element array so that it is evaluated once rather than per weight.
        return F.transform(F.array(partial_corr), update_state)[0]

    empty = F.array().cast("array<double>")
    initial_state = F.struct(
        empty.alias("weights"), F.lit(1.0).alias("unexplained"), empty.alias("pacf")
    )
    return F.aggregate(lags, initial_state, fit_next_order)["pacf"]
