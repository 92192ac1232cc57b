"""Series profiling: coverage, gaps, outliers and zero sales. Issues are reported, never dropped or imputed."""

import datetime as dt
import logging
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.arithmetic import EPSILON, flag
from shelfcast.functions.joins import join_null_safe
from shelfcast.functions.quantiles import describe_groups
from shelfcast.functions.windows import lag_rows, series_window
from shelfcast.keys import SERIES_KEY

log = logging.getLogger(__name__)

# Inclusive start and end dates of known sales disruptions.
DISRUPTIONS = ((dt.date(2016, 4, 16), dt.date(2016, 5, 15)),)


def compute_series_coverage(sales: DataFrame) -> DataFrame:
    """Compute each series' row count, date range, missing days within that range, and null sales count."""
    expected_days = F.datediff(F.max("date"), F.min("date")) + 1
    return sales.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("n_rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        (expected_days - F.count("*")).alias("missing_days"),
        F.count_if(F.col("sales").isNull()).alias("null_sales"),
    )


def find_series_gaps(sales: DataFrame) -> DataFrame:
    """Return each range of missing dates between consecutive rows of a series."""
    previous_date = lag_rows("date", 1)
    return sales.select(
        *SERIES_KEY,
        F.date_add(previous_date, 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", previous_date) - 1).alias("gap_days"),
    ).filter(F.col("gap_days") > 0)


def select_series(sales: DataFrame, store_nbr: int, family: str) -> DataFrame:
    """Return the rows of one series, numbered by date in ``position``. Logs a warning if there are none."""
    series = sales.filter(_is_series(store_nbr, family))
    if series.isEmpty():
        log.warning("No sales rows for store %s and family %r", store_nbr, family)
    return series.withColumn("position", F.row_number().over(series_window()))


def select_first_series(sales: DataFrame, n_series: int = 3) -> DataFrame:
    """Return the first ``n_series`` series ordered by store and family, with ``series_rank`` and ``position``.

    The selected keys are collected into a literal filter to enable predicate pushdown.
    """
    keys = sales.select(*SERIES_KEY).distinct().orderBy(*SERIES_KEY).take(n_series)
    if not keys:
        log.warning("No series to extract: the sales table is empty")
    conditions = [_is_series(*key) for key in keys]
    rank = F.coalesce(
        *(F.when(cond, rank) for rank, cond in enumerate(conditions, 1)),
        F.lit(None).cast("int"),
    )
    return sales.filter(reduce(or_, conditions, F.lit(False))).withColumns(
        {"series_rank": rank, "position": F.row_number().over(series_window())}
    )


def flag_outliers(
    df: DataFrame, by: Sequence[str] = SERIES_KEY, multiplier: float = 3.0
) -> DataFrame:
    """Add each group's ``upper_fence`` (Q3 + ``multiplier`` x IQR) and flag sales above it in ``is_outlier``."""
    if "sales" not in df.columns:
        return df.withColumns(
            {"upper_fence": F.lit(None).cast("double"), "is_outlier": F.lit(False)}
        )
    if set(SERIES_KEY) <= set(by):
        df = df.withColumn(
            "quartiles",
            F.percentile("sales", [0.25, 0.75]).over(Window.partitionBy(*by)),
        )
    else:
        # Groups spanning multiple series are unbounded in size, so avoid loading one into a single task.
        quartiles = describe_groups(df, "sales", by).select(
            *by, F.array("q25", "q75").alias("quartiles")
        )
        df = join_null_safe(df, quartiles, by, "left")
    q1 = F.col("quartiles")[0]
    q3 = F.col("quartiles")[1]
    upper_fence = q3 + multiplier * (q3 - q1)
    is_outlier = F.coalesce(F.col("sales") - upper_fence > EPSILON, F.lit(False))
    return df.withColumns({"upper_fence": upper_fence, "is_outlier": is_outlier}).drop(
        "quartiles"
    )


def with_disruption_flag(
    df: DataFrame, periods: Sequence[tuple[dt.date, dt.date]] = DISRUPTIONS
) -> DataFrame:
    """Add ``in_disruption``, set to 1 for dates within any of the ``periods`` (inclusive)."""
    conditions = [F.col("date").between(start, end) for start, end in periods]
    return df.withColumn("in_disruption", flag(reduce(or_, conditions, F.lit(False))))


def classify_zeros(
    sales: DataFrame, periods: Sequence[tuple[dt.date, dt.date]] = DISRUPTIONS
) -> DataFrame:
    """Add ``zero_class``, which classifies zero-sales rows by cause.

    The class is ``structural`` if the series never has sales, otherwise ``event_driven`` during a disruption,
    otherwise ``intermittent``. It is null for all other rows.
    """
    is_all_zero = F.max(F.abs("sales")).over(Window.partitionBy(*SERIES_KEY)) == 0
    zero_class = (
        F.when(is_all_zero, "structural")
        .when(F.col("in_disruption") == 1, "event_driven")
        .otherwise("intermittent")
    )
    return with_disruption_flag(sales, periods).withColumn(
        "zero_class", F.when(F.col("sales") == 0, zero_class)
    )


def compute_zero_share_by_family(sales: DataFrame) -> DataFrame:
    """Compute the share of zero-sales rows and the number of all-zero series per family."""
    series_counts = sales.groupBy(*SERIES_KEY).agg(
        F.count("sales").alias("rows"), F.count_if(F.col("sales") == 0).alias("zeros")
    )
    return series_counts.groupBy("family").agg(
        F.sum("rows").alias("n_rows"),
        F.sum("zeros").alias("n_zero"),
        F.try_divide(100 * F.sum("zeros"), F.sum("rows")).alias("zero_pct"),
        F.count("*").alias("n_series"),
        F.count_if((F.col("rows") > 0) & (F.col("zeros") == F.col("rows"))).alias(
            "n_structural"
        ),
    )


def _is_series(store_nbr: int, family: str) -> Column:
    return (F.col("store_nbr") == store_nbr) & (F.col("family") == family)
