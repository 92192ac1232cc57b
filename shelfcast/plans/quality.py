"""Data quality queries for sales: coverage, gaps, outliers, zero sales and holdout splits."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.keys import ROW_KEY, SERIES_KEY
from shelfcast.operators import series
from shelfcast.operators.splits import (
    BASELINE_HOLDOUT_DAYS,
    MODEL_HOLDOUT_DAYS,
    Timeline,
)
from shelfcast.sources.inputs import Inputs


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, date range and completeness of each series."""
    return series.compute_series_coverage(Inputs(spark, data_dir).sales)


def panel_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date gaps in each series, where row-based lags diverge from calendar lags."""
    return series.find_series_gaps(Inputs(spark, data_dir).series)


def first_series_extract(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Extract the first ``count`` series in key order for inspection."""
    extract = series.select_first_series(Inputs(spark, data_dir).sales, count)
    return extract.select(*ROW_KEY, "sales", "onpromotion", "series_rank", "position")


def one_series_extract(
    spark: SparkSession, data_dir: str, store_nbr: int, family: str
) -> DataFrame:
    """Extract the series for one store and family, warning if it does not exist."""
    return series.select_series(Inputs(spark, data_dir).sales, store_nbr, family)


def flag_sales_outliers(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = SERIES_KEY,
    multiplier: float = 3.0,
) -> DataFrame:
    """Flag high outliers within each group (per series by default) without dropping rows."""
    return series.flag_outliers(
        Inputs(spark, data_dir).series.select(*ROW_KEY, "sales"), by, multiplier
    )


def zero_sales_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag known disruptions and classify each zero as structural, event-driven or intermittent."""
    return series.classify_zeros(
        Inputs(spark, data_dir).series.select(*ROW_KEY, "sales")
    )


def zero_share_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of zero-sales rows and the number of all-zero series per family."""
    return series.compute_zero_share_by_family(Inputs(spark, data_dir).sales)


def temporal_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign train/test labels for the 15-day and 30-day holdouts and a 15-day holdout ending 15 days earlier."""
    inputs = Inputs(spark, data_dir)
    timeline = Timeline.of(inputs.as_stored("daily_sales"))
    earlier_end = timeline.last - dt.timedelta(BASELINE_HOLDOUT_DAYS)
    return inputs.sales.select(
        *ROW_KEY,
        "sales",
        timeline.holdout(BASELINE_HOLDOUT_DAYS).label.alias("split_15"),
        timeline.holdout(MODEL_HOLDOUT_DAYS).label.alias("split_30"),
        timeline.holdout(BASELINE_HOLDOUT_DAYS, earlier_end).label.alias(
            "split_earlier"
        ),
    )
