"""Entry points that run the streaming jobs on an input directory, where new data arrives as additional files.

Each call processes the files not yet checkpointed in ``output_dir`` and returns the output table. Optionally,
``files_per_batch`` caps the batch size, and a trigger interval ``every``, such as "5 minutes", keeps the job running.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import files
from shelfcast.sources.inputs import Inputs
from shelfcast.streaming.base import StreamJob
from shelfcast.streaming.reports import LatestReports
from shelfcast.streaming.sales import (
    DailyTotals,
    EnrichedSales,
    ForecastMonitor,
    PromoLift,
    StockoutAlerts,
)


def stream_latest_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
    every: str = "",
) -> DataFrame:
    """Maintain the latest correction for each store, family and date."""
    return _run_stream_job(
        LatestReports(spark, output_dir), data_dir, files_per_batch, every
    )


def stream_daily_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
    every: str = "",
) -> DataFrame:
    """Maintain daily totals per family, handling late and duplicate rows."""
    return _run_stream_job(
        DailyTotals(spark, output_dir), data_dir, files_per_batch, every
    )


def stream_enriched_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
    every: str = "",
) -> DataFrame:
    """Enrich sales rows with store attributes, oil price and a national holiday flag, and append to a panel table."""
    return _run_stream_job(
        EnrichedSales(spark, output_dir, data_dir), data_dir, files_per_batch, every
    )


def stream_promo_lift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
    every: str = "",
) -> DataFrame:
    """Compute promotion lift, updating it when late rows change a baseline."""
    return _run_stream_job(
        PromoLift(spark, output_dir), data_dir, files_per_batch, every
    )


def stream_forecast_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
    every: str = "",
) -> DataFrame:
    """Monitor the naive forecast's weekly error per family, and alert when it misses the target."""
    return _run_stream_job(
        ForecastMonitor(spark, output_dir), data_dir, files_per_batch, every
    )


def stream_stockout_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = 0,
    every: str = "",
) -> DataFrame:
    """Alert on a week or more of zero sales in a series that normally sells."""
    return _run_stream_job(
        StockoutAlerts(spark, output_dir), data_dir, files_per_batch, every
    )


def _run_stream_job(
    job: StreamJob, data_dir: str, files_per_batch: int, every: str
) -> DataFrame:
    input_path = Inputs(job.spark, data_dir).path(job.source_table)
    if files.is_file(job.spark, input_path):
        # The streaming file source rejects a single file path, but accepts a glob that matches one file.
        input_path = files.join_path(data_dir, f"{{{job.source_table}.parquet}}")
    return job.run(input_path, files_per_batch, every)
