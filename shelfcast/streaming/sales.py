"""Streaming jobs for incoming sales. Results match a batch run even with late or duplicate rows."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions import metrics
from shelfcast.functions.arithmetic import total
from shelfcast.functions.windows import WEEK, lag_days
from shelfcast.keys import ROW_KEY, SERIES_KEY
from shelfcast.operators.accuracy import RMSLE_TARGET
from shelfcast.operators.inventory import (
    STOCKOUT_DAYS,
    detect_stockouts,
    find_zero_sales_runs,
)
from shelfcast.operators.naive import with_seasonal_naive
from shelfcast.operators.panel import build_panel
from shelfcast.operators.promotions import BASELINE_ROWS, is_promoted, promo_lift
from shelfcast.sources import files
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import get_table_ddl
from shelfcast.streaming.base import (
    IncrementalAggregationJob,
    IncrementalRecomputeJob,
    StreamJob,
)
from shelfcast.streaming.ledger import Ledger, collect_distinct_dates


class EnrichedSales(StreamJob):
    """Appends deduplicated sales rows, enriched with store attributes, oil price and a national holiday flag."""

    def __init__(self, spark: SparkSession, output_dir: str | None, data_dir: str):
        super().__init__(spark, output_dir)
        extra_ddl = "city string, state string, type string, cluster int, dcoilwtico double, is_national_holiday int"
        self._panel = Ledger(
            spark,
            files.join_path(self.output_dir, "table"),
            f"{get_table_ddl('daily_sales')}, {extra_ddl}",
        )
        self._inputs = Inputs(spark, data_dir)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id >= self._panel.n_batches:
            new_df = self._panel.unseen(batch_df)
            inputs = self._inputs
            self._panel.append(
                build_panel(new_df, inputs.stores, inputs.oil, inputs.holidays)
            )

    def result(self) -> DataFrame:
        return self._panel.rows()


class DailyTotals(IncrementalAggregationJob):
    """Maintains total and promoted sales per date and family."""

    ddl = "date date, family string, n_stores bigint, total_sales double, n_promoted bigint, promoted_sales double"
    key = ("date", "family")

    def increments(self, new_df: DataFrame) -> DataFrame:
        return new_df.groupBy(*self.key).agg(
            F.count("*").alias("n_stores"),
            total("sales").alias("total_sales"),
            F.count_if(is_promoted()).alias("n_promoted"),
            total(F.when(is_promoted(), F.col("sales"))).alias("promoted_sales"),
        )


class ForecastMonitor(IncrementalAggregationJob):
    """Tracks the seasonal naive forecast's RMSLE per family and week, and alerts when it misses the target."""

    ddl = "family string, week_start date, n bigint, squared_errors double"
    key = ("family", "week_start")
    date_column = "week_start"

    def increments(self, new_df: DataFrame) -> DataFrame:
        """Aggregate forecast errors, scoring each pair of rows one week apart in the batch that completes the pair."""
        df = new_df.withColumn("is_fresh", F.lit(True))
        if self.table.version >= 0:
            offsets = (-WEEK, WEEK)
            dates = {
                day + dt.timedelta(offset)
                for day in collect_distinct_dates(new_df)
                for offset in offsets
            }
            shifted_df = new_df.withColumn(
                "date", F.explode(F.array(*[F.date_add("date", n) for n in offsets]))
            )
            matched_df = self.ledger.rows_on(dates).join(
                shifted_df, ROW_KEY, "left_semi"
            )
            df = df.unionByName(
                matched_df.join(new_df, ROW_KEY, "left_anti").withColumn(
                    "is_fresh", F.lit(False)
                )
            )
        scored_df = with_seasonal_naive(df).withColumn(
            "is_new", F.col("is_fresh") | lag_days("is_fresh", WEEK)
        )
        return (
            scored_df.filter("is_new")
            .dropna(subset=["sales", "prediction"])
            .groupBy("family", F.trunc("date", "week").alias("week_start"))
            .agg(
                F.count("*").alias("n"),
                F.sum(metrics.squared_log_error()).alias("squared_errors"),
            )
        )

    def result(self) -> DataFrame:
        rmsle = F.sqrt(F.col("squared_errors") / F.col("n"))
        return self.table.read().select(
            *self.key, "n", rmsle.alias("rmsle"), (rmsle >= RMSLE_TARGET).alias("alert")
        )


class PromoLift(IncrementalRecomputeJob):
    """Maintains promotion lift events, updating or retracting them when a late row changes their baseline."""

    ddl = "store_nbr bigint, family string, date date, sales double, baseline double, lift double"
    key = ROW_KEY
    rows_before = BASELINE_ROWS

    def compute(self, sales_df: DataFrame) -> DataFrame:
        return promo_lift(sales_df).drop("onpromotion")

    def revise(
        self, history_df: DataFrame, affected_df: DataFrame, min_date: dt.date
    ) -> tuple[DataFrame, DataFrame]:
        def filter_affected_events(df: DataFrame) -> DataFrame:
            return (
                df.join(affected_df, SERIES_KEY)
                .filter(F.col("date") >= F.col("first_fresh"))
                .drop("first_fresh")
            )

        existing_df = self.table.read().filter(F.col("date") >= min_date)
        return filter_affected_events(existing_df), filter_affected_events(
            self.compute(history_df)
        )


class StockoutAlerts(IncrementalRecomputeJob):
    """Maintains alerts for likely stockouts. Late rows may extend, merge or retract them."""

    ddl = (
        "store_nbr bigint, family string, start_date date, end_date date, n_days int, "
        "baseline double, lost_units double"
    )
    key = (*SERIES_KEY, "start_date")
    rows_before = STOCKOUT_DAYS + BASELINE_ROWS

    def compute(self, sales_df: DataFrame) -> DataFrame:
        return detect_stockouts(find_zero_sales_runs(sales_df))

    def revise(
        self, history_df: DataFrame, affected_df: DataFrame, min_date: dt.date
    ) -> tuple[DataFrame, DataFrame]:
        """Return the alerts that new rows may have invalidated, and their replacements.

        A zero-sales run that reached ``STOCKOUT_DAYS`` before the first new row either already has an alert or can
        never qualify. Its start date and baseline are reused from that alert, so long runs are never rescanned in full.
        """

        def filter_affected_runs(df: DataFrame) -> DataFrame:
            filtered_df = df.join(affected_df, SERIES_KEY).filter(
                F.datediff("first_fresh", "end_date") <= 1
            )
            return filtered_df.withColumn(
                "is_old", F.datediff("first_fresh", "start_date") >= STOCKOUT_DAYS
            )

        stale_df = filter_affected_runs(
            self.table.read().filter(F.col("end_date") >= min_date - dt.timedelta(1))
        )
        run_start = F.struct("start_date", "baseline")
        known_starts_df = stale_df.filter("is_old").select(
            *SERIES_KEY, run_start.alias("known")
        )
        runs_df = filter_affected_runs(find_zero_sales_runs(history_df)).join(
            known_starts_df, SERIES_KEY, "left"
        )
        merged_df = runs_df.withColumn(
            "origin", F.when(F.col("is_old"), F.col("known")).otherwise(run_start)
        )
        return stale_df, detect_stockouts(
            merged_df.select(*SERIES_KEY, "end_date", "origin.*")
        )
