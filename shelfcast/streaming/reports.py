"""Streaming job for sales corrections reported by stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.keys import ROW_KEY
from shelfcast.operators.corrections import has_complete_key
from shelfcast.sources import files
from shelfcast.sources.schemas import get_table_ddl
from shelfcast.streaming.base import IncrementalAggregationJob
from shelfcast.streaming.ledger import Ledger


class LatestReports(IncrementalAggregationJob):
    """Maintains the latest report and the report count for each store, family and date.

    Reports with an incomplete key are quarantined in ``set_aside``.
    """

    source_table = "sales_reports"
    source_key = ("report_id",)
    ddl = (
        "store_nbr bigint, family string, date date, report_id bigint, sales double, onpromotion int, "
        "n_reports bigint, received_at timestamp_ntz"
    )
    key = ROW_KEY

    def __init__(self, spark: SparkSession, output_dir: str | None):
        super().__init__(spark, output_dir)
        quarantine_dir = files.join_path(self.output_dir, "incomplete_reports")
        self.set_aside = Ledger(
            spark, quarantine_dir, get_table_ddl(self.source_table), self.source_key
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.set_aside.admit(batch_df.filter(~has_complete_key()), batch_id)
        super().apply_batch(batch_df.filter(has_complete_key()), batch_id)

    def increments(self, new_df: DataFrame) -> DataFrame:
        return self.combine(new_df.withColumn("n_reports", F.lit(1)))

    def combine(self, df: DataFrame) -> DataFrame:
        latest_report = F.max(
            F.struct("received_at", "report_id", "sales", "onpromotion")
        )
        combined_df = df.groupBy(*self.key).agg(
            latest_report.alias("winner"), F.sum("n_reports").alias("n_reports")
        )
        return combined_df.select(*self.key, "winner.*", "n_reports")

    def result(self) -> DataFrame:
        return self.table.read().drop("received_at")
