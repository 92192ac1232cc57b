"""Base classes for streaming jobs: the file source, restart handling, and two incremental update strategies."""

import datetime as dt
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.keys import ROW_KEY, SERIES_KEY
from shelfcast.sources import files
from shelfcast.sources.incremental import KeyedTable
from shelfcast.sources.schemas import SCHEMAS, get_table_ddl
from shelfcast.sources.tables import materialize, new_scratch_path
from shelfcast.streaming.ledger import (
    Ledger,
    SeriesIndex,
    collect_distinct_dates,
    date_filter,
)


class StreamJob(ABC):
    """Base job that streams incoming Parquet files into an output table in ``output_dir``.

    On restart, Spark replays the interrupted micro-batch. Commits are keyed by batch ID, so a
    replay neither loses nor duplicates rows.
    """

    source_table: ClassVar[str] = "daily_sales"

    def __init__(self, spark: SparkSession, output_dir: str | None):
        self.spark = spark
        self.output_dir = output_dir or new_scratch_path(spark, "stream")

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output table."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last committed batch."""

    def start(
        self, input_path: str, files_per_batch: int = 0, trigger_interval: str = ""
    ) -> StreamingQuery:
        """Start or resume the query on a directory or glob. Without ``trigger_interval``, it stops once caught up."""
        reader = self.spark.readStream.schema(SCHEMAS[self.source_table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            reader.parquet(input_path)
            .writeStream.foreachBatch(self.apply_batch)
            .option(
                "checkpointLocation", files.join_path(self.output_dir, "checkpoint")
            )
            .trigger(**trigger)
            .start()
        )

    def run(
        self, input_path: str, files_per_batch: int = 0, trigger_interval: str = ""
    ) -> DataFrame:
        """Start the query, wait for it to terminate, and return the output table."""
        self.start(input_path, files_per_batch, trigger_interval).awaitTermination()
        return self.result()


class UpsertJob(StreamJob):
    """Base job that deduplicates each batch against the ledger and upserts into a table with one row per ``key``."""

    ddl: ClassVar[str]
    key: ClassVar[Sequence[str]]
    source_key: ClassVar[Sequence[str]] = ROW_KEY

    def __init__(self, spark: SparkSession, output_dir: str | None):
        super().__init__(spark, output_dir)
        self.ledger = Ledger(
            spark,
            files.join_path(self.output_dir, "ledger"),
            get_table_ddl(self.source_table),
            self.source_key,
        )
        self.table = KeyedTable(
            spark, files.join_path(self.output_dir, "table"), self.ddl, self.key
        )

    @abstractmethod
    def update(self, new_df: DataFrame, batch_id: int) -> None:
        """Commit the table changes caused by previously unseen rows."""

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.version < batch_id:
            self.update(self.ledger.admit(batch_df, batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class IncrementalAggregationJob(UpsertJob):
    """Base job for mergeable aggregates, such as sums. Merges each batch's partial aggregates into the stored rows."""

    date_column: ClassVar[str] = "date"

    @abstractmethod
    def increments(self, new_df: DataFrame) -> DataFrame:
        """Return partial aggregates of the new rows, with the table's columns and one row per key."""

    def combine(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per key. By default, sum the non-key columns."""
        value_columns = [name for name in df.columns if name not in self.key]
        return df.groupBy(*self.key).agg(
            *[F.sum(name).alias(name) for name in value_columns]
        )

    def update(self, new_df: DataFrame, batch_id: int) -> None:
        updates_df = self.increments(new_df)
        if self.table.version >= 0:
            updates_df = materialize(updates_df, "increments")
            existing_df = self.table.read().filter(
                date_filter(
                    collect_distinct_dates(updates_df, self.date_column),
                    self.date_column,
                )
            )
            updates_df = self.combine(
                updates_df.unionByName(
                    existing_df.join(updates_df, list(self.key), "left_semi")
                )
            )
        self.table.upsert(updates_df)


class IncrementalRecomputeJob(UpsertJob):
    """Base job for order-dependent results. Reruns the batch operator on the affected range of each series."""

    rows_before: ClassVar[int]

    def __init__(self, spark: SparkSession, output_dir: str | None):
        super().__init__(spark, output_dir)
        self.index = SeriesIndex(
            spark, files.join_path(self.output_dir, "series_months"), self.ledger
        )

    @abstractmethod
    def compute(self, sales_df: DataFrame) -> DataFrame:
        """Compute the output rows for complete series."""

    @abstractmethod
    def revise(
        self, history_df: DataFrame, affected_df: DataFrame, min_date: dt.date
    ) -> tuple[DataFrame, DataFrame]:
        """Return the stored rows that new sales may have invalidated, and their replacements.

        ``affected_df`` holds each affected series' ``first_fresh`` date, and ``min_date`` is the earliest of these.
        ``history_df`` holds each series' sales from that date on, plus at least ``rows_before`` prior rows if available.
        """

    def update(self, new_df: DataFrame, batch_id: int) -> None:
        self.index.record(new_df, batch_id)
        if self.table.version < 0 or not (dates := collect_distinct_dates(new_df)):
            self.table.upsert(self.compute(new_df))
            return
        affected_df = materialize(
            new_df.groupBy(*SERIES_KEY).agg(F.min("date").alias("first_fresh")),
            "touched",
        )
        stale_df, revised_df = self.revise(
            self.index.context(affected_df, self.rows_before), affected_df, min(dates)
        )
        revised_df = materialize(revised_df, "revised")
        self.table.upsert(
            revised_df, withdrawn=stale_df.join(revised_df, list(self.key), "left_anti")
        )
