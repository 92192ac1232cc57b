"""Persistent record of the rows a stream has ingested.

Rows can arrive weeks late and none may be dropped, so no watermark could safely expire Spark's state. State
is kept in a Parquet table instead, and each batch reads only the month partitions it needs.
"""

import datetime as dt
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.functions.joins import union_all
from shelfcast.keys import ROW_KEY, SERIES_KEY
from shelfcast.sources import files
from shelfcast.sources.incremental import COMMIT_MARKER, count_versions
from shelfcast.sources.tables import materialize, create_local_dataframe, write_table

# Number of equal-sized segments compacted into one, so reading n batches takes about log(n) segments.
MERGE_FACTOR = 8

# Months needed by less than this fraction of a batch's series are read separately, so their join can be broadcast.
_RARE_SHARE = 0.01


def collect_distinct_dates(
    rows: DataFrame, column: str = "date"
) -> set[dt.date | None]:
    """Collect a batch's distinct dates to the driver. The result is small: at most one value per calendar day."""
    return {day for (day,) in rows.select(column).distinct().collect()}


def date_filter(dates: Collection[dt.date | None], column: str = "date") -> Column:
    """Build a predicate for the given dates that can be pushed down to the scan."""
    predicate = F.col(column).isin([day for day in dates if day is not None])
    return predicate | F.isnull(column) if None in dates else predicate


def _month() -> Column:
    return F.trunc("date", "month")


class BatchLog:
    """Append-only log of batches with a ``date`` column, partitioned by month by default.

    A segment is a directory holding a contiguous range of batches. It is visible once its commit marker is written.
    """

    def __init__(self, spark: SparkSession, path: str, ddl: str, by_month: bool = True):
        self._spark = spark
        self._path = path
        self._ddl = ddl
        self._partitions = ["month"] if by_month else []

    @property
    def n_batches(self) -> int:
        """Number of committed batches, which is also the next batch ID."""
        return count_versions(lambda batch_id: self._has(batch_id, 1))

    def append(self, rows: DataFrame) -> None:
        """Run any pending compaction, then commit the next batch."""
        batch_id, size = self.n_batches, MERGE_FACTOR
        while batch_id and batch_id % size == 0:
            if not self._has(batch_id - size, size):
                merged_df = self._read(self._parts(batch_id - size, batch_id))
                self._write(merged_df.hint("rebalance", "date"), batch_id - size, size)
            size *= MERGE_FACTOR
        self._write(rows, batch_id, 1)

    def batch(self, batch_id: int) -> DataFrame:
        """Read the rows of one batch."""
        return self._read([self._folder(batch_id, 1)])

    def rows(self, months: Collection[dt.date | None] | None = None) -> DataFrame:
        """Read the rows for the given months, each identified by its first day. Defaults to all months."""
        return self._read(self._parts(0, self.n_batches), months)

    def rows_on(self, dates: Collection[dt.date | None]) -> DataFrame:
        """Read the rows for the given dates."""
        return self.rows({day and day.replace(day=1) for day in dates}).filter(
            date_filter(dates)
        )

    def _parts(self, start: int, end: int) -> list[str]:
        """Return the paths of the fewest committed segments that cover the batch IDs in ``[start, end)``."""
        segments, size = [], 1
        while size * MERGE_FACTOR <= end - start:
            size *= MERGE_FACTOR
        while start < end:
            if size == 1 or start + size <= end and self._has(start, size):
                segments.append(self._folder(start, size))
                start += size
            else:
                size //= MERGE_FACTOR
        return segments

    def _read(
        self, segments: Sequence[str], months: Collection[dt.date | None] | None = None
    ) -> DataFrame:
        if not segments:
            return create_local_dataframe(self._spark, [], self._ddl)
        df = union_all(
            self._spark.read.schema(f"{self._ddl}, month date").parquet(segment)
            for segment in segments
        )
        return (df if months is None else df.filter(date_filter(months, "month"))).drop(
            "month"
        )

    def _write(self, rows: DataFrame, start: int, size: int) -> None:
        output_df = rows.to(StructType.fromDDL(self._ddl)).withColumn("month", _month())
        write_table(
            output_df.sortWithinPartitions("month", "date"),
            self._folder(start, size),
            self._partitions,
        )
        files.write_text(
            self._spark, files.join_path(self._folder(start, size), COMMIT_MARKER), ""
        )

    def _has(self, start: int, size: int) -> bool:
        return files.exists(
            self._spark, files.join_path(self._folder(start, size), COMMIT_MARKER)
        )

    def _folder(self, start: int, size: int) -> str:
        return files.join_path(
            self._path,
            f"version={start}" if size == 1 else f"versions={start}-{start + size - 1}",
        )


class Ledger(BatchLog):
    """Deduplicated log that stores each row of a stream under the batch that first delivered it."""

    def __init__(
        self, spark: SparkSession, path: str, ddl: str, key: Sequence[str] = ROW_KEY
    ):
        super().__init__(spark, path, ddl)
        self._key = list(key)

    def unseen(self, batch_df: DataFrame) -> DataFrame:
        """Deduplicate the batch and drop keys already in the ledger. For a small batch, the ledger is not shuffled."""
        df = batch_df.dropDuplicates(self._key)
        if not self.n_batches:
            return df
        df = materialize(df, "batch")
        return df.join(
            self.rows_on(collect_distinct_dates(df)).join(df, self._key, "left_semi"),
            self._key,
            "left_anti",
        )

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Append and return the batch's new rows. Idempotent: a replayed batch returns the same rows."""
        if batch_id >= self.n_batches:
            self.append(self.unseen(batch_df))
        return self.batch(batch_id)


class SeriesIndex:
    """Ledger row counts per series and month, used to determine how far back to read each series."""

    def __init__(self, spark: SparkSession, path: str, ledger: Ledger):
        self._counts = BatchLog(
            spark,
            path,
            "store_nbr bigint, family string, date date, n bigint",
            by_month=False,
        )
        self._ledger = ledger

    def record(self, new_df: DataFrame, batch_id: int) -> None:
        """Append the counts of a batch's new rows. Replayed batches are skipped."""
        if batch_id >= self._counts.n_batches:
            self._counts.append(
                new_df.groupBy(*SERIES_KEY, _month().alias("date")).agg(
                    F.count("*").alias("n")
                )
            )

    def context(self, affected_df: DataFrame, rows_before: int) -> DataFrame:
        """Read each affected series from ``first_fresh`` on, plus at least ``rows_before`` prior rows if available.

        Only the required months are scanned, and each is filtered to the series that need it.
        """
        counts_df = (
            self._counts.rows()
            .withColumnRenamed("date", "month")
            .join(affected_df, SERIES_KEY)
        )
        prior_count = F.when(
            F.col("month") < F.trunc("first_fresh", "month"), F.col("n")
        )
        window = (
            Window.partitionBy(*SERIES_KEY)
            .orderBy(F.desc("month"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        months_df = counts_df.groupBy(*SERIES_KEY, "month").agg(
            F.sum(F.sum(prior_count)).over(window).alias("found")
        )
        required_df = materialize(
            months_df.filter(F.zeroifnull("found") < rows_before), "wanted-months"
        )

        series_counts = dict(required_df.groupBy("month").count().collect())
        rare_months = {
            month
            for month, n in series_counts.items()
            if n < _RARE_SHARE * max(series_counts.values())
        }
        scans = [(series_counts.keys() - rare_months, required_df)]
        if rare_months:
            scans.append(
                (
                    rare_months,
                    materialize(
                        required_df.filter(date_filter(rare_months, "month")),
                        "rare-months",
                    ),
                )
            )
        return union_all(
            self._ledger.rows(months)
            .withColumn("month", _month())
            .join(keys_df, [*SERIES_KEY, "month"], "left_semi")
            for months, keys_df in scans
        ).drop("month")
