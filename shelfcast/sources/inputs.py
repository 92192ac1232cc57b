"""Readers for a retail chain's input tables."""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.joins import union_all
from shelfcast.functions.skew import (
    SKEW_THRESHOLD_ROWS,
    TASK_ROWS,
    deduplicate_sales,
    has_skewed_group,
    get_num_partitions,
)
from shelfcast.keys import ROW_KEY, SERIES_KEY, STORE_DAY_KEY
from shelfcast.session import map_concurrently
from shelfcast.sources import files
from shelfcast.sources.csv_lines import leaves_quote_open
from shelfcast.sources.schemas import CORE_TABLES, SCHEMAS, SchemaError, check_schema
from shelfcast.sources.tables import materialize, get_checkpoint_dir

log = logging.getLogger(__name__)

# RFC 4180: embedded quotes are escaped by doubling, and whitespace is part of the field.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Minimum number of stores needed for balanced partitions when partitioning by store.
_MIN_STORES = 16

# Spark, Parquet and codec errors that indicate corrupt files, as opposed to executor loss or a throttled read.
_CORRUPTION_ERROR_PATTERN = re.compile(
    "is not a Parquet file|corrupted file|UNABLE_TO_INFER_SCHEMA|ParquetDecodingException|TProtocolException"
    "|ChecksumException|FAILED_TO_UNCOMPRESS|PARSING_ERROR|ZstdIOException|ZipException"
)


@dataclass(frozen=True)
class Inputs:
    """Lazy access to the tables at ``<folder>/<name>.parquet``, each a single file or a directory.

    Upstream sources resend rows, so the properties deduplicate them. Even millions of duplicates of one row
    do not skew a partition, because they are deduplicated map-side before any shuffle.
    """

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return a table's Parquet path."""
        return files.join_path(self.folder, f"{table}.parquet")

    def as_stored(self, table: str) -> DataFrame:
        """Read a table without deduplicating, for queries that are unaffected by duplicates or must count them."""
        schema = SCHEMAS[table]
        # A partitioned table would otherwise have its partition columns last.
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(table))
            .selectExpr(*schema.names)
        )

    def fingerprint(self, tables: Sequence[str]) -> int:
        """Hash the tables' file paths, sizes and modification times to detect when any file is rewritten."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        listing = reader.load([self.path(table) for table in tables])
        return listing.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]

    @property
    def sales(self) -> DataFrame:
        """Deduplicated sales for aggregation and filtering. Filters are pushed down to the scan."""
        return self.as_stored("daily_sales").dropDuplicates(ROW_KEY)

    @property
    def series(self) -> DataFrame:
        """Deduplicated sales partitioned by series, so per-series windows need no further shuffle or sort."""
        return deduplicate_sales(
            self.as_stored("daily_sales"), SERIES_KEY, hot=self.has_hot_series
        )

    @cached_property
    def has_hot_series(self) -> bool:
        """Whether any series has too many duplicate rows for a single task."""
        return has_skewed_group(self.as_stored("daily_sales"), SERIES_KEY)

    @property
    def store_days(self) -> DataFrame:
        """Deduplicated sales for joins and windows keyed by store and date."""
        return deduplicate_sales(
            self.as_stored("daily_sales"), STORE_DAY_KEY, hot=self.has_hot_store_day
        )

    @cached_property
    def has_hot_store_day(self) -> bool:
        """Whether any (store, date) key has too many rows for a single task."""
        return self._sizes.largest_store_day > SKEW_THRESHOLD_ROWS

    @cached_property
    def store_tasks(self) -> int | None:
        """The partition count for partitioning by store, or None if a store would overload a task or cause skew."""
        min_partitions = max(
            2 * self.spark.sparkContext.defaultParallelism, _MIN_STORES
        )
        fits_in_task = self._sizes.largest_store <= min(
            TASK_ROWS, self._sizes.total / min_partitions
        )
        return (
            get_num_partitions(self.spark, self._sizes.total)
            if fits_in_task and not self.has_hot_store_day
            else None
        )

    @cached_property
    def _sizes(self) -> Row:
        stores = self.store_day_counts.groupBy("store_nbr").agg(
            F.sum("count").alias("n"), F.max("count").alias("day")
        )
        size_exprs = {
            "total": F.sum("n"),
            "largest_store": F.max("n"),
            "largest_store_day": F.max("day"),
        }
        return stores.agg(
            *[F.zeroifnull(expr).alias(name) for name, expr in size_exprs.items()]
        ).first()

    @cached_property
    def store_day_counts(self) -> DataFrame:
        """Raw row counts per store and date, materialized to avoid scanning sales when only the keys are needed."""
        return materialize(
            self.as_stored("daily_sales").groupBy(*STORE_DAY_KEY).count(), "store-days"
        )

    def count_sales(self) -> int:
        """Count distinct sales rows, aggregating each series' dates into bitmaps to avoid shuffling raw rows."""
        day = F.unix_date("date")
        grouped = self.as_stored("daily_sales").groupBy(
            *SERIES_KEY, F.shiftright(day, 6)
        )
        bitmaps = grouped.agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), day)).alias(
                "days"
            )
        )
        return bitmaps.agg(F.zeroifnull(F.sum(F.bit_count("days")))).first()[0]

    @property
    def future_days(self) -> DataFrame:
        """The days to forecast, with their planned promotions."""
        return self.as_stored("future_days").dropDuplicates(ROW_KEY)

    @property
    def traffic(self) -> DataFrame:
        """Point-of-sale transaction counts per store and date."""
        return self.as_stored("store_traffic").dropDuplicates(STORE_DAY_KEY)

    @property
    def stores(self) -> DataFrame:
        """Each store's location, type and cluster."""
        return self.as_stored("stores")

    @property
    def oil(self) -> DataFrame:
        """Daily oil prices, with missing values left unfilled."""
        return self.as_stored("oil_prices")

    @property
    def holidays(self) -> DataFrame:
        """Holidays and events. A date may have multiple rows, including duplicates."""
        return self.as_stored("holidays_events")

    @property
    def margins(self) -> DataFrame:
        """Each family's prices, cost and salvage value per unit."""
        return self.as_stored("family_margins")

    @property
    def promo_candidates(self) -> DataFrame:
        """Candidate promotions per store and week."""
        return self.as_stored("promo_candidates")


class LoadedInput(NamedTuple):
    """An input DataFrame and its source format, ``parquet`` or ``csv``."""

    rows: DataFrame
    source: str


def read_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read well-formed CSV with a table's declared schema, failing fast on malformed records.

    Large files are split across tasks, except those in which an initial scan finds multiline quoted fields.
    Use ``sources.csv_lines`` for input that may be malformed.
    """

    def read(paths: list[str], multi_line: bool) -> DataFrame:
        reader = spark.read.schema(SCHEMAS[table]).options(**CSV_DIALECT)
        return reader.csv(
            paths, multiLine=multi_line, enforceSchema=False, mode="FAILFAST"
        )

    by_file = (
        spark.read.text(path)
        .groupBy("_metadata.file_path")
        .agg(F.bool_or(leaves_quote_open("value")))
        .collect()
    )
    modes = {is_multiline for _, is_multiline in by_file}
    if len(modes) < 2:
        return read([path], any(modes))
    return union_all(
        read(
            [unquote(file) for file, is_multiline in by_file if is_multiline == mode],
            mode,
        )
        for mode in modes
    )


def load_input(
    spark: SparkSession, table: str, parquet_dir: str, csv_dir: str
) -> LoadedInput:
    """Load ``<table>.parquet``, falling back to ``<table>.csv`` if it is missing, corrupt or has the wrong schema.

    Any other error is re-raised, since the CSV may be stale and a retry may succeed.
    """
    parquet_path = Inputs(spark, parquet_dir).path(table)
    csv_path = files.join_path(csv_dir, f"{table}.csv")
    if files.exists(spark, parquet_path):
        try:
            return LoadedInput(
                _read_verified_parquet(Inputs(spark, parquet_dir), table), "parquet"
            )
        except (Py4JJavaError, PySparkException, SchemaError) as error:
            if not isinstance(
                error, SchemaError
            ) and not _CORRUPTION_ERROR_PATTERN.search(str(error)):
                raise
            log.warning(
                "%s is unreadable, falling back to CSV: %.300s", parquet_path, error
            )
    if not files.exists(spark, csv_path):
        raise FileNotFoundError(
            f"Input '{table}' has neither a readable {parquet_path} nor {csv_path}"
        )
    return LoadedInput(read_csv(spark, csv_path, table), "csv")


def load_inputs(
    spark: SparkSession, parquet_dir: str, csv_dir: str
) -> dict[str, LoadedInput]:
    """Load the six core inputs from Parquet with CSV fallback, keyed by table name."""
    loaded = map_concurrently(
        spark, lambda name: load_input(spark, name, parquet_dir, csv_dir), CORE_TABLES
    )
    return dict(zip(CORE_TABLES, loaded))


def _read_verified_parquet(inputs: Inputs, table: str) -> DataFrame:
    spark = inputs.spark
    raw_df = spark.read.parquet(inputs.path(table))
    check_schema(table, raw_df.schema, SCHEMAS[table])
    df = raw_df.select(*SCHEMAS[table].names)
    # A valid footer can hide corrupt pages, so decode all of them. The marker skips this scan for unchanged files.
    marker_path = files.join_path(
        get_checkpoint_dir(spark),
        "shelfcast-verified",
        str(inputs.fingerprint([table])),
    )
    if not files.exists(spark, marker_path):
        df.write.format("noop").mode("append").save()
        files.write_text(spark, marker_path, inputs.path(table))
    return df
