"""Helpers for building small test tables and reading input tables without Spark."""

import datetime as dt
import shutil
import uuid
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.sources import files
from shelfcast.sources.schemas import SCHEMAS
from shelfcast.sources.tables import get_checkpoint_dir, create_local_dataframe

SALES_DDL = "store_nbr bigint, family string, date date, sales double, onpromotion int"


def day(number: int) -> dt.date:
    """Return the date ``number`` days after day 0, which is Sunday, 1 January 2017."""
    return dt.date(2017, 1, 1) + dt.timedelta(number)


def make_series_rows(
    sales: Sequence,
    promotions: Sequence | None = None,
    store: int = 1,
    family: str = "TEA",
) -> list:
    """Build rows for one series on consecutive days, starting at day 0."""
    promotions = [0] * len(sales) if promotions is None else promotions
    return [
        (store, family, day(n), *values)
        for n, values in enumerate(zip(sales, promotions, strict=True))
    ]


def make_sales_df(spark: SparkSession, *series: Iterable[tuple]) -> DataFrame:
    """Build a sales DataFrame from the output of ``make_series_rows``."""
    return create_local_dataframe(
        spark, [row for rows in series for row in rows], SALES_DDL
    )


def column(df: DataFrame, name: str, order_by: Sequence[str] = ("date",)) -> list:
    """Collect one column's values, sorted by ``order_by``."""
    return [row[name] for row in df.orderBy(*order_by).collect()]


def write_input(data_dir: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Write rows as an input table with its declared schema."""
    schema = to_arrow_schema(SCHEMAS[table])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), Path(data_dir, f"{table}.parquet")
    )


def read_input(data_dir: str, table: str = "daily_sales") -> pd.DataFrame:
    """Read an input table into pandas and drop duplicate rows."""
    return pd.read_parquet(Path(data_dir, f"{table}.parquet")).drop_duplicates(
        ignore_index=True
    )


def copy_inputs_with_changes(
    data_dir: str, target_dir: Path, **transforms: Callable[[dict], dict | None]
) -> str:
    """Copy an input directory. Each table's transform returns a row's updated values, or None to drop the row."""
    shutil.copytree(data_dir, target_dir)
    for table, transform in transforms.items():
        rows = pq.read_table(target_dir / f"{table}.parquet").to_pylist()
        write_input(
            target_dir,
            table,
            [
                (row | updates).values()
                for row in rows
                if (updates := transform(row)) is not None
            ],
        )
    return str(target_dir)


def rmsle(actual: pd.Series, predicted: pd.Series) -> float:
    """Compute the root mean squared logarithmic error, clipping negative values to 0."""
    return float(
        np.sqrt(
            (
                (np.log1p(actual.clip(lower=0)) - np.log1p(predicted.clip(lower=0)))
                ** 2
            ).mean()
        )
    )


def capture_stages(spark: SparkSession, action: Callable) -> list:
    """Run an action and return its stage metrics from Spark's status store."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stage_metrics = []
    for stage in stage_ids:
        try:
            stage_metrics.append(sc._jsc.sc().statusStore().lastStageAttempt(stage))
        except Py4JJavaError as error:
            # In a long session Spark evicts skipped stages first. They did no work, so they are safe to ignore.
            if "No stage with id" not in str(error):
                raise
    return stage_metrics


def count_shuffled_rows(spark: SparkSession, action: Callable) -> int:
    """Return the number of shuffle records an action writes."""
    return sum(stage.shuffleWriteRecords() for stage in capture_stages(spark, action))


def measure_checkpoint_bytes(spark: SparkSession, action: Callable) -> int:
    """Return the net number of bytes an action adds to the checkpoint directory."""
    checkpoint_dir = get_checkpoint_dir(spark)
    bytes_before = files.size_in_bytes(spark, checkpoint_dir)
    action()
    return files.size_in_bytes(spark, checkpoint_dir) - bytes_before
