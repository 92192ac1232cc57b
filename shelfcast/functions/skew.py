"""Skew detection and skew-aware query plans.

Series and store-day groups are normally small, so one shuffle by key serves every step. If sampling detects
a hot key, the steps aggregate before shuffling instead. The choice affects performance only, never results.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.keys import ROW_KEY
from shelfcast.sources.tables import materialize

# About 40 years of daily rows. A larger group implies heavy duplication or a very large product assortment.
SKEW_THRESHOLD_ROWS = 15_000
_SAMPLE_FRACTION = 0.002

# Number of rows a task can sort in memory, even with all feature columns.
TASK_ROWS = 400_000


def has_skewed_group(rows: DataFrame, by: Sequence[str]) -> bool:
    """Estimate whether any group exceeds ``SKEW_THRESHOLD_ROWS`` by sampling the grouping columns in one scan."""
    sample_counts = (
        rows.select(*by).sample(_SAMPLE_FRACTION, seed=0).groupBy(*by).count()
    )
    return not sample_counts.filter(
        F.col("count") > SKEW_THRESHOLD_ROWS * _SAMPLE_FRACTION
    ).isEmpty()


def deduplicate_sales(rows: DataFrame, by: Sequence[str], hot: bool) -> DataFrame:
    """Deduplicate sales on ``ROW_KEY`` for downstream steps that partition by ``by``, two of the key columns.

    Duplicates are adjacent within each sorted partition, so dropping them needs no extra shuffle. For skewed
    input (``hot``), duplicates are collapsed map-side before the shuffle.
    """
    if hot:
        return rows.dropDuplicates(ROW_KEY)
    (sort_key,) = set(ROW_KEY) - set(by)
    previous_key = F.lag(sort_key).over(Window.partitionBy(*by).orderBy(sort_key))
    return (
        rows.withColumn("is_copy", previous_key.eqNullSafe(F.col(sort_key)))
        .filter("NOT is_copy")
        .drop("is_copy")
    )


def with_group_total(
    rows: DataFrame, by: Sequence[str], column: str, hot: bool
) -> DataFrame:
    """Add ``group_total``, the sum of a column over the row's group.

    Skewed input (``hot``) uses an aggregate and a join, which can split a group across tasks, unlike a window.
    """
    if not hot:
        return rows.withColumn(
            "group_total", F.sum(column).over(Window.partitionBy(*by))
        )
    totals = materialize(
        rows.groupBy(*by).agg(F.sum(column).alias("group_total")), "totals"
    )
    return rows.join(totals, list(by), "left").select(*rows.columns, "group_total")


def get_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return the smallest multiple of the core count that averages at most ``TASK_ROWS`` rows per partition."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(n_rows / cores / TASK_ROWS), 1)


def repartition_for_compute(rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition explicitly so Spark does not coalesce small but compute-heavy partitions into a few tasks."""
    spark = rows.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(n_partitions, *by)
