"""Distributed row numbering for groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.sources.tables import materialize


def with_position(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    max_task_rows: int = 1_000_000,
) -> DataFrame:
    """Add ``position``, the zero-based row number within each group in the given order.

    Inputs of up to ``max_task_rows`` rows use a window function. Larger inputs use a distributed sort with
    cumulative per-partition offsets. ``df`` is read twice, so pass a materialized DataFrame.
    """
    if df.count() <= max_task_rows:
        return df.withColumn(
            "position", F.row_number().over(Window.partitionBy(*by).orderBy(*order)) - 1
        )

    id_cols = {
        "_partition": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*by, *order).withColumns(id_cols), "sorted")
    partition_stats = sorted_df.groupBy(*by, "_partition").agg(
        F.count("*").alias("_n"), F.max("_place").alias("_last")
    )
    last_position = F.sum("_n").over(Window.partitionBy(*by).orderBy("_partition")) - 1
    offsets = partition_stats.select(
        *by, "_partition", (last_position - F.col("_last")).alias("_offset")
    )
    position = (F.col("_place") + F.col("_offset")).alias("position")
    return sorted_df.join(offsets, [*by, "_partition"]).select(*df.columns, position)
