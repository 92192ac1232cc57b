"""Pairwise comparison of a store's families without a self-join on daily rows.

Each series is shuffled as one packed vector, and a task processes a store's vectors as a matrix. Large stores are
partitioned into blocks of families, with one tile per pair of blocks, so task size doesn't grow with store size.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.skew import repartition_for_compute
from shelfcast.keys import SERIES_KEY
from shelfcast.sources.tables import materialize

FAMILIES_PER_BLOCK = 256

_TILE = ["store_nbr", "left", "right"]


def pack_series(df: DataFrame, *columns: str) -> DataFrame:
    """Aggregate to one row per series, collecting each row's ``day`` and numeric ``columns`` into ``cells``."""
    return df.groupBy(*SERIES_KEY).agg(
        F.collect_list(F.struct(F.unix_date("date").alias("day"), *columns)).alias(
            "cells"
        )
    )


def family_block_id(family: Column) -> Column:
    """Return the block ID that ``replicate_to_tiles`` assigns to ``family`` in the row's store."""
    return F.pmod(F.xxhash64(family), "blocks")


def replicate_to_tiles(
    vectors: DataFrame, families_per_block: int = FAMILIES_PER_BLOCK
) -> DataFrame:
    """Assign each series a ``block`` and replicate it for every ``other`` block in its store, including its own."""
    vectors = materialize(vectors, "series-vectors")
    large_stores = (
        vectors.groupBy("store_nbr").count().filter(F.col("count") > families_per_block)
    )
    return (
        vectors.join(large_stores, "store_nbr", "left")
        .withColumn(
            "blocks", F.coalesce(F.ceil(F.col("count") / families_per_block), F.lit(1))
        )
        .withColumn("block", family_block_id(F.col("family")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"left": F.least("block", "other"), "right": F.greatest("block", "other")}
        )
    )


def apply_per_tile(
    tiles: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to the series in each tile, keyed by store and its ``left`` and ``right`` blocks."""
    return (
        repartition_for_compute(tiles, _TILE).groupBy(*_TILE).applyInArrow(func, schema)
    )


def to_matrices(tile: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the tile's distinct days and one series-by-day matrix per packed column, with NaN for missing values."""
    cells = tile["cells"].combine_chunks()
    days, *values = (
        field.to_numpy(zero_copy_only=False) for field in cells.flatten().flatten()
    )
    unique_days, day_index = np.unique(days, return_inverse=True)
    matrices = np.full((len(values), len(cells), len(unique_days)), np.nan)
    matrices[:, pc.list_parent_indices(cells).to_numpy(), day_index] = values
    return unique_days, *matrices
