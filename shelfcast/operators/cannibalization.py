"""Detect cannibalization: family pairs whose detrended sales are negatively correlated while both are promoted."""

from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.arithmetic import EPSILON
from shelfcast.functions.distributions import t_two_sided
from shelfcast.functions.graphs import symmetrize_pairs, connected_components
from shelfcast.functions.joins import union_all
from shelfcast.functions.skew import repartition_for_compute
from shelfcast.functions.windows import WEEK
from shelfcast.keys import ROW_KEY, SERIES_KEY, STORE_DAY_KEY
from shelfcast.operators.family_correlations import compute_residual_correlations
from shelfcast.operators.promotions import is_promoted, with_baseline
from shelfcast.sources.tables import materialize

CORRELATION_THRESHOLD = -0.35
CONFLICT_THRESHOLD = -0.7
RIVALS = 3

_SERIES_PER_BATCH = 32


def promoted_residuals(baseline_rows: DataFrame, promo_threshold: int = 0) -> DataFrame:
    """Return the non-null residuals of the promoted rows in the output of ``with_baseline``."""
    return (
        baseline_rows.filter(is_promoted(promo_threshold))
        .dropna(subset="residual")
        .select(*ROW_KEY, "residual")
    )


def residual_lists(residuals: DataFrame) -> DataFrame:
    """Build a sparse date x family matrix per store, as daily arrays of promoted ``families`` and ``residuals``."""
    cells = F.sort_array(F.collect_list(F.struct("family", "residual")))
    return residuals.groupBy(*STORE_DAY_KEY).agg(
        F.size(cells).alias("n_families"),
        cells["family"].alias("families"),
        cells["residual"].alias("residuals"),
    )


def residual_columns(
    residuals: DataFrame, families: Sequence[str] | None = None
) -> DataFrame:
    """Pivot residuals to one row per store and date and one column per family, with null for missing values.

    Passing ``families`` reads only those series and returns the dates on which at least one has a residual. Use it
    to process families in batches when their number exceeds ``spark.sql.pivotMaxValues``.
    Spark column names are case-insensitive, so a name that collides with an earlier one gets a numeric suffix.
    """
    pivot_values = list(dict.fromkeys(families or ())) or None
    filtered = (
        residuals.filter(F.col("family").isin(pivot_values))
        if pivot_values
        else residuals
    )
    pivoted = (
        filtered.groupBy(*STORE_DAY_KEY).pivot("family", pivot_values).avg("residual")
    )
    lowercase_names = [name.lower() for name in pivoted.columns]
    collision_counts = [
        lowercase_names[:position].count(name)
        for position, name in enumerate(lowercase_names)
    ]
    return pivoted.toDF(
        *[
            f"{name} ({n + 1})" if n else name
            for name, n in zip(pivoted.columns, collision_counts)
        ]
    )


def cannibal_pairs(
    baseline_rows: DataFrame,
    promo_threshold: int = 0,
    correlation_threshold: float = CORRELATION_THRESHOLD,
    min_overlap: int = 2,
) -> DataFrame:
    """Return each store's family pairs with a correlation below the threshold, given ``with_baseline`` output.

    Two overlapping days always give an r of 1 or -1. Raise ``min_overlap`` or use ``with_significance`` to
    distinguish these spurious correlations from real effects.
    """
    pairs = compute_residual_correlations(
        promoted_residuals(baseline_rows, promo_threshold), below=correlation_threshold
    )
    return pairs.filter(F.col("n") >= min_overlap)


def with_significance(pairs: DataFrame) -> DataFrame:
    """Add each correlation's ``t_stat`` and two-sided ``p_value``. Both require at least three overlapping days."""
    degrees_of_freedom = F.col("n") - 2
    unexplained_variance = 1 - F.col("r") * F.col("r")
    is_perfect = unexplained_variance < EPSILON
    t_stat = F.when(
        (degrees_of_freedom > 0) & ~is_perfect,
        F.col("r") * F.sqrt(F.try_divide(degrees_of_freedom, unexplained_variance)),
    )
    p_value = F.when((degrees_of_freedom > 0) & is_perfect, 0.0).otherwise(
        t_two_sided(t_stat, degrees_of_freedom)
    )
    return pairs.withColumns({"t_stat": t_stat, "p_value": p_value})


def to_rival_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions, with columns ``family`` and ``rival``."""
    renamed = pairs.withColumnsRenamed({"family_i": "family", "family_j": "rival"})
    return symmetrize_pairs(renamed, "family", "rival")


def conflict_matrix(
    pairs: DataFrame, conflict_threshold: float = CONFLICT_THRESHOLD
) -> DataFrame:
    """Return each pair's minimum r across stores, in both directions. Flag r below the threshold as a promo conflict."""
    pair_stats = pairs.groupBy("family_i", "family_j").agg(
        F.count("*").alias("n_stores"), F.min("r").alias("min_r")
    )
    is_conflict = (F.col("min_r") < conflict_threshold).alias("is_conflict")
    other_family = F.col("rival").alias("other_family")
    return to_rival_pairs(pair_stats).select(
        "family", other_family, "n_stores", "min_r", is_conflict
    )


def cluster_rival_families(pairs: DataFrame) -> DataFrame:
    """Group each store's paired families into connected components, labelled by the family that sorts first."""
    edges = materialize(pairs.select("store_nbr", "family_i", "family_j"), "links")
    components = connected_components(edges.toDF("graph", "node", "neighbour"))
    members = materialize(components.toDF(*SERIES_KEY, "component"), "components")
    groups = members.groupBy("store_nbr", "component").agg(
        F.min("family").alias("group_family"),
        F.count("*").cast("int").alias("group_size"),
    )
    degrees = (
        to_rival_pairs(edges)
        .groupBy(*SERIES_KEY)
        .agg(F.count("*").cast("int").alias("n_links"))
    )
    joined = members.join(groups, ["store_nbr", "component"]).join(degrees, SERIES_KEY)
    return joined.select(*SERIES_KEY, "group_family", "group_size", "n_links")


def find_top_rivals(sales: DataFrame, max_rivals: int = RIVALS) -> DataFrame:
    """Rank up to ``max_rivals`` negatively correlated families in the same store per series, lowest r first."""
    correlations = compute_residual_correlations(
        promoted_residuals(with_baseline(sales)), below=0, lowest=max_rivals
    )
    # Round so that ties are broken by name rather than by floating-point noise.
    negative_pairs = correlations.withColumn("r", F.round("r", 9)).filter(
        F.col("r") < 0
    )
    rank = F.row_number().over(Window.partitionBy(*SERIES_KEY).orderBy("r", "rival"))
    return (
        to_rival_pairs(negative_pairs)
        .select(*SERIES_KEY, "rival", rank.alias("rank"))
        .filter(F.col("rank") <= max_rivals)
    )


def build_rival_features(
    sales: DataFrame, rivals: DataFrame, max_rivals: int = RIVALS
) -> DataFrame:
    """Compute each sales row's rival count, mean rival sales 7 days earlier, and whether any rival is promoted.

    Each series is packed into one vector and joined to the series it is a rival of. ``sales`` may contain duplicates.
    """
    values = F.col("sales").cast("double").alias("sales"), is_promoted().alias(
        "promoted"
    )
    cells = F.sort_array(
        F.collect_set(F.struct(F.unix_date("date").alias("day"), *values))
    )
    packed = F.struct(
        *[cells[name].alias(name) for name in ("day", "sales", "promoted")]
    )
    vectors = materialize(
        sales.groupBy(*SERIES_KEY).agg(packed.alias("cells")), "series-vectors"
    )
    rival_vectors = (
        vectors.withColumnRenamed("family", "rival")
        .join(
            materialize(rivals.filter(F.col("rank") <= max_rivals), "rivals"),
            ["store_nbr", "rival"],
        )
        .select(*SERIES_KEY, "rank", "cells.*")
    )
    target_vectors = vectors.select(*SERIES_KEY, F.lit(0).alias("rank"), "cells.day")
    sorted_vectors = repartition_for_compute(
        union_all([target_vectors, rival_vectors]), SERIES_KEY
    ).sortWithinPartitions(*SERIES_KEY, "rank")
    key_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in sales.select(*ROW_KEY).dtypes
    )
    return sorted_vectors.mapInArrow(
        _add_rival_features,
        f"{key_schema}, n_rivals int, rival_sales_lag_7d double, rival_on_promotion int",
    )


def _add_rival_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield daily feature rows per series. Expects each series' vector to be followed by those of its rivals."""
    keyed_vectors = (
        (key, batch.slice(row_idx, 1))
        for batch in batches
        for row_idx, key in enumerate(
            zip(*(batch[name].to_pylist() for name in SERIES_KEY))
        )
    )
    groups = (
        [vector for _, vector in group]
        for _, group in groupby(keyed_vectors, itemgetter(0))
    )
    series_batches = (
        _build_daily_batch(target, rivals)
        for target, *rivals in groups
        if target["rank"][0].as_py() == 0
    )
    while chunk := list(islice(series_batches, _SERIES_PER_BATCH)):
        yield from pa.Table.from_batches(chunk).combine_chunks().to_batches()


def _build_daily_batch(
    target: pa.RecordBatch, rivals: Sequence[pa.RecordBatch]
) -> pa.RecordBatch:
    days = target["day"].flatten().to_numpy()
    lag_sums = np.zeros(len(days))
    lag_counts = np.zeros(len(days))
    any_promoted = np.zeros(len(days), np.int32)
    for rival in rivals:
        rival_days = rival["day"].flatten()
        sales = rival["sales"].flatten()
        _, target_idx, rival_idx = np.intersect1d(
            days,
            rival_days.filter(sales.is_valid()).to_numpy() + WEEK,
            return_indices=True,
        )
        lag_sums[target_idx] += sales.drop_null().to_numpy()[rival_idx]
        lag_counts[target_idx] += 1
        any_promoted |= np.isin(
            days, rival_days.filter(rival["promoted"].flatten()).to_numpy()
        )
    columns = {
        **{name: pa.repeat(target[name][0], len(days)) for name in SERIES_KEY},
        "date": pa.array(days, pa.date32()),
        "n_rivals": np.full(len(days), len(rivals), np.int32),
        "rival_sales_lag_7d": pa.array(
            lag_sums / np.maximum(lag_counts, 1), mask=lag_counts == 0
        ),
        "rival_on_promotion": any_promoted,
    }
    return pa.record_batch(columns).filter(np.append(True, np.diff(days) > 0))
