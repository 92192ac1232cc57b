"""Single-pass means and co-moments for many columns.

With roughly 600 column pairs, one aggregate per pair is too expensive. Instead, each task reduces its Arrow
batches to a few matrices using matrix products, and Spark merges the partial results per pair. All
moments are centred (Chan, Golub and LeVeque, 1983), so a constant column has a variance of exactly 0.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PARTIAL_SCHEMA = "a int, b int, n long, mean_a double, mean_b double, ss_a double, ss_b double, co double, zeros long"

# A ratio of centred to raw sum of squares below this indicates catastrophic cancellation; the pair is recomputed.
_CANCELLATION = 1e-6


class _PairwiseMoments(NamedTuple):
    """Moment matrices whose entry ``[a, b]`` describes column a over the rows where a and b are both non-null.

    ``zeros`` holds the number of zero values in each column.
    """

    n: np.ndarray
    mean: np.ndarray
    ss: np.ndarray
    co: np.ndarray
    zeros: np.ndarray


def pairwise_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute moments for each pair of column indices ``a <= b``, over the rows where both are non-null.

    ``n`` is the row count, ``ss_a`` and ``ss_b`` are the sums of squared deviations from ``mean_a`` and
    ``mean_b``, and ``co`` is the sum of products of the deviations. Pairs with no such rows are omitted.
    Diagonal pairs (``a == b``) also report the column's zero count in ``zeros``.
    """
    # A single array column transfers to Python twice as fast as the same values in separate columns.
    casts_sql = ", ".join(f"double(`{name}`)" for name in columns)
    partials = df.selectExpr(f"array({casts_sql}) AS numbers").mapInArrow(
        _summarize_partition, _PARTIAL_SCHEMA
    )

    pair_window = Window.partitionBy("a", "b")
    shifted = partials.withColumns(
        {
            f"d_{side}": F.col(f"mean_{side}") - F.min(f"mean_{side}").over(pair_window)
            for side in "ab"
        }
    )
    between_term = (
        "(sum(n * d_{0} * d_{1}) - sum(n * d_{0}) * sum(n * d_{1}) / sum(n))".format
    )
    return shifted.groupBy("a", "b").agg(
        F.sum("n").alias("n"),
        F.expr("min(mean_a) + sum(n * d_a) / sum(n)").alias("mean_a"),
        F.expr("min(mean_b) + sum(n * d_b) / sum(n)").alias("mean_b"),
        F.expr(f"sum(ss_a) + {between_term('a', 'a')}").alias("ss_a"),
        F.expr(f"sum(ss_b) + {between_term('b', 'b')}").alias("ss_b"),
        F.expr(f"sum(co) + {between_term('a', 'b')}").alias("co"),
        F.expr("sum(if(a = b, zeros, NULL))").alias("zeros"),
    )


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for model fitting and feature screening.

    Holds the row count, means, population covariances and zero counts of columns with no missing values.
    """

    columns: tuple[str, ...]
    n: int
    mean: np.ndarray
    covariance: np.ndarray
    zeros: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Moments":
        """Compute the moments of ``columns`` in one pass, collecting only one row per column pair."""
        pairs = pairwise_moments(
            df.withColumn("_row", F.lit(1)), [*columns, "_row"]
        ).collect()
        n_cols = len(columns) + 1
        counts, zeros = np.zeros((2, n_cols), dtype=np.int64)
        mean = np.zeros(n_cols)
        covariance = np.zeros((n_cols, n_cols))
        for pair in pairs:
            covariance[pair.a, pair.b] = covariance[pair.b, pair.a] = pair.co / pair.n
            if pair.a == pair.b:
                counts[pair.a], mean[pair.a], zeros[pair.a] = (
                    pair.n,
                    pair.mean_a,
                    pair.zeros,
                )
        cols_with_nulls = [
            name for name, count in zip(columns, counts) if count < counts[-1]
        ]
        if cols_with_nulls:
            raise ValueError(
                f"Cannot fit on columns with missing values: {cols_with_nulls}"
            )
        return cls(
            tuple(columns), int(counts[-1]), mean[:-1], covariance[:-1, :-1], zeros[:-1]
        )

    def __add__(self, other: "Moments") -> "Moments":
        """Return the pooled moments of both datasets."""
        weight = other.n / max(self.n + other.n, 1)
        delta = other.mean - self.mean
        within_cov = (1 - weight) * self.covariance + weight * other.covariance
        between_cov = weight * (1 - weight) * np.outer(delta, delta)
        mean = self.mean + weight * delta
        zeros = self.zeros + other.zeros
        return Moments(
            self.columns, self.n + other.n, mean, within_cov + between_cov, zeros
        )

    def select(self, columns: Sequence[str]) -> "Moments":
        """Return the moments for a subset of the columns."""
        idx = [self.columns.index(name) for name in columns]
        return Moments(
            tuple(columns),
            self.n,
            self.mean[idx],
            self.covariance[np.ix_(idx, idx)],
            self.zeros[idx],
        )

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of non-constant columns. Raises ``ValueError`` on empty input, so any fit on it fails too."""
        if not self.n:
            raise ValueError("Cannot fit on a table without rows")
        return np.diag(self.covariance) > 0

    @property
    def scale(self) -> np.ndarray:
        """Population standard deviations, with 1 for constant columns."""
        return np.sqrt(np.where(self.varies, np.diag(self.covariance), 1.0))


def _summarize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    summaries = (_summarize_batch(batch) for batch in batches if batch.num_rows)
    first = next(summaries, None)
    if first is None:
        return
    n, mean, ss, co, zeros = reduce(_merge, summaries, first)
    a, b = np.nonzero(np.triu(n))
    pair_counts = {
        "a": a.astype(np.int32),
        "b": b.astype(np.int32),
        "n": n[a, b].astype(np.int64),
    }
    moments = {
        "mean_a": mean[a, b],
        "mean_b": mean[b, a],
        "ss_a": ss[a, b],
        "ss_b": ss[b, a],
        "co": co[a, b],
    }
    yield pa.record_batch(pair_counts | moments | {"zeros": zeros[a]})


def _summarize_batch(batch: pa.RecordBatch) -> _PairwiseMoments:
    values = (
        batch["numbers"]
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(batch.num_rows, -1)
        .T
    )
    not_null = ~np.isnan(values)
    shift, products, *totals = (
        _complete_sums(values) if not_null.all() else _masked_sums(values, not_null)
    )
    n, sums, squares = (np.broadcast_to(total, products.shape) for total in totals)
    offset = sums / np.maximum(n, 1)
    moments = _PairwiseMoments(
        n,
        shift + offset,
        squares - sums * offset,
        products - sums * offset.T,
        (values == 0).sum(axis=1),
    )

    for a, b in zip(*np.nonzero(moments.ss < _CANCELLATION * squares)):
        pair_values = values[[a, b]][:, not_null[a] & not_null[b]]
        mean = pair_values[:, 0] + (pair_values - pair_values[:, :1]).mean(axis=1)
        centred_a, centred_b = pair_values - mean[:, None]
        moments.mean[a, b], moments.ss[a, b] = mean[0], centred_a @ centred_a
        moments.co[a, b] = moments.co[b, a] = centred_a @ centred_b
    return moments


def _complete_sums(values: np.ndarray) -> tuple:
    """Compute pairwise sums for a batch with no nulls.

    All pairs share the same rows, so no mask is needed and the sums of squares are the product matrix's diagonal.
    """
    shift = np.nan_to_num(values[:, :1])
    shifted = values - shift
    products = shifted @ shifted.T
    return (
        shift,
        products,
        float(values.shape[1]),
        shifted.sum(axis=1, keepdims=True),
        np.diag(products)[:, None],
    )


def _masked_sums(values: np.ndarray, not_null: np.ndarray) -> tuple:
    """Compute pairwise sums for a batch with nulls, shifting each column by its first non-null value.

    Returns the shifts and each pair's cross-products, row counts, sums and sums of squares.
    """
    shift = np.nan_to_num(
        np.take_along_axis(values, not_null.argmax(axis=1, keepdims=True), axis=1)
    )
    shifted = np.where(not_null, values - shift, 0.0)
    masks = not_null.astype(float)
    return (
        shift,
        shifted @ shifted.T,
        *(x @ masks.T for x in (masks, shifted, shifted**2)),
    )


def _merge(left: _PairwiseMoments, right: _PairwiseMoments) -> _PairwiseMoments:
    n = left.n + right.n
    right_weight = right.n / np.maximum(n, 1)
    delta = right.mean - left.mean
    weighted_delta = left.n * right_weight * delta
    mean = np.where(left.n > 0, left.mean + right_weight * delta, right.mean)
    ss = left.ss + right.ss + weighted_delta * delta
    co = left.co + right.co + weighted_delta * delta.T
    return _PairwiseMoments(n, mean, ss, co, left.zeros + right.zeros)
