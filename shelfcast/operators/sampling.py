"""Deterministic uniform sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.keys import ROW_KEY
from shelfcast.sources.tables import materialize

# Default seed for all random operations in the library.
SEED = 42

# Oversample candidate rows by this factor, because the population size is only an estimate.
_OVERSAMPLING_FACTOR = 1.3


def approx_distinct_rows(key: Sequence[str] = ROW_KEY) -> Column:
    """Return the approximate number of distinct rows by ``key``."""
    return F.approx_count_distinct(F.xxhash64(*key))


def sample_rows(
    df: DataFrame,
    size: int,
    seed: int = SEED,
    key: Sequence[str] = ROW_KEY,
    population: int | None = None,
) -> DataFrame:
    """Sample exactly ``size`` rows, deduplicated by ``key``, or all distinct rows if there are fewer.

    The sample is the rows with the lowest seeded key hashes, so it doesn't depend on row order,
    partitioning or duplicates. A hash threshold filters out nearly all other rows during the scan. Pass the
    result of ``approx_distinct_rows`` as ``population`` to avoid an extra scan.
    """
    if size < 1:
        raise ValueError(f"A sample needs at least 1 row, not {size}")
    key_hash = F.xxhash64(F.lit(seed), *key)
    population = population or df.agg(approx_distinct_rows(key)).first()[0]
    fraction = _OVERSAMPLING_FACTOR * size / max(population, 1)
    while fraction < 1:
        candidates = materialize(
            df.filter(key_hash < int((fraction - 0.5) * 2**64)).dropDuplicates(
                list(key)
            ),
            "shortlist",
        )
        if candidates.count() >= size:
            df = candidates
            break
        fraction *= 2
    return df.dropDuplicates(list(key)).orderBy(key_hash, *key).limit(size)
