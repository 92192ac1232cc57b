"""Join and union helpers shared across operators.

Tables that grow with the retail chain (stores, traffic, lookups) are joined without a hint. Spark broadcasts
them if their runtime size allows it, and otherwise shuffles them and splits skewed partitions.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITMAP_WORDS = 1 << 20


def join_calendar(rows: DataFrame, per_date: DataFrame) -> DataFrame:
    """Left-join a table with at most one row per date. The date range bounds its size, so it is broadcast."""
    return rows.join(F.broadcast(per_date), "date", "left")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join using null-safe equality, so null join keys match each other as they do in ``groupBy``."""
    aliases = {name: f"_right_{name}" for name in on}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def split_by_keys(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches for ``keys_df``, without shuffling ``rows``.

    Broadcasts a Bloom filter of at most ``_BITMAP_WORDS`` words. The false positive rate grows with the number
    of keys, so the possible matches still require an exact join.
    """
    key_hash = F.xxhash64(*on)
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(_BITMAP_WORDS))
    bit_positions = [
        F.pmod(F.shiftright(key_hash, shift), F.lit(64)).cast("int") for shift in (0, 6)
    ]
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit)
    keys = keys_df.select(
        *[F.col(name).cast(rows.schema[name].dataType) for name in on]
    )
    bitmap = keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    might_match = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return tuple(
        rows.join(F.broadcast(bitmap), might_match, how)
        for how in ("left_semi", "left_anti")
    )
