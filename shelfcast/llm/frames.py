"""DataFrame and column helpers that the corpus operators share."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.tables import materialize

WHITESPACE = " \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 20

_ROW_OVERHEAD_BYTES = 64
_BITMAP_WORDS = 1 << 20

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def sanitize_text(column: str = "text") -> Column:
    """The text to work on: null is empty, and bytes that aren't UTF-8 become replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """A to Z in lower case, and every other character as it is."""
    translated = F.translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def word_count(text: Column) -> Column:
    """The number of runs of characters other than ASCII white space."""
    return F.regexp_count(text, F.lit(r"\S+")).cast("long")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that none of the columns of ``rows`` has."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name = f"_{name}"
    return name


def with_struct_fields(
    rows: DataFrame, struct: Column, names: Iterable[str]
) -> DataFrame:
    """Add the named fields of a struct as columns."""
    return rows.withColumns({name: struct[name] for name in names})


def with_lookup(
    rows: DataFrame, table: DataFrame, keys: dict[str, Column], name: str
) -> DataFrame:
    """Add, as the struct ``name``, the row of ``table`` whose columns equal ``keys``, or null if there is none.

    Null keys match each other, and no column of ``rows`` can be mistaken for one of ``table``.
    """
    own = {field: unique_column_name(rows, f"{name}_{field}") for field in keys}
    keyed = rows.withColumns({own[field]: key for field, key in keys.items()})
    equal = [F.col(own[field]).eqNullSafe(F.col(name)[field]) for field in keys]
    return keyed.join(table.select(F.struct("*").alias(name)), equal, "left").drop(
        *own.values()
    )


def prefilter_by_keys(rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """All rows whose ``column`` occurs in ``wanted``, and a few others, without shuffling ``rows``.

    What is broadcast is a hashed bitmap of at most ``_FILTER_WORDS`` words. The more values it has to hold, the more
    other rows pass, so an exact join must follow.
    """
    word = unique_column_name(rows, "filter_word")
    bits = unique_column_name(rows, "filter_bits")
    hashed = F.xxhash64(column)
    own_word = F.pmod(F.shiftright(hashed, 6), F.lit(_BITMAP_WORDS))
    own_bit = F.pmod(hashed, F.lit(64)).cast("int")
    marks = wanted.select(own_word.alias(word), own_bit.alias("bit"))
    bitmap = marks.groupBy(word).agg(F.expr("bit_or(shiftleft(1L, bit))").alias(bits))
    return rows.join(
        F.broadcast(bitmap),
        (own_word == F.col(word)) & (F.bit_get(bits, own_bit) == 1),
        "left_semi",
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """The number of partitions that the session gives a shuffle, which is its measure of the job's size."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Compute ``rows`` into the shared folder, in small Arrow batches, and let Spark free their shuffle files."""
    settings = rows.sparkSession.conf
    previous = {setting: settings.get(setting) for setting in _MATERIALIZE_CONF}
    try:
        for setting, value in _MATERIALIZE_CONF.items():
            settings.set(setting, value)
        return materialize(rows, name)
    finally:
        for setting, value in previous.items():
            settings.set(setting, value)


def iter_batch_slices(
    values: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Cut a batch of strings into runs of whole rows of about ``max_bytes``, which bounds a task's working memory."""
    ends = np.cumsum(pc.binary_length(values).to_numpy() + _ROW_OVERHEAD_BYTES)
    cuts = np.flatnonzero(np.diff(ends // max_bytes)) + 1
    return (
        slice(start, stop) for start, stop in pairwise([0, *cuts.tolist(), len(values)])
    )


def as_bytes(values: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each string."""
    return values.cast(pa.large_binary()).to_pylist()


def text_udf(
    measure: Callable[[list[bytes]], pa.Array],
    result_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """A column function that hands ``measure`` non-null texts as UTF-8, about ``max_bytes`` at a time."""

    def over_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                measure(as_bytes(texts[rows]))
                for rows in iter_batch_slices(texts, max_bytes)
            ]
        )

    over_batch.__name__ = measure.__name__
    return F.arrow_udf(over_batch, result_type)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """One struct per row from equally long columns."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def hash_sample(rows: DataFrame, by: str, max_rows: int, seed: int) -> DataFrame:
    """The at most ``max_rows`` rows with the lowest seeded hash of a column.

    A count sets a hash limit that only slightly more rows pass, so what is gathered doesn't grow with the partitions.
    """
    draw = F.xxhash64(F.lit(seed), by)
    share = (1.1 * max_rows + 100) / max(rows.count(), 1)
    return (
        rows.filter(draw / 2.0**64 + 0.5 <= share)
        .orderBy(draw, *rows.columns)
        .limit(max_rows)
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """A uniform, repeatable sample ``(doc_id, label)`` of at most ``max_rows`` of the documents that have a label.

    Labels other than 0 and 1 are ignored, and a document that is given both counts as 0.
    """
    known = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"))
    )
    present = stored(known.join(docs.select("doc_id"), "doc_id", "left_semi"), "labels")
    return hash_sample(present, "doc_id", max_rows, seed)
