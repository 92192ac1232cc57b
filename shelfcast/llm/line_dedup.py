"""Cross-document line deduplication, which removes boilerplate such as menus, footers and licence notices.

Only line hashes are shuffled. The result is a small bitmap per document that can be persisted and applied
when the texts are next read. Uses only built-in Spark expressions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.frames import (
    WHITESPACE,
    ascii_lower,
    get_shuffle_partitions,
    stored,
    unique_column_name,
    sanitize_text,
    with_lookup,
)

_ALL_KEPT = -1
_FINAL_MERGE_STRIPE = -1


def build_keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Return ``(doc_id, text_hash, keep_bitmap)`` for each document with duplicate lines to drop.

    The deduplication key is the line trimmed of ASCII whitespace, with A to Z lowercased; keys are compared by
    a 128-bit hash. A line whose key has at least ``min_chars`` characters is kept only in the document with the
    smallest id that contains the key. All occurrences within that document are kept.

    Bit ``i % 64`` of word ``i // 64`` is set if line ``i`` is kept. The bitmap uses word-aligned run-length encoding:
    each entry is ``fill`` all-ones words followed by its ``literal`` word. Lines past the last entry are kept.

    Rows with the same id count as one document and are not deduplicated against each other. Rows with a null id
    are excluded from deduplication. Other columns are ignored, and empty input returns an empty result.
    """
    # Salt to avoid skew on very common lines; only the first document of each salt bucket reaches the final merge.
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(get_shuffle_partitions(docs)))
    salted = _mark_first_occurrence(
        stored(_line_hashes(docs, min_chars), "line-hashes"), salt
    )
    merged = _mark_first_occurrence(
        salted,
        F.when(F.col("is_first"), _FINAL_MERGE_STRIPE).otherwise(F.col("stripe")),
    )
    return _bitmaps_from_dropped_lines(
        merged.filter(~F.col("is_first") | (F.col("stripe") != _FINAL_MERGE_STRIPE))
    )


def with_kept_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Apply ``bitmaps`` and add ``n_lines``, ``n_dropped`` and ``kept_text``, the kept lines joined by newlines.

    A null or empty text counts as one empty line. Bitmaps are joined on id and text hash, so documents that have
    no bitmap or have changed since it was built keep all their lines. Duplicate rows get the same result.
    """
    lookup_col = unique_column_name(docs, "bitmap")
    kept_col = unique_column_name(docs, "kept_lines")
    join_keys = {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")}
    bitmap = F.col(lookup_col)["keep_bitmap"]
    lines = F.split(sanitize_text(), "\n")
    n_lines = F.size(lines).cast("long")
    outputs = {
        "n_lines": n_lines,
        "n_dropped": n_lines - F.size(kept_col),
        "kept_text": F.array_join(kept_col, "\n"),
    }
    return (
        with_lookup(docs, bitmaps, join_keys, lookup_col)
        .withColumn(
            kept_col,
            F.when(bitmap.isNull(), lines).otherwise(_apply_bitmap(lines, bitmap)),
        )
        .withColumns(outputs)
        .drop(lookup_col, kept_col)
    )


def _line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", "text", F.xxhash64("text").alias("text_hash")
    )
    stripped = F.transform(
        F.split(sanitize_text(), "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE))
    )
    lines = texts.select(
        "doc_id", "text_hash", F.posexplode(stripped).alias("position", "line")
    )
    keys = lines.filter(F.length("line") >= min_chars).withColumn(
        "line", ascii_lower(F.col("line"))
    )
    return keys.withColumns(
        {"high": F.xxhash64("line"), "low": F.xxhash64(F.lit(1), "line")}
    ).drop("line")


def _mark_first_occurrence(lines: DataFrame, salt: Column) -> DataFrame:
    """Set ``is_first`` on the lines with the smallest ``doc_id`` in each (line hash, salt) partition."""
    keys = ["high", "low", "stripe"]
    partitioned = lines.withColumn("stripe", salt).repartitionByRange(*keys)
    window = (
        Window.partitionBy(*keys)
        .orderBy("doc_id", "position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.withColumn(
        "is_first", F.col("doc_id") == F.first("doc_id").over(window)
    )


def _bitmaps_from_dropped_lines(dropped_lines: DataFrame) -> DataFrame:
    words = (
        dropped_lines.repartition("doc_id", "text_hash")
        .groupBy("doc_id", "text_hash", F.shiftright("position", 6).alias("index"))
        .agg(
            F.bitwise_not(F.bit_or(F.expr("shiftleft(1L, position % 64)"))).alias(
                "literal"
            )
        )
        .groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_list(F.struct("index", "literal"))).alias("words"))
    )

    def encode_entry(word: Column, i: Column) -> Column:
        previous_index = F.coalesce(F.get("words", i - 1)["index"], F.lit(-1))
        return F.struct(
            (word["index"] - previous_index - 1).alias("fill"),
            word["literal"].alias("literal"),
        )

    return words.select(
        "doc_id", "text_hash", F.transform("words", encode_entry).alias("keep_bitmap")
    )


def _apply_bitmap(lines: Column, bitmap: Column) -> Column:
    all_ones = F.lit(_ALL_KEPT).cast("long")
    runs = F.transform(
        bitmap,
        lambda entry: F.array_append(
            F.array_repeat(all_ones, entry["fill"]), entry["literal"]
        ),
    )

    def filter_lines(words: Column) -> Column:
        def is_kept(_: Column, position: Column) -> Column:
            return (
                F.bit_get(
                    F.coalesce(F.get(words, F.shiftright(position, 6)), all_ones),
                    position % 64,
                )
                == 1
            )

        return F.filter(lines, is_kept)

    # Pass the bitmap as a lambda argument so it is decoded once per document instead of once per line.
    return F.transform(F.array(F.flatten(runs)), filter_lines)[0]
