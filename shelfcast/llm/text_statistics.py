"""Text statistics for quality filtering: word, symbol, uppercase and repetition counts."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.llm.frames import (
    WHITESPACE,
    struct_array,
    text_udf,
    sanitize_text,
    with_struct_fields,
)
from shelfcast.llm.words import (
    Words,
    counts_to_offsets,
    concat_ranges,
    segment_sums,
    mix_bits,
    window_hashes,
)

REPEAT_WINDOW = 3

# Maps each output column to the characters it counts.
CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": string.punctuation,
}

STATISTICS = (
    "n_words",
    "word_chars",
    *CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Removing these UTF-8 bytes leaves one byte per non-whitespace code point.
_WHITESPACE_AND_CONTINUATION_BYTES = WHITESPACE.encode() + bytes(range(0x80, 0xC0))


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns, computed over each full text in one pass without a shuffle.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_lines``
    counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any trigram that repeats within the text; trigrams are
    compared by a 64-bit hash. All counts are 0 for null or empty text. Rows are processed independently.
    """
    fields = ", ".join(f"{name}: bigint" for name in STATISTICS)
    return with_struct_fields(
        docs, text_udf(_statistics, f"struct<{fields}>")(sanitize_text()), STATISTICS
    )


def _statistics(texts: list[bytes]) -> pa.StructArray:
    words = Words.of(texts)
    word_chars = [
        text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES) for text in texts
    ]
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    counts = {
        "n_words": words.counts,
        "word_chars": [len(text) for text in word_chars],
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": _count_repeated_words(words),
    }
    for name, class_chars in CHARACTER_CLASSES.items():
        counts[name] = [
            len(text) - len(text.translate(None, class_chars.encode()))
            for text in word_chars
        ]
    return struct_array(
        **{name: pa.array(counts[name], pa.int64()) for name in STATISTICS}
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    n_windows = np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
    ngram_starts = concat_ranges(counts_to_offsets(words.counts)[:-1], n_windows)
    text_salts = mix_bits(np.arange(len(n_windows), dtype=np.uint64))
    ngram_hashes = window_hashes(words.hashes(), REPEAT_WINDOW)[
        ngram_starts
    ] ^ np.repeat(text_salts, n_windows)
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    duplicate_starts = ngram_starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = np.zeros(len(words.starts), np.bool_)
    is_repeated[duplicate_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return segment_sums(is_repeated, words.counts)
