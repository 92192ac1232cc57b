"""Word shingle sets, represented as 64-bit hashes, and the size bounds implied by a Jaccard threshold."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from shelfcast.llm.frames import text_udf
from shelfcast.llm.words import (
    Words,
    counts_to_offsets,
    concat_ranges,
    segment_sums,
    window_hashes,
)


class Sets(NamedTuple):
    """A batch of integer sets, stored as a flat array of members and the size of each set."""

    members: np.ndarray
    sizes: np.ndarray

    @classmethod
    def from_arrow(cls, column: pa.ChunkedArray) -> "Sets":
        """Build the sets from an Arrow list column."""
        list_array = column.combine_chunks()
        return cls(
            list_array.flatten().to_numpy(),
            list_array.value_lengths().to_numpy().astype(np.int64),
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow array with one list of signed 64-bit integers per set."""
        return pa.ListArray.from_arrays(
            counts_to_offsets(self.sizes).astype(np.int32), self.members.view(np.int64)
        )


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are similar if the Jaccard index of their ``width``-word shingle sets is at least ``threshold``."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0.5 <= self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be from 0.5 to 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, so rounding never drops a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def reached(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair's intersection and union sizes meet the Jaccard threshold."""
        numerator, denominator = self.ratio
        return intersection_sizes * denominator >= union_sizes * numerator

    def sets(self, texts: list[bytes]) -> Sets:
        """Return each text's distinct shingle hashes in ascending order.

        Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``width`` words
        produces one shingle, and a text with no words produces none.
        """
        words = Words.of([text.lower() for text in texts])
        padded_offsets = counts_to_offsets(words.counts + self.width)
        padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
        n_windows = np.maximum(words.counts - self.width + 1, words.counts > 0)
        shingles = window_hashes(padded_hashes, self.width)[
            concat_ranges(padded_offsets[:-1], n_windows)
        ]

        shingle_offsets = counts_to_offsets(n_windows)
        for start, stop in pairwise(shingle_offsets.tolist()):
            shingles[start:stop].sort()
        is_first = is_run_start(shingles, n_windows)
        return Sets(shingles[is_first], segment_sums(is_first, n_windows))

    def shingles(self, text: Column) -> Column:
        """Return the shingle set of ``text``, which must not be null."""

        def shingle_set(texts: list[bytes]) -> pa.Array:
            return self.sets(texts).to_arrow()

        return text_udf(shingle_set, "array<bigint>")(text)

    def set_size(self, text: Column) -> Column:
        """Return the number of distinct shingles in ``text``, which must not be null."""

        def shingle_count(texts: list[bytes]) -> pa.Array:
            return pa.array(self.sets(texts).sizes)

        return text_udf(shingle_count, "bigint")(text)


def is_run_start(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a mask of the values that start a set or differ from the previous value."""
    mask = np.ones(len(values), np.bool_)
    mask[1:] = values[1:] != values[:-1]
    mask[counts_to_offsets(sizes)[:-1][sizes > 0]] = True
    return mask
