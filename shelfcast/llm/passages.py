"""Encode texts as term ids from the benchmark vocabulary and split them into passages with 50% overlap."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.words import ALPHANUMERIC, Words, counts_to_offsets, concat_ranges

# A passage spans two adjacent cells, so any run of CELL_WORDS words is fully contained in some passage.
CELL_WORDS = 16
PASSAGE_WORDS = 2 * CELL_WORDS

# Term id for out-of-vocabulary words. It has zero weight and never matches.
OOV_TERM = 0

# Non-ASCII punctuation and whitespace, and scripts that are tokenized one character per word.
_WIDE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}\x{FEFF}-\x{FF0F}\x{FF1A}-\x{FF20}]"
_UNSPACED_SCRIPTS = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"
# Bytes that are never the UTF-8 lead byte of a character matched above.
_PLAIN_BYTES = bytes(byte for byte in range(0xE0) if byte != 0xC2)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words, ignoring case and punctuation, and each text's word count."""
    words = Words.of([_normalize_text(text) for text in texts], ALPHANUMERIC)
    return words.hashes(), words.counts


class Vocabulary(NamedTuple):
    """Mapping from word hashes to term ids, which start at 1."""

    hashes: np.ndarray

    @property
    def n_terms(self) -> int:
        """The number of terms, including ``OOV_TERM``."""
        return len(self.hashes) + 1

    def encode(self, texts: list[bytes]) -> pa.Array:
        """Encode each text as a binary value of packed term ids."""
        hashes, counts = word_hashes(texts)
        indices = pc.index_in(hashes, pa.array(self.hashes)).fill_null(-1).to_numpy()
        terms = (indices + 1).astype(np.min_scalar_type(self.n_terms))
        offsets = (counts_to_offsets(counts) * terms.itemsize).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(terms)]
        )

    def decode(self, encoded_texts: list[bytes]) -> list[np.ndarray]:
        """Unpack each encoded text into an array of term ids."""
        dtype = np.min_scalar_type(self.n_terms)
        return [np.frombuffer(text, dtype) for text in encoded_texts]


class Subvocabulary:
    """Reindexed subset of the terms used in the given texts. Decodes any text encoded with the full vocabulary."""

    def __init__(self, vocabulary: Vocabulary, encoded_texts: list[bytes]) -> None:
        self.terms = np.unique(
            np.concatenate([[OOV_TERM], *vocabulary.decode(encoded_texts)])
        )
        self.n_terms = len(self.terms)
        self._whole = vocabulary
        self._numbers = np.full(
            vocabulary.n_terms, OOV_TERM, np.min_scalar_type(self.n_terms)
        )
        self._numbers[self.terms] = np.arange(self.n_terms)

    def decode(self, encoded_texts: list[bytes]) -> list[np.ndarray]:
        """Unpack encoded texts into reindexed term ids, mapping terms outside the subset to ``OOV_TERM``."""
        return [
            self._numbers.take(terms) for terms in self._whole.decode(encoded_texts)
        ]


class Passages(NamedTuple):
    """Sliding windows over cells of ``CELL_WORDS`` term ids, each with its first cell, text index and word offset."""

    cells: np.ndarray
    first_cells: np.ndarray
    texts: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, sequences: list[np.ndarray]) -> "Passages":
        """Build overlapping passages that cover every word of every sequence."""
        lengths = np.array([len(terms) for terms in sequences], np.int64)
        n_passages = np.maximum((lengths - 1) // CELL_WORDS, lengths > 0)
        offsets = counts_to_offsets(n_passages + 1)
        cells = np.full(offsets[-1] * CELL_WORDS, OOV_TERM, np.int32)
        for terms, start in zip(sequences, (offsets * CELL_WORDS).tolist()):
            cells[start : start + len(terms)] = terms
        text_ids = np.repeat(np.arange(len(lengths)), n_passages)
        positions = concat_ranges(0, n_passages)
        return cls(
            cells.reshape(-1, CELL_WORDS),
            offsets[text_ids] + positions,
            text_ids,
            positions * CELL_WORDS,
        )

    def batches(self, batch_size: int = 4096) -> Iterator["Passages"]:
        """Yield batches of at most ``batch_size`` passages."""
        for start in range(0, len(self.texts), batch_size):
            batch = slice(start, start + batch_size)
            first_cells = self.first_cells[batch]
            cells = self.cells[first_cells[0] : first_cells[-1] + 2]
            yield Passages(
                cells,
                first_cells - first_cells[0],
                self.texts[batch],
                self.starts[batch],
            )

    def terms(self) -> np.ndarray:
        """Return one row of term ids per passage."""
        return np.hstack(
            [self.cells[self.first_cells], self.cells[self.first_cells + 1]]
        )

    def times(self, term_vectors: np.ndarray) -> np.ndarray:
        """Multiply the term count matrix by ``term_vectors``. Overlapping passages reuse each cell's sum."""
        cell_sums = term_vectors[self.cells[:, 0]]
        for column in self.cells.T[1:]:
            cell_sums += term_vectors.take(column, axis=0)
        return cell_sums[self.first_cells] + cell_sums[self.first_cells + 1]

    def add_transposed_times(
        self, passage_vectors: np.ndarray, out: np.ndarray
    ) -> None:
        """Add the transposed term count matrix times ``passage_vectors`` to ``out`` in place, skipping ``OOV_TERM``."""
        cell_sums = np.zeros(
            (passage_vectors.shape[1], len(self.cells)), passage_vectors.dtype
        )
        cell_sums[:, self.first_cells] = passage_vectors.T
        cell_sums[:, 1:] += cell_sums[:, :-1].copy()
        positions = np.flatnonzero(self.cells)
        sorted_keys = np.sort(
            self.cells.flat[positions].astype(np.int64) << 32 | positions // CELL_WORDS
        )
        terms = sorted_keys >> 32
        cell_ids = sorted_keys & 0xFFFFFFFF
        group_starts = np.flatnonzero(np.diff(terms, prepend=OOV_TERM))
        out[terms[group_starts]] += np.array(
            [np.add.reduceat(row.take(cell_ids), group_starts) for row in cell_sums]
        ).T


def _normalize_text(text: bytes) -> bytes:
    if text.isascii():
        return text.lower()
    normalized = text.decode().casefold()
    if text.translate(None, _PLAIN_BYTES):
        cleaned = pc.replace_substring_regex(normalized, _WIDE_PUNCTUATION, " ")
        normalized = pc.replace_substring_regex(
            cleaned, _UNSPACED_SCRIPTS, r" \1 "
        ).as_py()
    return normalized.encode()
