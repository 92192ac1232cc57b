"""Vectorized word tokenization and hashing, without allocating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfcast.llm.frames import WHITESPACE

# Lookup tables that flag which byte values are part of a word.
NOT_WHITESPACE = bytes(chr(byte) not in WHITESPACE for byte in range(256))
LETTERS = bytes(byte >= 0x80 or chr(byte).isalpha() for byte in range(256))
ALPHANUMERIC = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(_FIRST_MULTIPLIER)
    values = (values ^ (values >> 27)) * np.uint64(_SECOND_MULTIPLIER)
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of ``values``. Empty segments sum to 0."""
    non_empty = counts > 0
    sums = np.add.reduceat(values, counts_to_offsets(counts)[:-1][non_empty])
    result = np.zeros(len(counts), sums.dtype)
    result[non_empty] = sums
    return result


class Words(NamedTuple):
    """The words of a batch of texts as spans of a shared buffer, with the word count of each text."""

    buffer: bytes
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], word_bytes: bytes = NOT_WHITESPACE) -> "Words":
        """Tokenize ``texts`` into maximal runs of the bytes flagged in ``word_bytes``."""
        buffer = b" ".join([b"", *texts, b" " * 8])
        in_word = np.frombuffer(buffer.translate(word_bytes), np.bool_)
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        text_offsets = counts_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        return cls(buffer, starts, ends, np.diff(np.searchsorted(starts, text_offsets)))

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.buffer))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.buffer)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_string(), len(offsets) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word, reading them in 8-byte blocks."""
        uint64_view = np.ndarray(len(self.buffer) - 7, "<u8", self.buffer, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix_bits(uint64_view[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)])
        hashes += lengths.view(np.uint64) * np.uint64(_GOLDEN)

        long_idx = np.flatnonzero(lengths > 8)
        n_blocks = (lengths[long_idx] - 1) // 8
        word_idx = np.repeat(long_idx, n_blocks)
        offsets = 8 * concat_ranges(1, n_blocks)
        blocks = (
            uint64_view[self.starts[word_idx] + offsets]
            & _LOW_BYTES[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        hashes[long_idx] += segment_sums(
            mix_bits(blocks + offsets.view(np.uint64) * np.uint64(_GOLDEN)), n_blocks
        )
        return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-dependent hash of the ``width`` hashes starting at each position, zero-padded at the end."""
    windows = hashes.copy()
    for step in range(1, width):
        windows ^= windows >> 32
        windows *= np.uint64(_GOLDEN)
        windows[:-step] += hashes[step:]
    return mix_bits(windows)
