"""Subword segmentation lattices for computing marginal word probabilities and expected piece counts."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.vocabulary import SPACE_MARK
from shelfcast.llm.words import counts_to_offsets, concat_ranges, segment_sums

# Longer words are segmented in runs of this length. Together with the per-character scale factor below and the
# MIN_PROBABILITY floor, this keeps the sum over a run's segmentations from overflowing or underflowing a double.
RUN_CHARS = 64
MIN_PROBABILITY = 1e-8
_SCALE_PER_CHAR = 1e4

_CODE_POINT_BITS = 21
_BLOCK_BITS = 7


class PieceTrie(NamedTuple):
    """A trie of vocabulary pieces. Edge ``i`` packs a parent node and a code point, and leads to node ``i + 1``.

    An out-of-vocabulary character falls back to its Unicode block, which is treated as an additional piece.
    """

    edges: np.ndarray
    piece_at: np.ndarray
    piece_lengths: np.ndarray
    first_block: int

    @classmethod
    def of(cls, pieces: list[str]) -> "PieceTrie":
        """Build a trie from ``pieces``, using each piece's list index as its id."""
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        edges = [
            node_ids[prefix[:-1]] << _CODE_POINT_BITS | ord(prefix[-1])
            for prefix in prefixes[1:]
        ]
        piece_at = np.full(len(prefixes), -1)
        piece_at[[node_ids[piece] for piece in pieces]] = range(len(pieces))
        lengths = [len(piece) for piece in pieces] + [1] * (0x110000 >> _BLOCK_BITS)
        return cls(np.array(edges), piece_at, np.array(lengths, np.uint8), len(pieces))

    def children(self, nodes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
        """Return the child node for each (node, code point) pair, or 0 if there is none."""
        edge_indices = pc.index_in(
            nodes << _CODE_POINT_BITS | code_points, pa.array(self.edges)
        )
        return edge_indices.fill_null(-1).to_numpy().astype(np.int64) + 1


class Lattice:
    """A segmentation lattice for a batch of words.

    Each occurrence of a piece is an arc from the preceding character to the piece's last character.
    """

    def __init__(self, words: list[str], trie: PieceTrie) -> None:
        self._trie = trie
        self._lengths = np.array([len(word) + 1 for word in words], np.int64)
        code_points = np.frombuffer(
            SPACE_MARK.join(["", *words]).encode("utf-32-le"), np.uint32
        )
        run_positions = np.append(
            concat_ranges(0, self._lengths) % RUN_CHARS, 0
        ).astype(np.uint8)
        self._run_ends = np.flatnonzero(run_positions[1:] == 0)
        self._origin = len(code_points)

        first = last = np.arange(len(code_points))
        nodes = trie.children(np.zeros_like(first), code_points)
        char_pieces = trie.piece_at[nodes]
        arcs = [
            (
                first,
                last,
                np.where(
                    char_pieces >= 0,
                    char_pieces,
                    trie.first_block + (code_points >> _BLOCK_BITS),
                ),
            )
        ]
        while len(
            active := np.flatnonzero((nodes > 0) & (run_positions[last + 1] > 0))
        ):
            first, last = first[active], last[active] + 1
            nodes = trie.children(nodes[active], code_points[last])
            terminal = np.flatnonzero(trie.piece_at[nodes] >= 0)
            arcs.append(
                (first[terminal], last[terminal], trie.piece_at[nodes[terminal]])
            )

        first, last, pieces = map(np.concatenate, zip(*arcs))
        order = np.argsort(run_positions[last], kind="stable")
        sources = np.where(run_positions[first] > 0, first - 1, self._origin)
        layers = (
            order[start:stop]
            for start, stop in pairwise(
                counts_to_offsets(np.bincount(run_positions[last]))
            )
        )
        self._layers = [
            (sources[layer], last[layer], pieces[layer]) for layer in layers
        ]

    def log_probabilities(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log probability, marginalised over all segmentations."""
        run_scores = np.log(self._forward(self._scaled(probabilities))[self._run_ends])
        return segment_sums(
            run_scores, (self._lengths - 1) // RUN_CHARS + 1
        ) - self._lengths * np.log(_SCALE_PER_CHAR)

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each piece's expected count with the forward-backward algorithm, weighted by ``word_counts``."""
        weights = self._scaled(probabilities)
        forward = self._forward(weights)
        backward = np.zeros_like(forward)
        counts = np.zeros_like(weights)
        run_counts = np.repeat(word_counts, (self._lengths - 1) // RUN_CHARS + 1)
        backward[self._run_ends] = run_counts / forward[self._run_ends]
        for sources, targets, pieces in reversed(self._layers):
            suffix_weights = weights[pieces] * backward[targets]
            np.add.at(backward, sources, suffix_weights)
            np.add.at(counts, pieces, forward[sources] * suffix_weights)
        return counts

    def _scaled(self, probabilities: np.ndarray) -> np.ndarray:
        return probabilities * _SCALE_PER_CHAR**self._trie.piece_lengths

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        """Return, for each character, the total weight of all segmentations of its run up to that character."""
        forward = np.zeros(self._origin + 1)
        forward[self._origin] = 1
        for sources, targets, pieces in self._layers:
            np.add.at(forward, targets, forward[sources] * weights[pieces])
        return forward
