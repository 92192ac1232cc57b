"""An R-tree over count vectors that generates candidate pairs for a set similarity join.

Each set's members are hashed into buckets, and the set is represented by its vector of bucket counts. The sum of
the element-wise minima of two vectors is an upper bound on the sets' overlap, and a bounding box bounds that sum
for every point it contains (Zhang et al., "A Transformation-Based Framework for KNN Set Similarity Search", 2020).
"""

from collections.abc import Iterator

import numpy as np

from shelfcast.llm.shingles import Sets, SimilarityConfig
from shelfcast.llm.words import counts_to_offsets, concat_ranges, segment_sums

FANOUT = 8


def count_vectors(sets: Sets) -> np.ndarray:
    """Return a count vector for each set of hashes. Buckets average two members to keep the overlap bound tight."""
    n_sets = len(sets.sizes)
    n_buckets = max(8, len(sets.members) // (2 * n_sets))
    flat_indices = sets.members % n_buckets + np.repeat(
        np.arange(n_sets) * n_buckets, sets.sizes
    )
    counts = np.bincount(flat_indices, minlength=n_sets * n_buckets)
    return counts.astype(np.min_scalar_type(counts.max())).reshape(n_sets, n_buckets)


class CountTree:
    """A bulk-loaded R-tree. Each level stores the min and max corners of boxes bounding ``FANOUT`` children each."""

    def __init__(self, points: np.ndarray) -> None:
        self._order = _bulk_load_order(points, np.arange(len(points)))
        self._levels = [(points[self._order],) * 2]
        while len(self._levels[0][0]) > FANOUT:
            mins, maxs = self._levels[0]
            offsets = np.arange(0, len(mins), FANOUT)
            self._levels.insert(
                0,
                (
                    np.minimum.reduceat(mins, offsets),
                    np.maximum.reduceat(maxs, offsets),
                ),
            )

    def search(
        self, query: np.ndarray, similarity: SimilarityConfig, before: int
    ) -> np.ndarray:
        """Return the indices below ``before`` whose sets may be similar to ``query``, most promising first."""
        nodes = np.zeros(1, np.int64)
        for depth, (mins, maxs) in enumerate(self._levels, 1):
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(mins)]
            if depth == len(self._levels):
                nodes = nodes[self._order[nodes] < before]
            max_overlap = np.minimum(maxs[nodes], query).sum(axis=1, dtype=np.int64)
            min_union = np.maximum(mins[nodes], query).sum(axis=1, dtype=np.int64)
            is_candidate = similarity.reached(max_overlap, min_union)
            nodes = nodes[is_candidate]
        return self._order[
            nodes[np.argsort((min_union - max_overlap)[is_candidate], kind="stable")]
        ]


class OverlapCounter:
    """Computes exact intersection sizes between sets."""

    def __init__(self, sets: Sets) -> None:
        unique_members, self._codes = np.unique(sets.members, return_inverse=True)
        self._marked = np.zeros(len(unique_members), np.bool_)
        self._starts = counts_to_offsets(sets.sizes)
        self._sizes = sets.sizes

    def between(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the intersection size of set ``probe`` with each of ``candidates``."""
        probe_codes = self._codes[self._starts[probe] : self._starts[probe + 1]]
        self._marked[probe_codes] = True
        is_shared = self._marked[
            self._codes[
                concat_ranges(self._starts[candidates], self._sizes[candidates])
            ]
        ]
        self._marked[probe_codes] = False
        return segment_sums(is_shared, self._sizes[candidates])

    def similar(
        self, probe: int, candidates: np.ndarray, similarity: SimilarityConfig
    ) -> np.ndarray:
        """Return the ``candidates`` whose exact similarity to set ``probe`` meets the threshold."""
        overlap = self.between(probe, candidates)
        return candidates[
            similarity.reached(
                overlap, self._sizes[probe] + self._sizes[candidates] - overlap
            )
        ]


def find_candidate_pairs(
    sets: Sets, n_indexed: int, first_probe: int, similarity: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Index the first ``n_indexed`` sets and yield each index from ``first_probe`` on with its earlier candidates."""
    if n_indexed:
        points = count_vectors(sets)
        tree = CountTree(points[:n_indexed])
        for probe in range(first_probe, len(points)):
            yield probe, tree.search(points[probe], similarity, before=probe)


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order ``indices`` for locality by splitting at subtree boundaries along the highest-variance dimension."""
    if len(indices) <= FANOUT:
        return indices
    indices = indices[
        np.argsort(points[indices, points[indices].var(axis=0).argmax()], kind="stable")
    ]
    split = 1 << (len(indices) - 1).bit_length() - 1
    return np.concatenate(
        [
            _bulk_load_order(points, indices[:split]),
            _bulk_load_order(points, indices[split:]),
        ]
    )
