"""Benchmark contamination search over a batch of texts: latent-space cosine retrieval, then exact verification."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shelfcast.llm.item_checks import MatchResult, ItemMatcher, MatchThresholds
from shelfcast.llm.latent_space import LatentSpace
from shelfcast.llm.passages import PASSAGE_WORDS, Passages

_MAX_SCORES_PER_BATCH = 1 << 20
_MAX_CANDIDATES_PER_BATCH = 1 << 13


@dataclass(frozen=True)
class RetrievalConfig:
    """Settings for candidate retrieval.

    A passage is a candidate for a chunk of a benchmark item if their cosine similarity is at least ``min_cosine``
    times the similarity the chunk would have when padded with unrelated words, and if the passage covers at least
    ``min_extent`` of the chunk's weight, both in the latent space and by exact term overlap.

    The benchmark is loaded into memory in volumes of about ``volume_bytes``, and the texts are scanned once per volume.
    Each volume is searched in blocks of about ``block_bytes``, which limits the data sent to tasks and the number of
    chunks sharing the ``rank`` dimensions. Each block adds passes over the encoded terms, but not over the raw texts.
    """

    rank: int = 128
    svd_passes: int = 1
    min_cosine: float = 0.45
    min_extent: float = 0.2
    volume_bytes: int = 16_000_000
    block_bytes: int = 200_000
    thresholds: MatchThresholds = MatchThresholds()


class Pieces(NamedTuple):
    """Benchmark items split evenly into chunks no longer than a passage, with each chunk's item index."""

    passages: Passages
    items: list[int]

    @classmethod
    def of(cls, items: list[np.ndarray]) -> "Pieces":
        """Split each item's term ids into chunks, skipping empty items."""
        chunks = [
            (item_idx, chunk)
            for item_idx, terms in enumerate(items)
            if len(terms)
            for chunk in np.array_split(terms, math.ceil(len(terms) / PASSAGE_WORDS))
        ]
        return cls(
            Passages.of([chunk for _, chunk in chunks]),
            [item_idx for item_idx, _ in chunks],
        )


class LeakSearch:
    """Latent-space index over the chunks of one block of benchmark items, with a matcher for each item."""

    def __init__(
        self,
        space: LatentSpace,
        chunks: Pieces,
        matchers: list[ItemMatcher],
        config: RetrievalConfig,
    ) -> None:
        self._term_vectors = space.term_vectors
        self._items = chunks.items
        self._checks = matchers
        embeddings = chunks.passages.times(space.term_vectors)
        self._lengths = np.maximum(np.linalg.norm(embeddings, axis=1), 1e-9)
        self._extent_along = (embeddings / self._lengths[:, None] ** 2).T.copy()
        self._terms = chunks.passages.terms()
        weights = space.idf[self._terms] ** 2
        self._term_shares = weights / weights.sum(axis=1, keepdims=True)
        self._min_extent = config.min_extent
        padded_weights = np.where(weights > 0, weights, weights[weights > 0].mean())
        self._min_cosines = config.min_cosine * np.sqrt(
            weights.sum(axis=1) / padded_weights.sum(axis=1)
        )

    def best_findings(
        self, texts: list[np.ndarray]
    ) -> dict[tuple[int, int], tuple[MatchResult, float, int]]:
        """Return the best match per (text, item), with the cosine and start offset of its candidate passage.

        Adjacent candidates are verified together, on a span wide enough to contain the whole item around any of them.
        """
        best_by_span: dict[tuple[int, int, int, int], tuple[float, int]] = {}
        for text_idx, chunk_idx, cosine, start in self._candidates(texts):
            item_idx = self._items[chunk_idx]
            length = self._checks[item_idx].length
            step = max(PASSAGE_WORDS, length // 2)
            span_start = start // step * step
            span = (
                text_idx,
                item_idx,
                max(0, span_start - length),
                span_start + step + PASSAGE_WORDS + length,
            )
            best_by_span[span] = max(
                best_by_span.get(span, (cosine, start)), (cosine, start)
            )

        best_matches: dict[tuple[int, int], tuple[MatchResult, float, int]] = {}
        for (
            text_idx,
            item_idx,
            span_start,
            span_end,
        ), candidate in best_by_span.items():
            if match := self._checks[item_idx].finding_in(
                texts[text_idx][span_start:span_end]
            ):
                result = (match, *candidate)
                best_matches[text_idx, item_idx] = max(
                    best_matches.get((text_idx, item_idx), result), result
                )
        return best_matches

    def _candidates(
        self, texts: list[np.ndarray]
    ) -> Iterator[tuple[int, int, float, int]]:
        for passages in Passages.of(texts).batches(
            1 + _MAX_SCORES_PER_BATCH // max(len(self._items), 256)
        ):
            embeddings = passages.times(self._term_vectors)
            terms = passages.terms()
            projections = embeddings @ self._extent_along
            rows, chunk_ids = np.divmod(
                np.flatnonzero(projections >= self._min_extent), len(self._items)
            )
            cosines = (
                projections[rows, chunk_ids]
                * self._lengths[chunk_ids]
                / np.linalg.norm(embeddings, axis=1)[rows]
            )
            candidate_columns = (
                passages.texts[rows],
                chunk_ids,
                np.minimum(cosines, 1),
                passages.starts[rows],
            )
            similar_pairs = np.flatnonzero(cosines >= self._min_cosines[chunk_ids])
            for batch in np.array_split(
                similar_pairs, 1 + len(similar_pairs) // _MAX_CANDIDATES_PER_BATCH
            ):
                selected = batch[
                    self._shares_held(chunk_ids[batch], terms[rows[batch]])
                    >= self._min_extent
                ]
                yield from zip(
                    *(column[selected].tolist() for column in candidate_columns)
                )

    def _shares_held(
        self, chunk_ids: np.ndarray, passage_terms: np.ndarray
    ) -> np.ndarray:
        """Return the weighted fraction of each chunk's terms that occur in its candidate passage."""
        chunk_terms = self._terms[chunk_ids].T.copy()
        is_present = np.zeros(chunk_terms.shape, np.bool_)
        for terms in passage_terms.T.copy():
            is_present |= chunk_terms == terms
        return (is_present.T * self._term_shares[chunk_ids]).sum(axis=1)
