"""Verify whether the text around a retrieved passage matches a benchmark item."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds for classifying a text as a match for a benchmark item.

    A ``copy`` contains at least ``copy_share`` of the item's words in order. A ``paraphrase`` contains
    ``paraphrase_share`` of them in order, plus ``answer_share`` of the answer's words in any order. An ``excerpt``
    contains ``excerpt_words`` consecutive words of the item. An overlap of fewer than ``min_words`` words is treated
    as coincidental, regardless of item length.
    """

    copy_share: float = 0.8
    paraphrase_share: float = 0.4
    answer_share: float = 0.5
    excerpt_words: int = 13
    min_words: int = 6


class MatchResult(NamedTuple):
    """The fractions of an item and of its answer found in a text, and the resulting match type."""

    lcs_share: float
    answer_share: float
    evidence: str


class ItemMatcher:
    """Preprocesses one benchmark item for matching against many texts."""

    def __init__(
        self,
        terms: np.ndarray,
        answer: np.ndarray,
        idf: np.ndarray,
        thresholds: MatchThresholds,
    ) -> None:
        """Index the item's terms. If ``answer`` is empty, fall back to the top third of its distinct terms by IDF."""
        unique_terms = np.unique(terms)
        rarest_terms = unique_terms[
            np.argsort(-idf[unique_terms], kind="stable")[
                : (len(unique_terms) + 2) // 3
            ]
        ]
        self._answer = set((answer if len(answer) else rarest_terms).tolist())
        self._thresholds = thresholds
        self.length = len(terms)
        ngram_size = thresholds.excerpt_words
        self._excerpts = [
            terms[start : start + ngram_size].tobytes()
            for start in range(len(terms) - ngram_size + 1)
        ]
        self._positions: dict[int, int] = {}
        for position, term in enumerate(terms.tolist()):
            self._positions[term] = self._positions.get(term, 0) | 1 << position

    def longest_common_subsequence(self, terms: list[int]) -> int:
        """Return the LCS length, using a bit-parallel algorithm that packs a DP row into one integer (Hyyrö, 2004)."""
        unmatched = full_mask = (1 << self.length) - 1
        for position_mask in filter(None, map(self._positions.get, terms)):
            matched = unmatched & position_mask
            unmatched = (unmatched + matched | unmatched - matched) & full_mask
        return self.length - unmatched.bit_count()

    def finding_in(self, window: np.ndarray) -> MatchResult | None:
        """Match a window of terms against the item, returning None if it does not meet the thresholds."""
        terms = window.tolist()
        thresholds = self._thresholds
        lcs_length = self.longest_common_subsequence(terms)
        if lcs_length < thresholds.min_words:
            return None
        lcs_share = lcs_length / self.length
        answer_share = len(self._answer.intersection(terms)) / len(self._answer)
        if lcs_share >= thresholds.copy_share:
            return MatchResult(lcs_share, answer_share, "copy")
        if (
            lcs_share >= thresholds.paraphrase_share
            and answer_share >= thresholds.answer_share
        ):
            return MatchResult(lcs_share, answer_share, "paraphrase")
        window_bytes = window.tobytes()
        if lcs_length >= thresholds.excerpt_words and any(
            excerpt in window_bytes for excerpt in self._excerpts
        ):
            return MatchResult(lcs_share, answer_share, "excerpt")
        return None
