"""Byte-pair encoding as a deterministic transducer that emits token counts.

A state is the suffix of the input whose tokenization may still change. A transition consumes one character and
emits the number of tokens it finalizes. As in a lazy DFA, transitions are compiled into a table on first use,
since a vocabulary has far more states than any corpus visits.
"""

from functools import lru_cache, partial
from itertools import accumulate, pairwise

import numpy as np

from shelfcast.llm.vocabulary import SPACE_MARK

START = 0
PADDING = 0

_COUNT_BITS = 10
_COUNT_MASK = (1 << _COUNT_BITS) - 1
_PAGE = 8
_NO_MERGE = float("-inf")


class Transducer:
    """Lazily compiled BPE transducer for a vocabulary of scored pieces, with byte fallback."""

    def __init__(self, scores: dict[str, float]) -> None:
        self._unfinished = {
            piece[:end] for piece in scores for end in range(1, len(piece))
        }
        self._cuts = lru_cache(1 << 16)(partial(_token_boundaries, scores))

        # Characters that never merge map to symbols 1 to 4 by token count. Every other character has its own symbol.
        self._letters = [""] * 5 + sorted(
            {char for piece in scores if len(piece) > 1 for char in piece}
        )
        self._symbols = np.ones(0x110000, np.uint16)
        for utf8_boundary in (0x80, 0x800, 0x10000):
            self._symbols[utf8_boundary:] += 1
        self._symbols[[ord(piece) for piece in scores if len(piece) == 1]] = 1
        self._symbols[[ord(char) for char in self._letters[5:]]] = range(
            5, len(self._letters)
        )
        self._symbols[ord(" ")] = self._symbols[ord(SPACE_MARK)]

        self.pending, self._numbers = [""], {"": START}
        # Each state's row is split into pages. Pages with no compiled transitions point to page 0, which stays all zeros.
        self._pages_per_state = len(self._letters) // _PAGE + 1
        self._pages = np.zeros(self._pages_per_state, np.int32)
        self._steps = np.zeros(_PAGE, np.int32)
        self._n_steps = _PAGE

    def symbols(self, text: str) -> np.ndarray:
        """Map each character to its input symbol."""
        return self._symbols[np.frombuffer(text.encode("utf-32-le"), np.uint32)]

    def run(
        self, states: np.ndarray, symbol_matrix: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance all states in lockstep, each over its column of symbols. Return the end states and token counts."""
        emitted = np.zeros(len(states), np.int64)
        for symbols in symbol_matrix:
            transitions = self._look_up(states, symbols)
            if not transitions.all():
                cache_misses = np.flatnonzero(transitions == 0)
                for symbol, state in set(
                    zip(symbols[cache_misses].tolist(), states[cache_misses].tolist())
                ):
                    self._compile(state, symbol)
                transitions[cache_misses] = self._look_up(
                    states[cache_misses], symbols[cache_misses]
                )
            transitions -= 1
            emitted += transitions & _COUNT_MASK
            states = transitions >> _COUNT_BITS
        return states, emitted

    def final_count(self, pending: str) -> int:
        """Return the number of tokens in the pending suffix at the end of the input."""
        return self._cuts(pending).bit_count() - 1

    def _look_up(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each transition's packed target state and token count plus one, or 0 if it isn't compiled yet."""
        page_offsets = self._pages.take(
            states * self._pages_per_state + symbols // _PAGE
        )
        return self._steps.take(page_offsets + (symbols & _PAGE - 1))

    def _compile(self, state: int, symbol: int) -> None:
        if symbol == PADDING:
            count, pending = 0, self.pending[state]
        elif self._letters[symbol]:
            count, pending = self._settle(self.pending[state] + self._letters[symbol])
        else:
            count = self.final_count(self.pending[state]) + symbol
            pending = ""
        target_state = self._numbers.setdefault(pending, len(self.pending))
        if target_state == len(self.pending):
            self.pending.append(pending)
            self._pages = _ensure_capacity(
                self._pages, len(self.pending) * self._pages_per_state
            )
        page = state * self._pages_per_state + symbol // _PAGE
        if not self._pages[page]:
            self._pages[page] = self._n_steps
            self._n_steps += _PAGE
            self._steps = _ensure_capacity(self._steps, self._n_steps)
        self._steps[self._pages[page] + symbol % _PAGE] = (
            target_state << _COUNT_BITS | count
        ) + 1

    def _settle(self, text: str) -> tuple[int, str]:
        """Return the number of leading tokens in ``text`` that further input cannot change, and the remaining suffix.

        For any continuation, a token starts at the end of the text or at a suffix that is a prefix of a longer piece.
        Text before a token is encoded as it would be on its own, so a boundary common to all these cases is final.
        """
        common_boundaries = boundaries = self._cuts(text)
        for start in range(len(text)):
            if text[start:] in self._unfinished:
                common_boundaries &= self._cuts(text[:start])
        finalized_length = common_boundaries.bit_length() - 1
        return (boundaries & (1 << finalized_length) - 1).bit_count(), text[
            finalized_length:
        ]


def _token_boundaries(scores: dict[str, float], text: str) -> int:
    """Return the BPE token boundaries of a short text as a bitset, including its start and end."""
    get_score, tokens = scores.get, list(text)
    merge_scores = [
        get_score(left + right, _NO_MERGE) for left, right in pairwise(tokens)
    ]
    while merge_scores and (best_score := max(merge_scores)) > _NO_MERGE:
        index = merge_scores.index(best_score)
        tokens[index] += tokens.pop(index + 1)
        del merge_scores[index]
        if index:
            merge_scores[index - 1] = get_score(
                tokens[index - 1] + tokens[index], _NO_MERGE
            )
        if index < len(merge_scores):
            merge_scores[index] = get_score(
                tokens[index] + tokens[index + 1], _NO_MERGE
            )
    return sum(1 << boundary for boundary in accumulate(map(len, tokens), initial=0))


def _ensure_capacity(table: np.ndarray, size: int) -> np.ndarray:
    return table if size <= len(table) else np.pad(table, (0, size // 2))
