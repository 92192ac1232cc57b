"""Exact token counting without materializing tokens.

Texts are split into fixed-length chunks, which the tokenizer's transducer processes in parallel. Each chunk yields
a map from its possible entry states to an exit state and an emitted token count. Map composition is associative,
so a parallel scan combines the chunks of a text of any length in a logarithmic number of steps.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import text_udf, sanitize_text
from shelfcast.llm.transducer import PADDING, START, Transducer
from shelfcast.llm.vocabulary import SPACE_MARK, load_model, text_pieces
from shelfcast.llm.words import counts_to_offsets

LOOK_BACK_CHARS = 24

# Texts whose token counts reveal unsupported models: those that normalise, trim, lack byte fallback or aren't BPE.
_PROBE_TEXTS = [
    " Two  spaces,\ta tab\r\nand ﬁ１２ ",
    "unbelievably counterrevolutionaries \U00010348",
    "-" * 45,
]


class StateMaps(NamedTuple):
    """Exit state, emitted token count and next entry index (-1 if none) for each (chunk, entry state) pair."""

    exits: np.ndarray
    emitted: np.ndarray
    following: np.ndarray


class TokenCounter:
    """Counts tokens in bounded memory.

    ``chunk_chars`` should be prime, so that chunks of a periodic text start at every offset in the period. Texts are
    read ``step_chars`` characters at a time, and the transition cache is reset once it exceeds ``max_states`` states.
    """

    def __init__(
        self,
        scores: dict[str, float],
        chunk_chars: int = 251,
        step_chars: int = 1 << 19,
        max_states: int = 250_000,
    ) -> None:
        self._scores = scores
        self._transducer = Transducer(scores)
        self._chunk_chars = chunk_chars
        self._step_chars = step_chars
        self._max_states = max_states

    def count(self, texts: list[str]) -> list[int]:
        """Return the token count of each text."""
        counts = [0] * len(texts)
        pending = [SPACE_MARK if text else "" for text in texts]
        for start in range(0, max(map(len, texts), default=0), self._step_chars):
            if len(self._transducer.pending) > self._max_states:
                self._transducer = Transducer(self._scores)
            active_rows = [row for row, text in enumerate(texts) if len(text) > start]
            segments = [
                pending[row] + texts[row][start : start + self._step_chars]
                for row in active_rows
            ]
            for row, emitted, suffix in zip(
                active_rows, *_read(self._transducer, segments, self._chunk_chars)
            ):
                counts[row], pending[row] = counts[row] + int(emitted), suffix
        return [
            count + self._transducer.final_count(suffix)
            for count, suffix in zip(counts, pending)
        ]


def with_token_counts(
    docs: DataFrame, model_path: str | None = None, max_tokens: int = 4096
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 size), ``n_tokens`` and ``over_limit`` (whether the count exceeds ``max_tokens``).

    Counts match the SentencePiece BPE encoding of the full text, excluding BOS and EOS tokens; special token
    strings are treated as plain text. Null and empty texts have zero tokens. Rows are processed independently
    without a shuffle, so null or duplicate IDs and empty input are supported.
    """
    model = load_model(model_path)
    scores = text_pieces(model)
    if TokenCounter(scores).count(_PROBE_TEXTS) != [
        len(model.encode(probe)) for probe in _PROBE_TEXTS
    ]:
        raise ValueError(
            "Only BPE models with byte fallback and without normalisation can be compiled"
        )
    # Workers reuse a broadcast value across tasks, so it also serves as a per-worker cache of compiled transitions.
    broadcast_cache = docs.sparkSession.sparkContext.broadcast({"scores": scores})

    def token_count(texts: list[bytes]) -> pa.Array:
        cache = broadcast_cache.value
        if "counter" not in cache:
            cache["counter"] = TokenCounter(cache["scores"])
        return pa.array(
            cache["counter"].count([text.decode() for text in texts]), pa.int64()
        )

    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
    n_tokens = text_udf(token_count, "bigint")(sanitize_text())
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": n_tokens, "over_limit": n_tokens > max_tokens}
    )


def _read(
    transducer: Transducer, texts: list[str], chunk_chars: int
) -> tuple[np.ndarray, list[str]]:
    """Return the finalized token count and the pending suffix of each text."""
    chunk_offsets = counts_to_offsets(
        np.array([len(text) // chunk_chars + 1 for text in texts])
    )
    symbols = np.full(chunk_offsets[-1] * chunk_chars, PADDING, np.uint16)
    for text, start in zip(texts, chunk_offsets * chunk_chars):
        symbols[start : start + len(text)] = transducer.symbols(text)
    composed_maps = _compose_state_maps(
        _build_state_maps(transducer, symbols.reshape(-1, chunk_chars), chunk_offsets)
    )
    return composed_maps.emitted[chunk_offsets[:-1]], [
        transducer.pending[state] for state in composed_maps.exits[chunk_offsets[:-1]]
    ]


def _build_state_maps(
    transducer: Transducer, chunks: np.ndarray, chunk_offsets: np.ndarray
) -> StateMaps:
    """Run each chunk from every possible exit state of the previous chunk. Entry ``i`` is chunk ``i``'s first entry.

    The first entry state is predicted from a short lookback, which is exact unless a very long word spans the
    lookback window. Unpredicted exit states are added as entries of the next chunk until none are missing.
    """
    is_text_start = np.zeros(len(chunks) + 1, np.bool_)
    is_text_start[chunk_offsets] = True
    lookback = np.roll(chunks[:, -LOOK_BACK_CHARS:], 1, axis=0)
    lookback[chunk_offsets[:-1]] = PADDING
    predicted_states, _ = transducer.run(np.full(len(chunks), START), lookback.T)

    entries = exits = emitted = np.empty(0, np.int64)
    missing_entries = np.arange(len(chunks)) << 32 | predicted_states
    while len(missing_entries):
        states, counts = transducer.run(
            missing_entries & 0xFFFFFFFF, chunks[missing_entries >> 32].T.copy()
        )
        entries = np.append(entries, missing_entries)
        exits = np.append(exits, states)
        emitted = np.append(emitted, counts)
        next_chunks = (missing_entries >> 32) + 1
        missing_entries = np.setdiff1d(
            (next_chunks << 32 | states)[~is_text_start[next_chunks]], entries
        )

    next_chunks = (entries >> 32) + 1
    order = np.argsort(entries)
    next_entries = order.take(
        np.searchsorted(entries[order], next_chunks << 32 | exits), mode="clip"
    )
    return StateMaps(
        exits, emitted, np.where(is_text_start[next_chunks], -1, next_entries)
    )


def _compose_state_maps(maps: StateMaps) -> StateMaps:
    """Compose each map through to the end of its text, doubling its span at each step (Hillis and Steele, 1986)."""
    exits, emitted, next_entries = (values.copy() for values in maps)
    while len(active := np.flatnonzero(next_entries >= 0)):
        successors = next_entries[active]
        emitted[active] += emitted[successors]
        exits[active], next_entries[active] = (
            exits[successors],
            next_entries[successors],
        )
    return StateMaps(exits, emitted, next_entries)
