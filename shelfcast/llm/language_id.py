"""Language identification using unigram models over the subword pieces of a pretrained tokenizer.

The vocabulary is fixed, and each language has its own distribution over the pieces. A text's likelihood is summed
over all segmentations of its words, so no language is scored on a segmentation that favours another. Words are
lowercased, and ASCII digits and punctuation are ignored.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import (
    SLICE_BYTES,
    as_bytes,
    iter_batch_slices,
    stored,
    struct_array,
    text_udf,
    sanitize_text,
    with_struct_fields,
)
from shelfcast.llm.lattice import MIN_PROBABILITY, Lattice, PieceTrie
from shelfcast.llm.vocabulary import load_model, text_pieces
from shelfcast.llm.words import LETTERS, Words, segment_sums

UNDETERMINED = "und"
MAX_LANGUAGES = 500

# Interpolation weight for smoothing each language's distribution with the mean over all languages.
_POOLED_SHARE = 0.01
# Each distinct word is scored once per slice, so larger slices than the default reduce repeated work.
_TEXT_SLICE_BYTES = 12 * SLICE_BYTES
_LATTICE_BYTES = 3 * SLICE_BYTES


@dataclass(frozen=True)
class LanguageModels:
    """Unigram piece probabilities for each language, with languages in alphabetical order."""

    languages: list[str]
    probabilities: np.ndarray
    trie: PieceTrie

    @classmethod
    def fit(
        cls, docs: DataFrame, model_path: str | None = None, iterations: int = 3
    ) -> "LanguageModels":
        """Train on the ``text`` of all rows with a ``lang`` and at least one word. Rows are not deduplicated.

        Word counts are computed once, so each expectation-maximisation iteration reads only the distinct words.
        The models are broadcast, so more than ``MAX_LANGUAGES`` languages raises ``ValueError``.
        """
        trie = PieceTrie.of(list(text_pieces(load_model(model_path))))
        labelled_docs = docs.filter(F.col("lang").isNotNull()).select(
            F.col("lang").cast("string"), sanitize_text()
        )
        partial_counts = labelled_docs.mapInArrow(
            _count_words, "lang string, word string, n bigint"
        )
        word_counts = stored(
            partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n")),
            "language-words",
        )
        languages = sorted(
            row.lang
            for row in word_counts.select("lang")
            .distinct()
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"More than {MAX_LANGUAGES} languages")

        n_pieces = len(trie.piece_lengths)
        models = cls(languages, np.full((len(languages), n_pieces), 1 / n_pieces), trie)
        for _ in range(iterations if languages else 0):
            counts = models._expected_counts(word_counts)
            probs = counts / counts.sum(axis=1, keepdims=True)
            smoothed = (1 - _POOLED_SHARE) * probs + _POOLED_SHARE * probs.mean(axis=0)
            models = cls(
                languages,
                MIN_PROBABILITY + (1 - n_pieces * MIN_PROBABILITY) * smoothed,
                trie,
            )
        return models

    def predict(self, texts: list[bytes]) -> pa.StructArray:
        """Return each text's most likely language and its posterior probability under a uniform prior."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_rows = [
            row
            for row, text in enumerate(texts)
            if any(map(str.isalpha, text.decode()))
        ]
        if valid_rows and self.languages:
            words = Words.of([texts[row].lower() for row in valid_rows], LETTERS)
            encoded = words.strings().dictionary_encode()
            unique_words = pc.utf8_lower(encoded.dictionary)
            word_ids = encoded.indices.to_numpy()
            word_log_probs = np.hstack(
                [
                    self._log_probabilities(unique_words[rows])
                    for rows in iter_batch_slices(unique_words, _LATTICE_BYTES)
                ]
            )
            log_likelihoods = np.array(
                [
                    segment_sums(log_probs[word_ids].astype(float), words.counts)
                    for log_probs in word_log_probs
                ]
            )
            predictions[valid_rows] = np.array(self.languages, object)[
                log_likelihoods.argmax(axis=0)
            ]
            scores[valid_rows] = 1 / np.exp(
                log_likelihoods - log_likelihoods.max(axis=0)
            ).sum(axis=0)
        return struct_array(lang_pred=pa.array(predictions, pa.string()), score=scores)

    def _log_probabilities(self, words: pa.Array) -> np.ndarray:
        lattice = Lattice(words.to_pylist(), self.trie)
        return np.array(
            [
                lattice.log_probabilities(probs).astype(np.float32)
                for probs in self.probabilities
            ]
        )

    def _expected_counts(self, word_counts: DataFrame) -> np.ndarray:
        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros_like(self.probabilities)
            for table in _coalesce_batches(batches):
                for lang in pc.unique(table["lang"]).to_pylist():
                    lang_rows = table.filter(pc.equal(table["lang"], lang))
                    lang_idx = self.languages.index(lang)
                    lattice = Lattice(lang_rows["word"].to_pylist(), self.trie)
                    counts[lang_idx] += lattice.expected_counts(
                        self.probabilities[lang_idx], lang_rows["n"].to_numpy()
                    )
            nonzero_indices = np.flatnonzero(counts)
            yield pa.record_batch(
                {"cell": nonzero_indices, "n": counts.flat[nonzero_indices]}
            )

        aggregated = (
            word_counts.mapInArrow(aggregate_partition, "cell bigint, n double")
            .groupBy("cell")
            .agg(F.sum("n"))
            .toArrow()
        )
        totals = np.zeros_like(self.probabilities)
        totals.flat[aggregated[0].to_numpy()] = aggregated[1].to_numpy()
        return totals


def with_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), scoring each full text independently and without a shuffle.

    The result is ``und`` with a score of 0 if the text is null or has no letters, or if ``models`` has no languages.
    Ties are broken alphabetically. Ids may be null or duplicated, and the input may be empty.
    """
    predict_udf = text_udf(
        models.predict, "struct<lang_pred: string, score: double>", _TEXT_SLICE_BYTES
    )
    return with_struct_fields(
        docs, predict_udf(sanitize_text()), ["lang_pred", "score"]
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine small batches of words into tables of about ``SLICE_BYTES`` to amortise the fixed cost per lattice."""
    pending: list[pa.RecordBatch] = []
    for chunk in (
        batch[rows] for batch in batches for rows in iter_batch_slices(batch["word"])
    ):
        pending.append(chunk)
        if (
            sum(pending_chunk["word"].nbytes for pending_chunk in pending)
            >= SLICE_BYTES
        ):
            yield pa.Table.from_batches(pending)
            pending = []
    if pending:
        yield pa.Table.from_batches(pending)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages, texts = batch.columns
        for lang in pc.unique(languages):
            lang_texts = texts.filter(pc.equal(languages, lang))
            for rows in iter_batch_slices(lang_texts, _TEXT_SLICE_BYTES):
                words = Words.of(
                    [text.lower() for text in as_bytes(lang_texts[rows])], LETTERS
                )
                unique_words, counts = words.strings().value_counts().flatten()
                lowercased = pc.utf8_lower(unique_words).cast(texts.type)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(counts)),
                        "word": lowercased,
                        "n": counts,
                    }
                )
