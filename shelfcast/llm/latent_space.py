"""Latent semantic analysis of passages using a distributed randomised SVD (Halko, Martinsson and Tropp, 2011).

The TF-IDF matrix has one row per corpus or benchmark passage and is never materialized. Each task multiplies a
tall-skinny matrix by the Gram matrix of its passages, Spark sums the partial products, and only that sum, which
has one row per term, is factorised.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import as_bytes, iter_batch_slices
from shelfcast.llm.passages import OOV_TERM, Passages, Subvocabulary, Vocabulary

OVERSAMPLING = 8

# Caps the IDF. Otherwise the terms missing from a widely duplicated leak would outweigh all the terms it contains.
_MIN_PASSAGE_FRACTION = 5e-4


class LatentSpace(NamedTuple):
    """IDF weights, singular values and term vectors. A passage's embedding is the sum of its term vectors."""

    idf: np.ndarray
    singular_values: np.ndarray
    term_vectors: np.ndarray


def passage_frequencies(corpus: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Count the passages containing each term, as a column vector. Row ``OOV_TERM`` holds the total passage count."""
    return _aggregate_passages(
        corpus, vocabulary, (vocabulary.n_terms, 1), _add_frequencies
    )


def fit_latent_space(
    corpus: DataFrame,
    benchmark: Passages,
    vocabulary: Vocabulary | Subvocabulary,
    frequencies: np.ndarray,
    rank: int,
    passes: int = 1,
    seed: int = 0,
) -> LatentSpace:
    """Compute the top ``rank`` singular vectors of all passages, given the terms' ``passage_frequencies``.

    ``corpus`` holds the encoded ``terms`` of all texts and is scanned ``passes`` times. The benchmark passages get
    the same total weight as the corpus passages, so the top components distinguish them regardless of corpus size.
    Components whose singular value exceeds that of a single benchmark passage are damped to that value, which
    keeps a language's common words from dominating the cosine similarities.
    """
    n_terms = vocabulary.n_terms
    n_passages = frequencies[OOV_TERM, 0]
    idf = -np.log(
        np.clip((frequencies + 2) / (n_passages + 4), _MIN_PASSAGE_FRACTION, 0.5)
    )
    idf[OOV_TERM] = 0

    def make_gram_accumulator(
        matrix: np.ndarray,
    ) -> Callable[[Passages, np.ndarray], None]:
        weighted = (idf * matrix).astype(np.float32)
        return lambda passages, sums: passages.add_transposed_times(
            passages.times(weighted), sums
        )

    def multiply_by_benchmark_gram(matrix: np.ndarray) -> np.ndarray:
        sums = np.zeros_like(matrix)
        make_gram_accumulator(matrix)(benchmark, sums)
        return idf * sums / len(benchmark.texts)

    gaussian = np.random.default_rng(seed).normal(
        size=(n_terms, min(rank + OVERSAMPLING, n_terms))
    )
    # Warm-start all but the oversampling columns from the benchmark, which is already in driver memory.
    product = np.hstack(
        [multiply_by_benchmark_gram(gaussian[:, :rank]), gaussian[:, rank:]]
    )
    for _ in range(passes):
        basis = np.linalg.qr(product).Q
        corpus_product = (
            idf
            * _aggregate_passages(
                corpus, vocabulary, basis.shape, make_gram_accumulator(basis)
            )
            / max(n_passages, 1)
        )
        product = corpus_product + multiply_by_benchmark_gram(basis)

    # The Nyström approximation reuses the last product, which saves a pass over the corpus.
    eigvals, eigvecs = np.linalg.eigh(basis.T @ product)
    significant = eigvals > 1e-5 * eigvals[-1]
    components, singular_values, _ = np.linalg.svd(
        product @ eigvecs[:, significant] / eigvals[significant] ** 0.5, False
    )
    passage_norm = np.sqrt(benchmark.times(idf**2).mean() / len(benchmark.texts))
    damping = passage_norm / np.maximum(singular_values[:rank], passage_norm)
    return LatentSpace(
        idf[:, 0],
        singular_values[:rank],
        (idf * components[:, :rank] * damping).astype(np.float32),
    )


def _add_frequencies(passages: Passages, sums: np.ndarray) -> None:
    terms = np.sort(passages.terms(), axis=1)
    sums[:, 0] += np.bincount(
        terms[np.diff(terms, prepend=OOV_TERM) != 0], minlength=len(sums)
    )
    sums[OOV_TERM] += len(terms)


def _aggregate_passages(
    corpus: DataFrame,
    vocabulary: Vocabulary | Subvocabulary,
    shape: tuple[int, int],
    accumulate: Callable[[Passages, np.ndarray], None],
) -> np.ndarray:
    """Aggregate all corpus passages with ``accumulate`` into a matrix with one row per term."""
    col_names = [f"c{i}" for i in range(shape[1])]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for encoded_texts in (
            batch[0][rows] for batch in batches for rows in iter_batch_slices(batch[0])
        ):
            for passages in Passages.of(
                vocabulary.decode(as_bytes(encoded_texts))
            ).batches():
                accumulate(passages, sums)
        terms = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [terms, *sums[terms].T.astype(np.float32)], ["term", *col_names]
        )

    partial_sums = corpus.select("terms").mapInArrow(
        aggregate_partition,
        ", ".join(["term long", *[f"{name} float" for name in col_names]]),
    )
    aggregated = (
        partial_sums.groupBy("term")
        .agg(F.expr(f"array({', '.join(f'sum({name})' for name in col_names)})"))
        .toArrow()
    )
    totals = np.zeros(shape)
    totals[aggregated[0].to_numpy()] = (
        aggregated[1].combine_chunks().flatten().to_numpy().reshape(-1, shape[1])
    )
    return totals
