"""Compression-based quality scoring: good text compresses better with a dictionary trained on good text than on bad.

Two zstandard dictionaries are trained on labelled documents. The difference in compressed size, per byte of text,
is converted to a probability by logistic calibration. Highly repetitive text compresses equally well with either
dictionary, so the best compression ratio is used as a second feature.
Texts are compressed in blocks, because back-references within a long text would otherwise outweigh the dictionary.
"""

import zlib
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import (
    hash_sample,
    labelled_sample,
    stored,
    text_udf,
    sanitize_text,
)

COMPRESSION_LEVEL = 3
BLOCK_SIZE = 1024
FOLDS = 3

# Additive smoothing for very short texts: sizes are computed as if this much neutral prose were appended.
_NEUTRAL_BYTES, _NEUTRAL_RATIO = 64, 0.4
_FRAME_BYTES = 9
# Scale of the arcsinh transform: larger differences are already decisive and contribute only logarithmically.
_CLEAR_DIFFERENCE = 0.02


class Dictionaries(NamedTuple):
    """The zstandard dictionaries trained on bad and on good text."""

    bad: bytes
    good: bytes

    @classmethod
    def build(
        cls, bad_blocks: list[bytes], good_blocks: list[bytes], dict_size: int
    ) -> "Dictionaries":
        """Train both dictionaries, each at most ``dict_size`` bytes."""
        return cls(
            _dictionary(bad_blocks, dict_size), _dictionary(good_blocks, dict_size)
        )

    def evidence(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's features: intercept, normalised compressed size difference and best compression ratio."""
        bad, good = (_compressed_sizes(texts, dictionary) for dictionary in self)
        lengths = np.array([len(text) for text in texts]) + _NEUTRAL_BYTES
        ratios = (np.minimum(bad, good) + _NEUTRAL_RATIO * _NEUTRAL_BYTES) / lengths
        return np.column_stack(
            [
                np.ones(len(texts)),
                np.arcsinh((bad - good) / lengths / _CLEAR_DIFFERENCE),
                ratios,
            ]
        )


@dataclass(frozen=True)
class CompressionClassifier:
    """Two dictionaries and the weights that map their compression features to the log odds that a document is good."""

    dictionaries: Dictionaries
    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_labelled: int = 20_000,
        max_blocks: int = 4096,
        max_dict_bytes: int = 1 << 16,
        seed: int = 0,
    ) -> "CompressionClassifier":
        """Train on a sample of at most ``max_labelled`` documents from ``labels(doc_id, label)``, where 1 is good.

        Each dictionary is trained on at most ``max_blocks`` blocks drawn from anywhere in the sampled texts.
        Calibration uses out-of-fold features of each full text, from dictionaries trained without it or its duplicates.
        Only the first text in sort order is used for each id, so duplicate ids can't inflate the sample.
        Null and empty texts are ignored. With fewer than two classes, every text scores the smoothed class prior.
        """
        label_df = F.broadcast(labelled_sample(docs, labels, max_labelled, seed))
        texts = (
            docs.select("doc_id", sanitize_text().alias("text"))
            .join(label_df, "doc_id")
            .filter(F.col("text") != "")
        )
        deduplicated = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
        sample = stored(
            deduplicated.select("label", "text").distinct(), "labelled-texts"
        )
        blocks = [
            _sample_blocks(sample.filter(F.col("label") == label), max_blocks, seed)
            for label in (0, 1)
        ]
        # Size all dictionaries by the minority class, so that dictionary size doesn't bias the score.
        dict_size = min(
            max_dict_bytes,
            BLOCK_SIZE
            + min(sum(len(row.block) for row in rows) for rows in blocks) // 5,
        )

        def train_dictionaries(held_out_fold: int | None) -> Dictionaries:
            training_blocks = (
                [row.block.encode() for row in rows if row.fold != held_out_fold]
                for rows in blocks
            )
            return Dictionaries.build(*training_blocks, dict_size)

        features, is_good = _out_of_fold_features(
            sample, [train_dictionaries(fold) for fold in range(FOLDS)]
        )
        return cls(
            train_dictionaries(None),
            tuple(_fit_calibration_weights(features, is_good).tolist()),
        )

    def score(self, text: Column) -> Column:
        """Return the probability that a non-null text is good."""

        def quality_score(texts: list[bytes]) -> pa.Array:
            return pa.array(_logistic(self.dictionaries.evidence(texts) @ self.weights))

        return text_udf(quality_score, "double")(text)


def with_quality_score(docs: DataFrame, classifier: CompressionClassifier) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 if the score is at least 0.5. Requires no shuffle.

    Rows are scored independently on their untruncated text, so null or duplicate ids and empty input are supported.
    A null text is scored like an empty one, for which neither dictionary has an advantage.
    """
    score = classifier.score(sanitize_text())
    return docs.withColumns({"score": score, "predicted": (score >= 0.5).cast("int")})


def drop_low_quality(docs: DataFrame, classifier: CompressionClassifier) -> DataFrame:
    """Filter to the rows that ``with_quality_score`` predicts to be good, leaving the schema unchanged."""
    return docs.filter(classifier.score(sanitize_text()) >= 0.5)


def _sample_blocks(sample: DataFrame, max_blocks: int, seed: int) -> list:
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK_SIZE}}}"), 0)
    chunked = sample.select(
        (F.crc32("text") % FOLDS).alias("fold"), blocks.alias("blocks")
    )
    return hash_sample(
        chunked.select("fold", F.explode("blocks").alias("block")),
        "block",
        max_blocks,
        seed,
    ).collect()


def _dictionary(blocks: list[bytes], dict_size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            dict_size, blocks, k=256, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so fall back to a raw content dictionary.
        return b"".join(blocks)[:dict_size]


def _compressed_sizes(texts: list[bytes], dictionary: bytes) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_dict_id=False,
        write_content_size=False,
    )

    def compressed_size(text: bytes) -> int:
        blocks = (
            text[start : start + BLOCK_SIZE]
            for start in range(0, len(text), BLOCK_SIZE)
        )
        return sum(len(compressor.compress(block)) - _FRAME_BYTES for block in blocks)

    return np.array([compressed_size(text) for text in texts])


def _out_of_fold_features(
    sample: DataFrame, fold_dictionaries: list[Dictionaries]
) -> tuple[np.ndarray, np.ndarray]:
    def extract_features(texts: list[bytes]) -> pa.Array:
        folds = np.array([zlib.crc32(text) % FOLDS for text in texts])
        features = np.empty((len(texts), 3))
        for fold, dictionaries in enumerate(fold_dictionaries):
            features[folds == fold] = dictionaries.evidence(
                [texts[row] for row in np.flatnonzero(folds == fold)]
            )
        return pa.array(features.tolist(), pa.list_(pa.float64()))

    rows = sorted(
        sample.select(
            text_udf(extract_features, "array<double>")("text"), "label"
        ).collect()
    )
    return np.reshape([row[0] for row in rows], (-1, 3)), np.array(
        [row.label == 1 for row in rows], np.bool_
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_calibration_weights(
    features: np.ndarray, is_good: np.ndarray, n_iterations: int = 80
) -> np.ndarray:
    """Fit logistic regression by damped Newton steps, smoothing targets as in Platt (1999) to keep weights finite."""
    n_good, n_bad = is_good.sum(), (~is_good).sum()
    weights = np.array([np.log((n_good + 1) / (n_bad + 1)), 0, 0])
    if not n_good or not n_bad:
        return weights
    targets = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    ridge = np.diag(0.01 * features.var(axis=0) + 1e-9)
    for _ in range(n_iterations):
        scores = _logistic(features @ weights)
        hessian = (features.T * scores * (1 - scores)) @ features + ridge
        weights += 0.5 * np.linalg.solve(
            hessian, features.T @ (targets - scores) - ridge @ weights
        )
    return weights
