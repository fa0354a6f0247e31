"""Document quality classifier using regularized quadratic discriminant analysis (QDA).

Each class is a Gaussian over transformed text-only features. Spark aggregates the moments of all
labelled rows. Class covariances are shrunk towards the pooled covariance and then a diagonal matrix
(Friedman, 1989), and their Cholesky factors are computed once and reused for scoring.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import map_texts
from starmart.llm.corpus import Corpus
from starmart.operators.frames import prepare_for_skew_join

# The fraction of a text's bytes in each of these classes is used as a feature.
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "sentence_marks": ".,",
    "symbols": string.punctuation.translate(str.maketrans("", "", ".,")),
    "line_breaks": "\n",
}
FEATURE_NAMES = (
    *BYTE_CLASSES,
    "distinct_words",
    "distinct_lines",
    "short_words",
    "words",
    "word_length",
    "compression",
)
BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in BYTE_CLASSES.values()],
    np.int64,
)
SHORT_WORD_BYTES = 3
MIN_VARIANCE = 1e-6


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a row of `FEATURE_NAMES` per text: arcsine-sqrt proportions and log-scaled sizes."""
    compress = zstandard.ZstdCompressor(level=1).compress
    features = np.empty((len(texts), len(FEATURE_NAMES)))
    for row, text in zip(features, texts.to_pylist(), strict=True):
        words, lines = text.split(), text.splitlines()
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        n_bytes = max(len(text), 1)
        n_words = max(len(words), 1)
        class_counts = BYTE_CLASS_MATRIX @ np.bincount(
            np.frombuffer(text, np.uint8), minlength=256
        )
        proportions = [
            *class_counts / n_bytes,
            len(set(words)) / n_words,
            len(set(lines)) / max(len(lines), 1),
            np.count_nonzero(lengths <= SHORT_WORD_BYTES) / n_words,
        ]
        sizes = [
            1 + len(words),
            1 + lengths.sum() / n_words,
            len(compress(text)) / n_bytes,
        ]
        row[:] = *np.arcsin(np.sqrt(proportions)), *np.log(sizes)
    return features


@dataclass(frozen=True)
class ClassDensity:
    """Gaussian density of one class. `log_scale` combines its prior and normalizing determinant."""

    mean: np.ndarray
    inverse_cholesky: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> ClassDensity:
        cholesky = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(cholesky),
            np.log(prior) - np.log(cholesky.diagonal()).sum(),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        whitened = np.einsum("ij,nj->ni", self.inverse_cholesky, features - self.mean)
        return self.log_scale - np.square(whitened).sum(axis=1) / 2


@dataclass(frozen=True)
class QualityModel:
    poor: ClassDensity
    good: ClassDensity

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the posterior probability of the `good` class for each text."""
        features = extract_text_features(texts)
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.1, shrinkage: float = 0.05
) -> QualityModel:
    """Fit the model on all documents labelled 0 or 1 in `labels` (`doc_id`, `quality`).

    Labels are deduplicated, and those with a null id or any other value are ignored. A document
    with both labels counts towards both classes. A class with no examples falls back to the overall
    density, so every score equals the smoothed prior (0.5 if there are no labels).
    """
    corpus = Corpus(docs)
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .selectExpr("doc_id", "CAST(quality AS INT) AS quality")
        .distinct()
    )
    features = map_texts(corpus.text, _extract_feature_arrays, "array<double>")
    moment_sums = (
        corpus.rows.select("doc_id", features.alias("statistics"))
        .join(prepare_for_skew_join(valid_labels), "doc_id")
        .mapInArrow(_compute_partial_moments, "cell bigint, moment double")
        .groupBy("cell")
        .sum("moment")
    )
    moments = np.zeros((2, len(FEATURE_NAMES) + 1, len(FEATURE_NAMES) + 1))
    for cell, moment in moment_sums.collect():
        moments.flat[cell] = moment
    return QualityModel(*_fit_class_densities(moments, pooling, shrinkage))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if `score >= threshold`, otherwise 0).

    The score depends only on the text; null text is scored as an empty string.
    """
    corpus = Corpus(docs)
    scored = corpus.rows.withColumn(
        "score", map_texts(corpus.text, model.probabilities, "double")
    )
    score = F.col("score")
    return corpus.restore(
        scored, score=score, predicted=(score >= threshold).cast("int")
    )


def _extract_feature_arrays(texts: pa.Array) -> pa.Array:
    return pa.array(list(extract_text_features(texts)), pa.list_(pa.float64()))


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum the outer products of (1, features) per class within one partition."""
    moments = np.zeros((2, len(FEATURE_NAMES) + 1, len(FEATURE_NAMES) + 1))
    for batch in batches:
        features = (
            batch["statistics"].flatten().to_numpy().reshape(-1, len(FEATURE_NAMES))
        )
        augmented = np.insert(features, 0, 1, axis=1)
        for label, class_moments in enumerate(moments):
            examples = augmented[batch["quality"].to_numpy() == label]
            class_moments += examples.T @ examples
    yield pa.record_batch({"cell": np.arange(moments.size), "moment": moments.ravel()})


def _fit_class_densities(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> Iterator[ClassDensity]:
    counts = moments[:, 0, 0]
    overall_stats = _mean_and_covariance(moments.sum(axis=0))
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        moments = np.stack([moments.sum(axis=0)] * 2)
    class_stats = list(map(_mean_and_covariance, moments))
    pooled = np.average(
        [covariance for _, covariance in class_stats], axis=0, weights=priors
    )
    diagonal = np.diag(overall_stats[1].diagonal())
    ridge = MIN_VARIANCE * np.eye(len(FEATURE_NAMES))
    for (mean, covariance), prior, count in zip(
        class_stats, priors, moments[:, 0, 0], strict=True
    ):
        blended = (1 - pooling) * covariance + pooling * pooled
        # Shrink more when a class has few examples per feature, to avoid overfitting.
        weight = max(shrinkage, len(FEATURE_NAMES) / (count + len(FEATURE_NAMES)))
        yield ClassDensity.of(
            mean, (1 - weight) * blended + weight * diagonal + ridge, prior
        )


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / max(moments[0, 0], 1)
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)
