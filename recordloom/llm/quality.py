"""Text quality classifier using regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over transformed document-level features. High-quality text
forms one tight cluster with low-quality text scattered around it in many directions, so the decision
boundary must be quadratic rather than linear. The features use no word lists, which makes them
language-independent.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordloom.llm.batches import map_rows
from recordloom.llm.corpus import read_corpus_table, text_or_empty
from recordloom.operators.bloom import BloomFilter
from recordloom.workspace import release_staged, stage_and_count

THRESHOLD = 0.3

_MIN_VARIANCE = 1e-6
_SENTENCE_MARKS = ".,"
_BYTE_CLASSES = np.array(
    [
        [chr(byte) in chars for byte in range(256)]
        for chars in (
            string.ascii_uppercase,
            string.digits,
            _SENTENCE_MARKS,
            set(string.punctuation) - set(_SENTENCE_MARKS),
            "\n",
        )
    ],
    float,
)
FEATURE_NAMES = (
    "n_words",
    "shortness",
    "word_length",
    "capitals",
    "digits",
    "sentence_marks",
    "symbols",
    "line_ends",
    "short_words",
    "commonest_word",
    "distinct_words",
    "repeated_lines",
    "compressed_size",
)


def extract_text_features(text: bytes) -> np.ndarray:
    """Compute the feature vector of a text, in ``FEATURE_NAMES`` order.

    Sizes are log-transformed and ratios arcsine-transformed to make them approximately normal.
    """
    words = Counter(text.split())
    lines = text.split(b"\n")
    n_bytes = max(len(text), 1)
    counts = np.fromiter(words.values(), float, len(words))
    lengths = np.fromiter(map(len, words), float, len(words))
    n_words = max(counts.sum(), 1)
    ratios = [
        *(
            _BYTE_CLASSES
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / n_bytes
        ),
        counts[lengths <= 3].sum() / n_words,
        counts.max(initial=0) / n_words,
        len(words) / n_words,
        1 - len(set(lines)) / len(lines),
        min(len(zstandard.compress(text, 1)) / n_bytes, 1),
    ]
    sizes = [np.log(n_words), n_words**-0.5, np.log1p(counts @ lengths / n_words)]
    return np.concatenate([sizes, np.arcsin(np.sqrt(ratios))])


@dataclass(frozen=True)
class _Gaussian:
    """A class's mean, plus the inverse Cholesky factor and log-determinant of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray
    log_determinant: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> _Gaussian:
        factor = np.linalg.cholesky(covariance)
        return cls(mean, np.linalg.inv(factor), 2 * np.log(np.diag(factor)).sum())

    def log_density(self, points: np.ndarray) -> np.ndarray:
        squared_mahalanobis = np.square((points - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return -(squared_mahalanobis + self.log_determinant) / 2


@dataclass(frozen=True)
class QualityModel:
    """The prior log odds of high quality and the two class Gaussians, factorised once at fit time."""

    prior_log_odds: float
    classes: tuple[_Gaussian, ...]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of high quality for each row of ``features``."""
        log_odds = np.full(len(features), self.prior_log_odds)
        if self.classes:
            low_quality, high_quality = self.classes
            log_odds += high_quality.log_density(features) - low_quality.log_density(
                features
            )
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, column: str = "text") -> Column:
        """Return the probability, from 0 to 1, that a text is high quality. Null scores as empty."""

        def score_quality(texts: pa.Array) -> pa.Array:
            features = [extract_text_features(text.as_py()) for text in texts]
            return pa.array(
                self.probabilities(np.reshape(features, (-1, len(FEATURE_NAMES))))
            )

        # Marked nondeterministic only so the optimizer won't copy the UDF into a filter on the score.
        score_udf = F.arrow_udf(score_quality, "double").asNondeterministic()
        return score_udf(text_or_empty(column).cast("binary"))

    def keep_good(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Keep documents that score at least ``threshold``, with all columns and without a shuffle."""
        return documents.filter(self.score() >= threshold)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    pooling: float = 0.5,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit the model on all documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards the
    overall feature variances by ``shrinkage``. Only the class moments are collected to the driver.
    Null ids and other label values are ignored, duplicate labels count once, and a document with
    both labels counts in both classes. If either class is missing, every text scores the smoothed
    fraction of positive labels, which is 0.5 when there are no labels.
    """
    moments = _compute_class_moments(documents, labels)
    class_counts = moments[:, 0, 0]
    prior_log_odds = float(np.log((class_counts[1] + 1) / (class_counts[0] + 1)))
    if not class_counts.all():
        return QualityModel(prior_log_odds, ())
    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled = np.average(covariances, axis=0, weights=class_counts)
    variances = np.diag(np.diag(_mean_and_covariance(moments.sum(axis=0))[1]))
    variance_floor = _MIN_VARIANCE * np.eye(len(FEATURE_NAMES))
    blended = ((1 - pooling) * cov + pooling * pooled for cov in covariances)
    shrunk = (
        (1 - shrinkage) * cov + shrinkage * variances + variance_floor
        for cov in blended
    )
    return QualityModel(prior_log_odds, tuple(map(_Gaussian.of, means, shrunk)))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set. False for null ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality_model(documents, read_training_labels(spark, data_dir))
    held_out = is_held_out().alias("held_out")
    score = model.score().alias("score")
    scored = documents.select("doc_id", held_out, score)
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def _compute_class_moments(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Sum the outer products of (1, features) for each class."""

    def extract_features(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (doc_id, [1.0, *extract_text_features(text).tolist()])
            for doc_id, text in rows
        )

    doc_id = F.col("doc_id").cast("long")
    valid_labels = labels.select(doc_id, "quality").filter(
        "quality IN (0, 1) AND doc_id IS NOT NULL"
    )
    labels, n_labels = stage_and_count(valid_labels.distinct())
    texts = documents.select(doc_id, text_or_empty().cast("binary").alias("text"))
    labelled = BloomFilter(labels, ["doc_id"], n_labels).passing(texts)
    features = map_rows(labelled, extract_features, "doc_id long, point array<double>")
    moments = np.zeros((2, len(FEATURE_NAMES) + 1, len(FEATURE_NAMES) + 1))
    rows, columns = np.triu_indices(len(FEATURE_NAMES) + 1)
    products = (F.expr(f"sum(point[{i}] * point[{j}])") for i, j in zip(rows, columns))
    for label, *sums in (
        features.join(labels, "doc_id").groupBy("quality").agg(*products).collect()
    ):
        moments[int(label), rows, columns] = moments[int(label), columns, rows] = sums
    release_staged(labels)
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
