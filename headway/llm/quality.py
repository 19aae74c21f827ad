"""Classify quality with regularised quadratic discriminant analysis over text statistics.

Each class is modelled as a Gaussian. Its covariance is shrunk towards the pooled covariance and
then towards a diagonal one (Friedman, "Regularized discriminant analysis", 1989). Training needs
only sums of products, so it uses every labelled document and collects just two small matrices.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from headway.llm.arrays import list_array
from headway.llm.corpus import text_or_empty
from headway.llm.text_statistics import STATISTICS, text_statistics

MIN_SCORE = 0.3

# Prevents a feature that was constant in training from dominating the score.
_MIN_VARIANCE = 1e-2


@dataclass(frozen=True)
class Gaussian:
    """A class distribution. The Cholesky factor is inverted once rather than per document."""

    mean: np.ndarray
    inverse_factor: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density, up to a constant shared by all classes."""
        mahalanobis = np.square((features - self.mean) @ self.inverse_factor.T).sum(
            axis=1
        )
        return np.log(np.diag(self.inverse_factor)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Prior log odds of a good document, used alone if the class distributions are missing."""

    log_odds: float
    poor: Gaussian | None = None
    good: Gaussian | None = None

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(features), self.log_odds)
        if self.poor and self.good:
            log_odds += self.good.log_density(features) - self.poor.log_density(
                features
            )
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, text: str = "text") -> Column:
        """Return the probability that the full text is good. Nulls are scored as empty texts."""

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(text_statistics(texts)))

        return quality(text_or_empty(text))

    def keep_good(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Score rows independently and keep those that reach ``min_score``, with all columns."""
        return docs.filter(self.score() >= min_score)


def fit_quality(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.2, shrinkage: float = 0.1
) -> QualityModel:
    """Fit a model on the documents that have a ``quality`` of 0 or 1 in ``labels``.

    ``pooling`` weights the pooled covariance, and ``shrinkage`` weights the diagonal. Other label
    values and null ids are skipped. Labels are deduplicated, but duplicate documents each count.
    Other columns are ignored. If either class has no examples, as with empty input, every text is
    scored as the fraction of good examples, with add-one smoothing.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must be in [0, 1] and shrinkage in (0, 1]")
    moments = _compute_class_moments(docs, labels)
    counts = moments[:, 0, 0]
    log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        return QualityModel(log_odds)
    means, covariances = zip(*map(_mean_and_covariance, moments), strict=True)
    pooled_cov = np.average(covariances, axis=0, weights=counts)
    _, total_cov = _mean_and_covariance(moments.sum(axis=0))
    diagonal = np.diag(np.maximum(np.diag(total_cov), _MIN_VARIANCE))
    shrunk_covs = [
        (1 - shrinkage) * ((1 - pooling) * class_cov + pooling * pooled_cov)
        + shrinkage * diagonal
        for class_cov in covariances
    ]
    return QualityModel(log_odds, *map(Gaussian.of, means, shrunk_covs))


def _compute_class_moments(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Return the sum of outer products of ``[1, *features]`` for each class."""

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        offsets = len(STATISTICS) * np.arange(len(texts) + 1)
        return list_array(text_statistics(texts).ravel(), offsets)

    # Extracting features from all texts before the join is cheaper than shuffling the texts.
    features = docs.select("doc_id", extract_features(text_or_empty()).alias("point"))
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .selectExpr("doc_id", "int(quality)")
        .distinct()
    )
    cell_sums = (
        features.join(valid_labels, "doc_id")
        .mapInArrow(_compute_partition_moments, "products ARRAY<DOUBLE>")
        .selectExpr("posexplode(products) AS (cell, product)")
        .groupBy("cell")
        .sum("product")
    )
    moments = _zero_moments()
    for cell, total in cell_sums.collect():
        moments.flat[cell] = total
    return moments


def _compute_partition_moments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    moments = _zero_moments()
    for batch in batches:
        features = batch["point"].flatten().to_numpy().reshape(-1, len(STATISTICS))
        features = np.column_stack([np.ones(len(features)), features])
        for label in (0, 1):
            class_features = features[batch["quality"].to_numpy() == label]
            moments[label] += class_features.T @ class_features
    yield pa.record_batch({"products": [moments.ravel()]})


def _zero_moments() -> np.ndarray:
    return np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
