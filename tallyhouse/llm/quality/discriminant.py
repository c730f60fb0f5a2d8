"""Document quality classification with regularised discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over the transformed text statistics. Its covariance is shrunk
towards the pooled covariance and a scaled identity matrix, with strengths chosen by cross-validation.
The Cholesky factors are computed and inverted once at fit time, so scoring a batch takes two small
matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName
from tallyhouse.llm.common.arrays import from_matrix, sigmoid, to_matrix
from tallyhouse.llm.common.documents import (
    clean_labels,
    sample_labelled_documents,
    sanitize_text,
)
from tallyhouse.llm.common.tasks import map_column
from tallyhouse.llm.quality.statistics import (
    CHARACTER_KINDS,
    STATISTIC_NAMES,
    WORD_KINDS,
    measure,
)

# Pseudocounts for additive smoothing: each text is treated as having this many extra typical characters
# or words. This keeps the noisy proportions of a very short text from making it an outlier.
_SMOOTHING_COUNTS = np.array([60] * len(CHARACTER_KINDS) + [10] * len(WORD_KINDS))

_MIN_VARIANCE = 1e-5
_NUM_FOLDS = 5


class Shrinkage(NamedTuple):
    pooled: float
    spherical: float


# Ordered strongest first, so ties in validation error go to the stronger regularisation.
SHRINKAGE_GRID = tuple(
    Shrinkage(*pair)
    for pair in product((0.75, 0.5, 0.25, 0.1, 0.02), (0.5, 0.2, 0.05, 0.01))
)


class Gaussian(NamedTuple):
    """A class-conditional Gaussian: mean, inverse Cholesky factor, and log(class prior * peak density)."""

    mean: np.ndarray
    whitening: np.ndarray
    log_peak: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        whitened = np.einsum("ij,kj->ik", features - self.mean, self.whitening)
        return self.log_peak - 0.5 * (whitened**2).sum(axis=1)


def fit_gaussians(
    features: np.ndarray, labels: np.ndarray, shrinkage: Shrinkage
) -> list[Gaussian]:
    """Fit one Gaussian per class, in the order bad, good.

    A class with no examples gets the other's mean and covariance, so only the priors affect predictions.
    """
    n_features = features.shape[1]
    fallback_samples = features if len(features) else np.zeros((1, n_features))
    class_samples = [
        features[labels == label] if (labels == label).any() else fallback_samples
        for label in (0, 1)
    ]
    covariances = [np.cov(samples.T, bias=True) for samples in class_samples]
    pooled = np.average(
        covariances, axis=0, weights=[len(samples) for samples in class_samples]
    )
    gaussians = []
    for label, (samples, covariance) in enumerate(zip(class_samples, covariances)):
        blended = (1 - shrinkage.pooled) * covariance + shrinkage.pooled * pooled
        ridge = (
            shrinkage.spherical * np.trace(blended) / n_features + _MIN_VARIANCE
        ) * np.eye(n_features)
        cholesky_factor = np.linalg.cholesky(
            (1 - shrinkage.spherical) * blended + ridge
        )
        class_prior = ((labels == label).sum() + 1) / (len(labels) + 2)
        log_peak = np.log(class_prior) - np.log(np.diag(cholesky_factor)).sum()
        gaussians.append(
            Gaussian(samples.mean(axis=0), np.linalg.inv(cholesky_factor), log_peak)
        )
    return gaussians


def _predict_probability(gaussians: list[Gaussian], features: np.ndarray) -> np.ndarray:
    bad, good = gaussians
    return sigmoid(good.log_density(features) - bad.log_density(features))


def _validation_error(
    features: np.ndarray, labels: np.ndarray, shrinkage: Shrinkage
) -> float:
    """Return the cross-validated sum of squared errors, rounded to two decimal places.

    Each example contributes at most 1, so the metric is robust to a few mislabelled examples.
    """
    folds = np.arange(len(labels)) % _NUM_FOLDS
    error = 0.0
    for fold in range(_NUM_FOLDS):
        gaussians = fit_gaussians(
            features[folds != fold], labels[folds != fold], shrinkage
        )
        error += (
            (
                _predict_probability(gaussians, features[folds == fold])
                - labels[folds == fold]
            )
            ** 2
        ).sum()
    return round(error, 2)


def _arcsine_transform(
    statistics: np.ndarray, typical_shares: np.ndarray
) -> np.ndarray:
    """Smooth the proportions and apply the variance-stabilising arcsine square root transform."""
    counts, totals = np.hsplit(statistics, 2)
    return np.arcsin(
        np.sqrt(
            (counts + _SMOOTHING_COUNTS * typical_shares) / (totals + _SMOOTHING_COUNTS)
        )
    )


def _has_words(statistics: np.ndarray) -> np.ndarray:
    return statistics[:, -1] > 0


@dataclass(frozen=True)
class QualityModel:
    typical_shares: np.ndarray
    shrinkage: Shrinkage
    classes: list[Gaussian]

    @classmethod
    def fit(cls, statistics: np.ndarray, labels: np.ndarray) -> QualityModel:
        statistics, labels = (
            statistics[_has_words(statistics)],
            labels[_has_words(statistics)],
        )
        counts, totals = np.hsplit(statistics[labels == 1], 2)
        typical_shares = (
            np.median(counts / totals, axis=0)
            if len(counts)
            else np.zeros(len(STATISTIC_NAMES))
        )
        features = _arcsine_transform(statistics, typical_shares)
        shrinkage = min(
            SHRINKAGE_GRID,
            key=lambda candidate: _validation_error(features, labels, candidate),
        )
        return cls(
            typical_shares, shrinkage, fit_gaussians(features, labels, shrinkage)
        )

    def score_statistics(self, statistics: np.ndarray) -> np.ndarray:
        probabilities = _predict_probability(
            self.classes, _arcsine_transform(statistics, self.typical_shares)
        )
        return np.where(_has_words(statistics), probabilities, 0.0)

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the full text is good quality. Null, empty and blank texts score 0."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self.score_statistics(measure(texts)))

        return map_column(sanitize_text(text), score_batch, "double")


def train_quality(
    documents: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> QualityModel:
    """Train a quality model on a sample of at most ``max_examples`` labelled documents (``doc_id``, ``text``).

    ``labels`` has columns ``doc_id`` and ``label``, where 1 means good. Null and conflicting labels are
    dropped, duplicate rows count once, and other columns are ignored. If only one class has examples,
    every text with words scores close to that class's label. With no examples, it scores 0.5.
    """
    statistics_col = map_column(
        "text", lambda texts: from_matrix(measure(texts)), "array<long>"
    )
    examples_df = sample_labelled_documents(
        documents, clean_labels(labels), max_examples
    )
    statistics_df = examples_df.select(
        "doc_id", "label", statistics_col.alias("statistics")
    ).distinct()
    table = (
        statistics_df.orderBy(F.xxhash64("doc_id", "statistics"))
        .limit(max_examples)
        .toArrow()
    )
    return QualityModel.fit(
        to_matrix(table["statistics"], 2 * len(STATISTIC_NAMES)),
        table["label"].to_numpy(),
    )
