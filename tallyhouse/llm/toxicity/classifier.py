"""Toxicity scoring with a linear classifier trained on the label model's posteriors.

Follows Ratner et al., "Data Programming" (2016). The labelling functions (LFs) run once per document.
The label model combines their votes into a soft label for each document, and a logistic regression is
fitted to those labels over all documents, using evidence counts and densities as features.
"""

from __future__ import annotations

from dataclasses import dataclass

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
    select_texts,
)
from tallyhouse.llm.common.joins import attach
from tallyhouse.llm.common.tasks import Batches, map_batches, map_column, sum_batches
from tallyhouse.llm.toxicity.label_model import LabelModel, fit_label_model
from tallyhouse.llm.toxicity.mining import mine_labelling_functions
from tallyhouse.llm.toxicity.voters import DISPERSION_RULES, LabellingFunctions
from tallyhouse.sources.scratch import materialize

# Bounds the rows collected for the label model, which takes one per label and combination of votes.
MAX_LABELLING_FUNCTIONS = 22

# Sample weight of a known label, relative to one inferred by the label model.
_KNOWN_LABEL_WEIGHT = 4

# Weights that the data do not constrain stay at these priors: toxic texts are rare, and a match on a
# hand-written rule is evidence of toxicity.
_PRIOR_INTERCEPT, _PRIOR_RULE_WEIGHT = -3.0, 2.0

_L2_PENALTY = 0.5
_MAX_NEWTON_STEPS = 25
_LOSS_TOLERANCE = 1e-4

# The density features saturate at one match per this many words.
_LENGTH_SATURATION_WORDS = 40


def _build_features(evidence: np.ndarray) -> np.ndarray:
    """Build evidence count and density features, plus a length feature to account for chance matches."""
    counts = evidence[:, :-1]
    n_words = np.maximum(evidence[:, -1:], 1)
    counts = np.hstack([counts, counts.sum(axis=1, keepdims=True)])
    density = np.sqrt(np.minimum(counts * _LENGTH_SATURATION_WORDS / n_words, 1))
    log_length = np.log(n_words) * (counts[:, -1:] > 0)
    return np.hstack([np.ones(n_words.shape), np.log1p(counts), density, log_length])


@dataclass(frozen=True)
class ToxicityModel:
    voters: LabellingFunctions
    label_model: LabelModel
    weights: np.ndarray

    def score_evidence(self, evidence: np.ndarray) -> np.ndarray:
        return sigmoid((_build_features(evidence) * self.weights).sum(axis=1))

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the full text is toxic. Null is scored as an empty string."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self.score_evidence(self.voters.evidence(texts)))

        return map_column(sanitize_text(text), score_batch, "double")


def _labels_to_numpy(labels: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return labels.cast(pa.float64()).fill_null(np.nan).to_numpy()


def _fit_label_model_from_counts(counts_df: DataFrame, n_lfs: int) -> LabelModel:
    vote_bitmask = sum(
        F.when(F.col("evidence")[lf_index] > 0, 1 << lf_index).otherwise(0)
        for lf_index in range(n_lfs)
    )
    vote_counts_df = counts_df.groupBy(vote_bitmask.alias("votes"), "label").agg(
        F.sum("count").alias("count")
    )
    table = vote_counts_df.toArrow().sort_by(
        [("votes", "ascending"), ("label", "ascending")]
    )
    votes = table["votes"].to_numpy()[:, None] >> np.arange(n_lfs) & 1
    return fit_label_model(
        votes, _labels_to_numpy(table["label"]), table["count"].to_numpy()
    )


def _prior_weights(
    lfs: LabellingFunctions, handwritten_lfs: LabellingFunctions
) -> np.ndarray:
    rule_names = set(handwritten_lfs.names) - set(DISPERSION_RULES)
    prior = np.zeros(_build_features(np.zeros((1, len(lfs.names) + 1))).shape[1])
    prior[0] = _PRIOR_INTERCEPT
    prior[[index for index, name in enumerate(lfs.names, 1) if name in rule_names]] = (
        _PRIOR_RULE_WEIGHT
    )
    return prior


def _fit_weights(
    counts_df: DataFrame, label_model: LabelModel, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression on soft labels, regularised towards ``prior``. Each Newton step is one Spark job."""
    n_features, weights = len(prior), np.zeros(len(prior))

    def compute_derivatives(batch: pa.RecordBatch) -> np.ndarray:
        evidence = to_matrix(batch["evidence"])
        labels = _labels_to_numpy(batch["label"])
        sample_weights = batch["count"].to_numpy() * np.where(
            np.isnan(labels), 1, _KNOWN_LABEL_WEIGHT
        )
        targets = np.where(
            np.isnan(labels), label_model.posterior(evidence[:, :-1] > 0), labels
        )
        features = _build_features(evidence)
        scores = sigmoid(features @ weights)
        hessian = features.T @ (
            features * (sample_weights * scores * (1 - scores))[:, None]
        )
        return np.concatenate(
            [
                [sample_weights.sum()],
                features.T @ (sample_weights * (scores - targets)),
                hessian.ravel(),
            ]
        )

    for _ in range(_MAX_NEWTON_STEPS):
        sums = sum_batches(
            counts_df, compute_derivatives, 1 + n_features + n_features * n_features
        )
        (total_weight,), gradient, hessian = np.split(sums, [1, 1 + n_features])
        gradient = gradient + _L2_PENALTY * (weights - prior)
        step = np.linalg.solve(
            hessian.reshape(n_features, n_features) + _L2_PENALTY * np.eye(n_features),
            gradient,
        )
        weights = weights - step
        if step @ gradient <= _LOSS_TOLERANCE * total_weight:
            break
    return weights


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    lfs: LabellingFunctions = LabellingFunctions(),
    max_examples: int = 50_000,
    max_terms: int = 5_000,
) -> tuple[ToxicityModel, DataFrame]:
    """Train on all documents (``doc_id``, ``text``) and return the model and each row's ``score``.

    ``labels`` (``doc_id``, ``label``, where 1 means toxic) may cover any fraction of the documents, or
    none. Known labels stay fixed when fitting the label model. A sample of at most ``max_examples``
    labelled documents is also mined for extra labelling functions, with at most ``max_terms`` terms in
    total. Null and conflicting labels are treated as unknown.

    Scores depend only on the text, and a null text is scored as an empty string. Rows with null or
    duplicate ids are scored normally, other columns are ignored, and empty input yields no scores.
    """
    known_labels_df = materialize(clean_labels(labels))
    handwritten_lfs, lfs = lfs, mine_labelling_functions(
        sample_labelled_documents(documents, known_labels_df, max_examples),
        lfs,
        max_terms,
    )
    if len(lfs.names) > MAX_LABELLING_FUNCTIONS:
        raise ValueError(
            f"{len(lfs.names)} voters are more than {MAX_LABELLING_FUNCTIONS}; merge some lexicons"
        )

    evidence_col = map_column(
        "text", lambda texts: from_matrix(lfs.evidence(texts)), "array<long>"
    )
    evidence_df = materialize(
        select_texts(documents).select("doc_id", evidence_col.alias("evidence"))
    )
    counts_df = materialize(
        attach(evidence_df, known_labels_df, "doc_id")
        .groupBy("evidence", "label")
        .count()
    )
    label_model = _fit_label_model_from_counts(counts_df, len(lfs.names))
    model = ToxicityModel(
        lfs,
        label_model,
        _fit_weights(counts_df, label_model, _prior_weights(lfs, handwritten_lfs)),
    )

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            scores = model.score_evidence(to_matrix(batch["evidence"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})

    return model, map_batches(evidence_df, score_batches, "doc_id long, score double")
