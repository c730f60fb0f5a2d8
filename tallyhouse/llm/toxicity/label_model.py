"""A generative model of labelling function (LF) votes, conditioned on a mostly unobserved true label.

Within each class, an LF depends on at most one other. The dependencies form the tree that maximises
conditional mutual information (Chow and Liu, 1968), so highly correlated LFs count roughly once.
The tree, vote probabilities and class balance are estimated jointly by expectation maximisation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.common.arrays import sigmoid

# Prior probability that an LF votes on a clean text and on a toxic text, respectively.
_PRIOR_RATES = np.array([0.005, 0.1])
_PRIOR_PSEUDOCOUNT = 2.0

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model. Per-class arrays have the class (clean, toxic) as their first axis."""

    balance: np.ndarray
    """The prior probability of each class."""

    joint: np.ndarray
    """``joint[class, i, j, a, b]``: the probability that LF ``i`` outputs ``a`` and LF ``j`` outputs ``b``."""

    parents: np.ndarray
    """The index of each LF's parent in the dependency tree; -1 for the root."""

    @property
    def vote_rates(self) -> np.ndarray:
        return self.joint[:, :, 0, 1, :].sum(axis=-1)

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each LF: the fraction of its votes that are on toxic texts."""
        vote_probabilities = self.balance[:, None] * self.vote_rates
        return vote_probabilities[1] / vote_probabilities.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise correlations between LFs, controlling for the true label."""
        rates = self.vote_rates
        covariance = np.tensordot(
            self.balance, self.joint[..., 1, 1] - rates[:, :, None] * rates[:, None], 1
        )
        std = np.sqrt(self.balance @ (rates * (1 - rates)))
        return covariance / np.outer(std, std)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each text is toxic, given its row of votes (0 = abstain, 1 = toxic)."""
        votes = votes.astype(np.intp)
        rates = self.vote_rates
        log_joint = np.log(self.balance)[:, None] + np.zeros(len(votes))
        for lf_index, parent in enumerate(self.parents):
            if parent < 0:
                probability = np.where(
                    votes[:, lf_index], rates[:, [lf_index]], 1 - rates[:, [lf_index]]
                )
            else:
                table = self.joint[:, parent, lf_index]
                probability = (table / table.sum(axis=-1, keepdims=True))[
                    :, votes[:, parent], votes[:, lf_index]
                ]
            log_joint += np.log(probability)
        return sigmoid(log_joint[1] - log_joint[0])


def _pair_probabilities(
    votes: np.ndarray, weights: np.ndarray, prior_rate: float
) -> np.ndarray:
    n_lfs = votes.shape[1]
    outcomes = np.hstack([1 - votes, votes])
    counts = (
        (outcomes.T @ (outcomes * weights[:, None]))
        .reshape(2, n_lfs, 2, n_lfs)
        .transpose(1, 3, 0, 2)
    )
    prior = np.array([1 - prior_rate, prior_rate])
    return (counts + _PRIOR_PSEUDOCOUNT * np.outer(prior, prior)) / (
        weights.sum() + _PRIOR_PSEUDOCOUNT
    )


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at node 0, using Prim's algorithm."""
    parents = np.full(len(weights), -1)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, weights, -np.inf)
        parent, node = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[node], in_tree[node] = parent, True
    return parents


def _fit_maximum_likelihood(
    votes: np.ndarray, counts: np.ndarray, soft_labels: np.ndarray
) -> LabelModel:
    weights = np.stack([counts * (1 - soft_labels), counts * soft_labels])
    balance = (weights.sum(axis=1) + 1) / (counts.sum() + 2)
    joint = np.stack(
        [
            _pair_probabilities(votes, *class_args)
            for class_args in zip(weights, _PRIOR_RATES)
        ]
    )
    marginal_product = joint.sum(axis=-1, keepdims=True) * joint.sum(
        axis=-2, keepdims=True
    )
    mutual_information = np.tensordot(
        balance, (joint * np.log(joint / marginal_product)).sum(axis=(-2, -1)), 1
    )
    return LabelModel(balance, joint, _maximum_spanning_tree(mutual_information))


def fit_label_model(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Fit a label model to distinct rows of ``votes``, weighted by ``counts`` and labelled 0, 1 or NaN.

    Known labels stay fixed. Unknown (NaN) labels are initialised from the number of votes, then updated
    to the model's posterior on each iteration.
    """
    votes = votes.astype(float)
    is_unlabelled = np.isnan(labels)
    soft_labels = np.where(is_unlabelled, 1 - 0.5 ** votes.sum(axis=1), labels)
    for _ in range(_MAX_ITERATIONS):
        model = _fit_maximum_likelihood(votes, counts, soft_labels)
        soft_labels, previous_labels = (
            np.where(is_unlabelled, model.posterior(votes), labels),
            soft_labels,
        )
        if counts @ np.abs(soft_labels - previous_labels) <= _TOLERANCE * counts.sum():
            break
    return model
