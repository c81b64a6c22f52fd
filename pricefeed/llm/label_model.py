"""Generative label model for noisy, correlated labelling functions (voters) and a latent binary label.

Conditioned on the label, the votes follow a dependency tree that maximises mutual information (Chow and Liu,
1968), so correlated voters are not double-counted. The rates and the tree are estimated jointly by expectation
maximisation (EM). The model is fitted on vote pattern counts only, never on the documents.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np

EM_ITERATIONS = 60
# Warm up with independent voters. Until the label estimates stabilise, a tree would absorb the label's signal.
INDEPENDENT_EM_ITERATIONS = 10
# Pseudo-count, in documents, that shrinks each conditional rate towards the voter's marginal rate.
SMOOTHING = 1.0


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters. `rates[label, parent_vote, voter]` is the probability of a positive vote.

    The root of the tree has parent -1. `accuracies` holds each voter's probability of agreeing with the label,
    and `dependence` holds the pairwise conditional mutual information given the label, in nats.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    dependence: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return P(label = 1) for each pattern, a bitmask in which bit k is the vote of voter k."""
        votes = _unpack_votes(patterns, len(self.parents))
        vote_probs = self.rates[
            :, _parent_votes(votes, self.parents), np.arange(len(self.parents))
        ]
        log_likelihoods = np.log(np.where(votes, vote_probs, 1 - vote_probs)).sum(
            axis=2
        )
        return sigmoid(
            np.log(self.prior / (1 - self.prior))
            + log_likelihoods[1]
            - log_likelihoods[0]
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_label_model(
    patterns: np.ndarray, counts: np.ndarray, labels: np.ndarray, n_voters: int
) -> LabelModel:
    """Fit the model to vote `patterns` and their `counts`. Unknown `labels` are NaN, and all may be unknown.

    If any labels are given, the total weight of unlabelled documents is capped at that of the labelled ones. Otherwise
    a large corpus would dominate the fit, and the latent label could drift to another signal that the voters share.
    """
    votes = _unpack_votes(patterns, n_voters)
    is_labelled = ~np.isnan(labels)
    weights = counts.astype(float)
    if 0 < weights[is_labelled].sum() < weights[~is_labelled].sum():
        weights[~is_labelled] *= (
            weights[is_labelled].sum() / weights[~is_labelled].sum()
        )
    posteriors = votes.any(axis=1).astype(float)
    for iteration in range(EM_ITERATIONS):
        model = _estimate_parameters(
            votes,
            weights,
            np.where(is_labelled, labels, posteriors),
            with_tree=iteration >= INDEPENDENT_EM_ITERATIONS,
        )
        posteriors = model.posterior(patterns)
    return model


def _unpack_votes(patterns: np.ndarray, n_voters: int) -> np.ndarray:
    return patterns[:, None] >> np.arange(n_voters) & 1


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] * (parents >= 0)


def _estimate_parameters(
    votes: np.ndarray, weights: np.ndarray, posteriors: np.ndarray, with_tree: bool
) -> LabelModel:
    weights_by_label = np.stack([weights * (1 - posteriors), weights * posteriors])
    total_weight = weights.sum() + SMOOTHING
    dependence = (
        sum(
            _compute_mutual_information(votes, label_weights)
            for label_weights in weights_by_label
        )
        / total_weight
    )
    parents = (
        _build_max_spanning_tree(dependence)
        if with_tree
        else np.full(len(dependence), -1)
    )
    marginal_rates = (weights @ votes + SMOOTHING / 2) / total_weight
    parent_masks = np.stack(
        [1 - _parent_votes(votes, parents), _parent_votes(votes, parents)]
    )
    positives, totals = (
        np.einsum("lp,cpv->lcv", weights_by_label, mask)
        for mask in (parent_masks * votes, parent_masks)
    )
    accuracies = (
        weights_by_label[1] @ votes + weights_by_label[0] @ (1 - votes)
    ) / total_weight
    prior = (weights_by_label[1].sum() + SMOOTHING / 4) / total_weight
    return LabelModel(
        prior,
        parents,
        (positives + SMOOTHING * marginal_rates) / (totals + SMOOTHING),
        accuracies,
        dependence,
    )


def _compute_mutual_information(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the pairwise mutual information between voters, scaled by the total weight."""
    mutual_info = np.zeros((votes.shape[1],) * 2)
    for first, second in product((votes, 1 - votes), repeat=2):
        joint = (first.T * weights) @ second
        marginal_product = np.outer(weights @ first, weights @ second)
        nonzero = joint > 1e-9
        mutual_info[nonzero] += joint[nonzero] * np.log(
            joint[nonzero] * weights.sum() / marginal_product[nonzero]
        )
    return mutual_info


def _build_max_spanning_tree(dependence: np.ndarray) -> np.ndarray:
    parents = np.full(len(dependence), -1)
    in_tree = np.arange(len(dependence)) == 0
    while not in_tree.all():
        parent, child = np.unravel_index(
            np.where(np.outer(in_tree, ~in_tree), dependence, -1).argmax(),
            dependence.shape,
        )
        parents[child], in_tree[child] = parent, True
    return parents
