"""A generative label model that infers a latent label from noisy labelling functions (LFs).

Each LF fires or abstains with a probability that depends on the label and on at most one other LF.
Expectation-maximisation (EM) estimates these probabilities from vote pattern counts (Ratner et al.,
NeurIPS 2016). Correlations that the label does not explain are modelled as a Chow-Liu forest of
dependencies, so redundant LFs are not double-counted.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from operator import itemgetter

import numpy as np

_SMOOTHING = 0.1
_EPSILON = 1e-12
_STRUCTURE_UPDATES = 3
_EM_ITERATIONS = 50
# When labels are available, cap the total unlabelled weight at this fraction of the labelled weight.
# At full weight, unlabelled data biases the classes towards unmodelled structure (Nigam et al., 2000).
_UNLABELLED_WEIGHT = 0.25


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model parameters.

    ``firing[label, lf, parent fired]`` is the probability that an LF fires. A parent of -1 means no
    parent. ``accuracies`` holds, for each LF, the probability that the label is 1 when it fires.
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray

    def log_chances(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability of each label and each row of boolean ``votes``."""
        firing_probs = self.firing[
            :, np.arange(votes.shape[1]), _parent_votes(votes, self.parents)
        ]
        log_priors = np.log([[1 - self.prior], [self.prior]])
        return log_priors + np.log(np.where(votes, firing_probs, 1 - firing_probs)).sum(
            axis=2
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of ``votes``."""
        log_prob_negative, log_prob_positive = self.log_chances(votes)
        return sigmoid(log_prob_positive - log_prob_negative)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to vote patterns with their ``counts`` and ``labels`` (0, 1 or NaN if unknown)."""
    is_unlabelled = np.isnan(labels)
    if {0, 1} <= set(labels):
        weight_cap = _UNLABELLED_WEIGHT * counts[~is_unlabelled].sum()
        counts = counts * np.where(
            is_unlabelled, weight_cap / max(counts[is_unlabelled].sum(), weight_cap), 1
        )

    def run_em(
        parents: np.ndarray, posteriors: np.ndarray
    ) -> tuple[float, LabelModel, np.ndarray]:
        for _ in range(_EM_ITERATIONS):
            model = _run_m_step(
                votes, _expected_label_counts(counts, posteriors), parents
            )
            posteriors = np.where(is_unlabelled, model.posterior(votes), labels)
        log_joint = np.where(
            [labels != 1, labels != 0], model.log_chances(votes), -np.inf
        )
        score = (
            counts @ np.logaddexp(*log_joint)
            - _bic_edge_penalty(counts) * (parents >= 0).sum()
        )
        return score, model, posteriors

    def search_structure(
        parents: np.ndarray, posteriors: np.ndarray
    ) -> tuple[float, LabelModel]:
        """Alternate EM and structure learning, then prune dependencies that the label explains."""
        for _ in range(_STRUCTURE_UPDATES):
            score, model, posteriors = run_em(parents, posteriors)
            parents = _learn_dependency_forest(
                votes, _expected_label_counts(counts, posteriors)
            )
        for child in np.flatnonzero(model.parents >= 0):
            pruned_fit = run_em(
                np.where(np.arange(len(parents)) == child, -1, model.parents),
                posteriors,
            )
            if pruned_fit[0] > score:
                score, model, posteriors = pruned_fit
        return score, model

    # Try both initial structures: starting from independence can mistake redundant LFs for the
    # label, while starting from dependencies can mistake an accurate LF for it.
    initial_posteriors = np.where(
        is_unlabelled, 1 - 0.99 * 0.5 ** votes.sum(axis=1), labels
    )
    initial_structures = (
        np.full(votes.shape[1], -1),
        _learn_dependency_forest(
            votes, _expected_label_counts(counts, initial_posteriors)
        ),
    )
    return max(
        (
            search_structure(parents, initial_posteriors)
            for parents in initial_structures
        ),
        key=itemgetter(0),
    )[1]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _expected_label_counts(counts: np.ndarray, posteriors: np.ndarray) -> np.ndarray:
    """Return the expected number of documents with label 0 and label 1 for each vote pattern."""
    return counts * np.stack([1 - posteriors, posteriors])


def _bic_edge_penalty(counts: np.ndarray) -> float:
    """Return the Bayesian information criterion penalty for the two parameters of a dependency."""
    return float(np.log(counts.sum() + 2))


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return (votes[:, parents] & (parents >= 0)).astype(np.int8)


def _run_m_step(
    votes: np.ndarray, label_counts: np.ndarray, parents: np.ndarray
) -> LabelModel:
    def smoothed_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return (count + _SMOOTHING) / (total + 2 * _SMOOTHING)

    parent_masks = [
        _parent_votes(votes, parents) == parent_vote for parent_vote in (0, 1)
    ]
    firing_probs = np.stack(
        [
            smoothed_ratio(label_counts @ (mask & votes), label_counts @ mask)
            for mask in parent_masks
        ],
        axis=2,
    )
    firing_counts = label_counts @ votes
    prior = float(smoothed_ratio(label_counts[1].sum(), label_counts.sum()))
    return LabelModel(
        prior,
        parents,
        firing_probs,
        smoothed_ratio(firing_counts[1], firing_counts.sum(axis=0)),
    )


def _learn_dependency_forest(votes: np.ndarray, label_counts: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum-likelihood forest whose edges exceed the BIC penalty.

    Only positive correlations count. Mutually exclusive LFs, such as the lexicons of two languages,
    do not double-count evidence.
    """
    num_lfs = votes.shape[1]
    gains = np.full((num_lfs, num_lfs), -_bic_edge_penalty(label_counts))
    outcome_pairs = list(product((votes, ~votes), repeat=2))
    for weights in label_counts:
        observed = np.stack(
            [(left.T * weights) @ right for left, right in outcome_pairs]
        )
        marginal_products = np.stack(
            [np.outer(weights @ left, weights @ right) for left, right in outcome_pairs]
        )
        expected = marginal_products / (weights.sum() + _EPSILON)
        mutual_info = (
            observed * np.log((observed + _EPSILON) / (expected + _EPSILON))
        ).sum(axis=0)
        gains += np.where(observed[0] > expected[0], mutual_info, 0)
    parents = np.full(num_lfs, -1)
    in_forest = np.arange(num_lfs) == 0
    while not in_forest.all():
        candidate_gains = np.where(np.outer(in_forest, ~in_forest), gains, -np.inf)
        parent, child = np.unravel_index(
            candidate_gains.argmax(), candidate_gains.shape
        )
        in_forest[child] = True
        parents[child] = parent if candidate_gains[parent, child] > 0 else -1
    return parents
