"""A generative label model that turns votes from noisy, correlated labeling functions (LFs) into label probabilities.

Given the latent label, each LF depends on at most one other LF, its parent, so redundant LFs are not double-counted.
Expectation-maximization jointly estimates the class prior, each LF's class-conditional vote distribution, and the
dependency tree, which links the LFs with the highest mutual information (Chow and Liu, 1968). Ground-truth labels are
optional and are used when available.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

_NUM_ITERATIONS = 100

# Weaker dependencies are pruned; keeping them would make the class prior unidentifiable from the corpus votes.
_MIN_CORRELATION = 0.25

# Smoothing prior: the assumed LF firing rates on negatives and positives, and their weight as a pseudo-count of texts.
_ASSUMED_RATES, _ASSUMED_TEXTS = (0.02, 0.5), 2


@dataclass(frozen=True)
class LabelModel:
    """Label model parameters. ``pairs[y, i, a, j, b]`` is ``P(vote_i = a, vote_j = b | label = y)``."""

    prior: np.ndarray
    pairs: np.ndarray
    parents: np.ndarray

    @property
    def fire_rates(self) -> np.ndarray:
        """The firing rate of each LF on negatives (first row) and positives (second row)."""
        return _marginal_probabilities(self.pairs)[:, :, 1]

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each LF: the probability of a positive label given that it fires."""
        joint_probs = self.prior[:, None] * self.fire_rates
        return joint_probs[1] / joint_probs.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise LF correlations after conditioning on the label, from -1 to 1."""
        rates = self.fire_rates
        covariances = np.tensordot(
            self.prior,
            self.pairs[:, :, 1, :, 1] - rates[:, :, None] * rates[:, None, :],
            1,
        )
        return covariances / np.sqrt(
            np.outer(covariances.diagonal(), covariances.diagonal())
        )

    def posterior(self, vote_masks: np.ndarray) -> np.ndarray:
        """Return the probability of a positive label for each vote bitmask, where bit ``i`` is set if LF ``i`` fired."""
        lf_indices = np.arange(len(self.parents))
        marginals = _marginal_probabilities(self.pairs)
        votes = _unpack_votes(vote_masks, len(lf_indices))
        pair_probs = self.pairs[
            :, lf_indices, votes, self.parents, votes[:, self.parents]
        ]
        parent_probs = np.where(
            self.parents == lf_indices,
            1,
            marginals[:, self.parents, votes[:, self.parents]],
        )
        joint_probs = self.prior[:, None] * (pair_probs / parent_probs).prod(axis=2)
        return joint_probs[1] / joint_probs.sum(axis=0)


def fit_label_model(
    vote_masks: np.ndarray, counts: np.ndarray, num_lfs: int
) -> LabelModel:
    """Fit the model to distinct vote bitmasks. ``counts`` has columns for negative, positive and unlabeled examples."""
    votes = _unpack_votes(vote_masks, num_lfs)
    one_hot_votes = np.eye(2)[votes].reshape(len(vote_masks), 2 * num_lfs)
    pseudo_counts = _ASSUMED_TEXTS * np.stack(
        [_independent_pair_probabilities(rate, num_lfs) for rate in _ASSUMED_RATES]
    )
    positive_probs = 1 - 0.25 ** votes.sum(axis=1)
    for _ in range(_NUM_ITERATIONS):
        weights = counts[:, :2].T + counts[:, 2] * np.stack(
            [1 - positive_probs, positive_probs]
        )
        class_totals = weights.sum(axis=1) + _ASSUMED_TEXTS
        expected_counts = np.stack(
            [(one_hot_votes.T * weight) @ one_hot_votes for weight in weights]
        ).reshape(pseudo_counts.shape)
        prior = class_totals / class_totals.sum()
        pair_probs = (expected_counts + pseudo_counts) / class_totals.reshape(
            2, 1, 1, 1, 1
        )
        model = _with_chow_liu_tree(LabelModel(prior, pair_probs, np.arange(num_lfs)))
        positive_probs = model.posterior(vote_masks)
    return model


def _unpack_votes(vote_masks: np.ndarray, num_lfs: int) -> np.ndarray:
    return vote_masks[:, None] >> np.arange(num_lfs) & 1


def _marginal_probabilities(pair_probs: np.ndarray) -> np.ndarray:
    return np.einsum("yiaia->yia", pair_probs)


def _independent_pair_probabilities(rate: float, num_lfs: int) -> np.ndarray:
    marginal = np.array([1 - rate, rate])
    diagonal_mask = np.eye(num_lfs)[:, None, :, None]
    return (
        diagonal_mask * np.diag(marginal)[:, None, :]
        + (1 - diagonal_mask) * np.outer(marginal, marginal)[:, None, :]
    )


def _with_chow_liu_tree(model: LabelModel) -> LabelModel:
    """Set parents from the maximum spanning tree over conditional mutual information. Roots point to themselves."""
    marginals = _marginal_probabilities(model.pairs)
    lf_indices = np.arange(len(model.parents))
    lift = np.maximum(model.pairs, 1e-300) / np.einsum(
        "yia,yjb->yiajb", marginals, marginals
    )
    mutual_information = np.einsum(
        "y,yiajb->ij", model.prior, model.pairs * np.log(lift)
    )
    parents = lf_indices.copy()
    in_tree = lf_indices == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), mutual_information, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    is_correlated = np.abs(model.correlations[lf_indices, parents]) >= _MIN_CORRELATION
    return replace(model, parents=np.where(is_correlated, parents, lf_indices))
