"""A generative label model that combines noisy labelling function (LF) votes into probabilities.

Given the latent label, each LF fires with its own probability, which may also depend on one other
LF. The dependencies form a forest, selected by conditional mutual information (Chow and Liu,
1968), so correlated LFs are not double-counted. The model is fitted by expectation-maximisation
on the counts of the distinct vote patterns (Ratner et al., 2016).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EM_PASSES = 80
# Vote pseudocounts for labels 0 and 1. They encode the prior that a vote is evidence for label 1.
PRIOR_VOTE_COUNTS = np.array([0.05, 0.5])
NO_PARENT = -1


@dataclass(frozen=True)
class LabelModel:
    """A fitted model, where ``firing[lf, label, parent_vote]`` is the probability that an LF fires.

    For diagnostics, ``precision`` and ``recall`` hold estimates for each LF, and ``correlation``
    holds the pairwise correlations between LFs conditional on the label.
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray
    precision: np.ndarray
    recall: np.ndarray
    correlation: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of a boolean matrix (a column per LF)."""
        parent_votes = votes[:, self.parents] & (self.parents != NO_PARENT)
        fire_probs = self.firing[np.arange(votes.shape[1]), :, parent_votes.astype(int)]
        log_probs = np.log(np.where(votes[..., None], fire_probs, 1 - fire_probs)).sum(
            1
        )
        log_odds = (
            np.log(self.prior / (1 - self.prior)) + log_probs[:, 1] - log_probs[:, 0]
        )
        return np.exp(-np.logaddexp(0, -log_odds))


def _pair_counts(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return expected row counts indexed by ``[lf, other_lf, label, other_vote, lf_vote]``."""
    one_hot = (
        np.stack([~votes, votes], axis=-1).reshape(len(votes), 2 * votes.shape[1]) * 1.0
    )
    counts = np.stack(
        [(one_hot * label_weights[:, None]).T @ one_hot for label_weights in weights.T]
    )
    return counts.reshape(2, votes.shape[1], 2, votes.shape[1], 2).transpose(
        1, 3, 0, 4, 2
    )


def _fit_dependency_forest(pair_counts: np.ndarray, max_edges: int) -> np.ndarray:
    """Return each LF's parent, using the strongest edges whose gain exceeds the BIC penalty."""
    pair_counts = pair_counts + 1e-9
    marginal_product = pair_counts.sum(3, keepdims=True) * pair_counts.sum(
        4, keepdims=True
    )
    gains = (
        pair_counts
        * np.log(
            pair_counts * pair_counts.sum((3, 4), keepdims=True) / marginal_product
        )
    ).sum((2, 3, 4))
    gains -= np.log(2 + pair_counts[:1, :1].sum())
    parents = np.full(len(pair_counts), NO_PARENT)
    best_gains = np.zeros(len(pair_counts))
    unvisited = np.ones(len(pair_counts), bool)
    while unvisited.any():
        lf = np.where(unvisited, best_gains, -1).argmax()
        unvisited[lf] = False
        improved = unvisited & (gains[lf] > best_gains)
        parents[improved], best_gains[improved] = lf, gains[lf, improved]
    parents[np.argsort(-best_gains, kind="stable")[max_edges:]] = NO_PARENT
    return parents


def _estimate_parameters(
    pair_counts: np.ndarray, label_totals: np.ndarray, parents: np.ndarray
) -> LabelModel:
    lfs = np.arange(len(pair_counts))
    marginals = pair_counts[lfs, lfs].sum(2, keepdims=True)
    counts = np.where(
        (parents == NO_PARENT)[:, None, None, None],
        marginals,
        pair_counts[lfs, parents],
    )
    fire_counts = marginals[:, :, 0, 1]
    covariance = (
        pair_counts[..., 1, 1].sum(2)
        - (fire_counts / (label_totals + 1e-9)) @ fire_counts.T
    )
    std = np.sqrt(np.maximum(covariance.diagonal(), 1e-9))
    return LabelModel(
        prior=(label_totals[1] + 0.1) / (label_totals.sum() + 1),
        parents=parents,
        firing=(counts[..., 1] + PRIOR_VOTE_COUNTS[:, None]) / (counts.sum(3) + 1),
        precision=fire_counts[:, 1] / (fire_counts.sum(1) + 1e-9),
        recall=fire_counts[:, 1] / (label_totals[1] + 1e-9),
        correlation=covariance / np.outer(std, std),
    )


def fit_label_model(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Fit the model to vote patterns, each with a label (NaN if unknown) and a row count.

    Dependencies are added one at a time, refitting after each, since adding them all at once could
    explain away the agreement that comes from the label.
    """
    is_labelled = ~np.isnan(labels)
    posteriors = np.where(is_labelled, labels, np.where(votes.any(1), 0.9, 0.01))
    has_both_classes = (labels == 0).any() and (labels == 1).any()
    weights = counts * is_labelled if has_both_classes else counts
    parents = np.full(votes.shape[1], NO_PARENT)
    for n_edges in range(1, len(parents) + 1):
        for _ in range(EM_PASSES):
            expected_counts = weights[:, None] * np.column_stack(
                [1 - posteriors, posteriors]
            )
            pair_counts = _pair_counts(votes, expected_counts)
            model = _estimate_parameters(pair_counts, expected_counts.sum(0), parents)
            posteriors = np.where(is_labelled, labels, model.posterior(votes))
            weights = counts
        parents = _fit_dependency_forest(pair_counts, n_edges)
        if (parents != NO_PARENT).sum() < n_edges:
            break
    return model
