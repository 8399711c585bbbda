"""Generative label model for noisy, correlated labeling functions (Ratner et al., 2016).

Each labeling function (LF) fires or abstains depending on a latent label. LFs that use the same
evidence agree for reasons other than the label, so each may also depend on one other LF.
Expectation maximization (EM) estimates their accuracies and the dependency forest (Chow and Liu,
1968). Fitting only requires the document count for each vote pattern.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

UNKNOWN = -1
# Smoothing prior for each LF: its firing rates under label 0 and label 1, and the strength of the
# prior as a pseudo-count of documents.
PRESUMED_RATES = np.array([0.01, 0.3])
PRESUMED_DOCUMENTS = 1.0
# Weaker correlations are attributed to the label. If dependencies could account for all agreement
# between LFs, there would be no signal left to infer the label from.
MIN_CORRELATION = 0.4
MAX_ITERATIONS, TOLERANCE = 500, 1e-6


@dataclass(frozen=True)
class LabelModel:
    """Fitted model parameters. Arrays are indexed by label first, then by LF.

    `rates` holds each LF's firing rate, `correlations` the pairwise correlations given the label,
    and `given_parent` the firing rate conditional on whether the LF's parent in `parents` abstains
    or fires. An independent LF is its own parent.
    """

    priors: np.ndarray
    rates: np.ndarray
    correlations: np.ndarray
    parents: np.ndarray
    given_parent: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        quorum: float = np.inf,
    ) -> Self:
        """Fit the model to boolean vote patterns, their counts, and their labels or `UNKNOWN`.

        Labeled rows are upweighted to match the total weight of unlabeled rows, regardless of
        corpus size. Votes alone cannot distinguish a rare type of positive from correlated LF
        errors, so unlabeled rows are treated as positive if at least `quorum` LFs fire.
        """
        is_unlabeled = labels == UNKNOWN
        num_fired = votes.sum(axis=1)
        labeled_weight = max(
            counts[is_unlabeled].sum() / max(counts[~is_unlabeled].sum(), 1), 1
        )
        weights = counts * np.where(is_unlabeled, 1, labeled_weight)
        probs = np.where(is_unlabeled, 1 - 0.5**num_fired, labels)
        for _ in range(MAX_ITERATIONS):
            model = cls._maximize(
                votes.astype(float), weights * np.stack([1 - probs, probs])
            )
            inferred = np.where(num_fired >= quorum, 1, model.posterior(votes))
            prev_probs = probs
            probs = np.where(is_unlabeled, inferred, labels)
            if weights @ abs(probs - prev_probs) <= TOLERANCE * weights.sum():
                break
        return model

    @property
    def accuracies(self) -> np.ndarray:
        """Each LF's precision: the probability of label 1 given that it fires."""
        return self.priors[1] * self.rates[1] / (self.priors @ self.rates)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        lf_indices = np.arange(len(self.parents))
        probs = self.given_parent[:, lf_indices, votes[:, self.parents].astype(int)]
        log_joint = np.log(np.where(votes, probs, 1 - probs)).sum(axis=2).T + np.log(
            self.priors
        )
        return np.exp(log_joint[:, 1] - np.logaddexp(log_joint[:, 0], log_joint[:, 1]))

    @classmethod
    def _maximize(cls, votes: np.ndarray, weights: np.ndarray) -> Self:
        """Run the M-step, given the expected document count for each label and vote pattern."""
        outcomes = np.stack([1 - votes, votes], axis=2)
        prior = np.stack([1 - PRESUMED_RATES, PRESUMED_RATES], axis=1)
        pair_counts = np.einsum(
            "ln,nia,njb->lijab", weights, outcomes, outcomes, optimize=True
        )
        pair_counts += (
            PRESUMED_DOCUMENTS * np.einsum("la,lb->lab", prior, prior)[:, None, None]
        )
        totals = weights.sum(axis=1) + PRESUMED_DOCUMENTS

        joint = pair_counts / totals[:, None, None, None, None]
        marginals = joint[:, :, 0].sum(axis=3)
        independent = np.einsum("lia,ljb->lijab", marginals, marginals)
        rates = marginals[:, :, 1]
        std = np.sqrt(marginals.prod(axis=2))
        correlations = (joint - independent)[..., 1, 1] / np.einsum(
            "li,lj->lij", std, std
        )
        mutual_info = (pair_counts * np.log(joint / independent)).sum(axis=(0, 3, 4))
        parents = _maximum_spanning_forest(
            mutual_info * (correlations.max(axis=0) >= MIN_CORRELATION)
        )

        lf_indices = np.arange(len(parents))
        given_parent = joint[:, lf_indices, parents, 1] / marginals[:, parents]
        given_parent[:, parents == lf_indices] = rates[:, parents == lf_indices, None]
        return cls(totals / totals.sum(), rates, correlations, parents, given_parent)


def _maximum_spanning_forest(weights: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning forest, ignoring zero-weight edges."""
    parents = np.arange(len(weights))
    is_unvisited = np.ones(len(weights), bool)
    while is_unvisited.any():
        cut_weights = weights * (~is_unvisited[:, None] & is_unvisited)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        if cut_weights[parent, child] <= 0:
            parent = child = is_unvisited.argmax()
        parents[child], is_unvisited[child] = parent, False
    return parents
