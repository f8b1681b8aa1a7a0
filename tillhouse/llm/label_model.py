"""A generative label model that converts noisy labelling function votes into probabilistic labels.

Given a document's latent class, each labelling function fires at its own rate, which may depend on
one other function so that correlated votes aren't double-counted. Rates and dependencies are learned
by expectation maximisation (EM). See Ratner et al., "Data Programming" (2016), and, for the
dependency tree, Chow and Liu, "Approximating Discrete Probability Distributions" (1968).
"""

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.boosting import sigmoid

# Prior firing rates for clean and toxic documents, with a pseudo-count of `PRIOR_DOCUMENTS`.
PRIOR_RATES = np.array([0.001, 0.2])
PRIOR_DOCUMENTS = 2.0
PRIOR_PREVALENCE = 0.1
# Minimum mutual information for a dependency and minimum gain for an EM step, in nats per document.
MIN_INFORMATION = 0.001
MIN_GAIN = 1e-8


@dataclass(frozen=True)
class LabelModel:
    """A fitted model of labelling function firing rates and dependencies.

    `rates[c, j, v]` is the probability that function `j` fires in class `c` when `parents[j]` votes
    `v`. Independent functions have parent -1, whose vote is always 0.
    """

    prevalence: float
    parents: np.ndarray
    rates: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of votes."""
        log_clean, log_toxic = self.log_joint(votes)
        return sigmoid(log_toxic - log_clean)

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log probability for each class and row of votes."""
        rates = self.rates[
            :, np.arange(votes.shape[1]), _parent_votes(votes, self.parents)
        ]
        log_likelihood = np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
        return log_likelihood + np.log([[1 - self.prevalence], [self.prevalence]])


def fit_label_model(
    votes: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit a label model to distinct rows of `votes`, with document counts given by `weights`.

    `labels` holds each row's true class, or NaN if unlabelled. An initial fit assumes independent
    labelling functions; dependencies are then learned from the residual correlations.
    """
    posteriors = np.where(np.isnan(labels), votes.any(axis=1), labels)
    _, posteriors = _run_em(
        votes, weights, labels, posteriors, np.full(votes.shape[1], -1)
    )
    return _run_em(
        votes,
        weights,
        labels,
        posteriors,
        _learn_dependencies(votes, weights, posteriors),
    )[0]


def _run_em(
    votes: np.ndarray,
    weights: np.ndarray,
    labels: np.ndarray,
    posteriors: np.ndarray,
    parents: np.ndarray,
) -> tuple[LabelModel, np.ndarray]:
    """Run EM until the likelihood stops improving. It is bounded, so the loop terminates."""
    parent_one_hot = _parent_votes(votes, parents)[..., None] == np.arange(2)
    is_unlabelled = np.isnan(labels)
    prev_log_likelihood = -np.inf
    while True:
        soft_counts = weights * np.array([1 - posteriors, posteriors])
        fire_counts = np.einsum(
            "cr,rjv->cjv", soft_counts, parent_one_hot * votes[..., None]
        )
        fire_counts += PRIOR_DOCUMENTS * PRIOR_RATES[:, None, None]
        rates = fire_counts / (
            np.einsum("cr,rjv->cjv", soft_counts, parent_one_hot) + PRIOR_DOCUMENTS
        )
        model = LabelModel(
            (soft_counts[1].sum() + PRIOR_PREVALENCE) / (soft_counts.sum() + 1),
            parents,
            rates,
        )
        log_clean, log_toxic = model.log_joint(votes)
        posteriors = np.where(is_unlabelled, sigmoid(log_toxic - log_clean), labels)
        log_likelihood = weights @ np.select(
            [is_unlabelled, labels == 1],
            [np.logaddexp(log_clean, log_toxic), log_toxic],
            log_clean,
        )
        if log_likelihood - prev_log_likelihood <= MIN_GAIN * weights.sum():
            return model, posteriors
        prev_log_likelihood = log_likelihood


def _learn_dependencies(
    votes: np.ndarray, weights: np.ndarray, posteriors: np.ndarray
) -> np.ndarray:
    """Return each function's parent in the forest maximising class-conditional mutual information."""
    n_functions = votes.shape[1]
    votes_one_hot = np.stack([1 - votes, votes], axis=2)
    mutual_info = np.zeros((n_functions, n_functions))
    for row_weights in (
        weights * np.array([1 - posteriors, posteriors]) / max(weights.sum(), 1)
    ):
        joint = (
            np.einsum(
                "r,ria,rjb->ijab",
                row_weights,
                votes_one_hot,
                votes_one_hot,
                optimize=True,
            )
            + 1e-12
        )
        marginal_product = joint.sum(axis=3, keepdims=True) * joint.sum(
            axis=2, keepdims=True
        )
        total = joint.sum(axis=(2, 3), keepdims=True)
        mutual_info += (joint * np.log(joint * total / marginal_product)).sum(
            axis=(2, 3)
        )
    parents = np.full(n_functions, -1)
    visited = np.arange(n_functions) == 0
    while not visited.all():
        candidate_edges = np.where(visited[:, None] & ~visited, mutual_info, -np.inf)
        parent, child = np.unravel_index(
            candidate_edges.argmax(), candidate_edges.shape
        )
        parents[child] = parent if mutual_info[parent, child] >= MIN_INFORMATION else -1
        visited[child] = True
    return parents


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents >= 0, votes[:, parents], 0)
