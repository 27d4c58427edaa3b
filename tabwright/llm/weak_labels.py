"""Weak supervision from labeler votes, aggregated to one row per distinct pattern with its count."""

from dataclasses import dataclass
from itertools import product

import numpy as np

# Prior pseudo-counts of the votes -1, 0 and 1 (columns) on false and true spans (rows).
# Accepting a span takes two positive votes rather than one, until the data shifts a labeler's estimated reliability.
PRIOR_VOTES = np.array([[17.5, 29.0, 3.5], [0.5, 3.5, 6.0]])
VOTE_PENALTY = 1e-3
SURFACE_PENALTY = 1.0
TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The prevalence of true spans and each labeler's confusion matrix, as ``vote_rates[labeler, truth, vote + 1]``."""

    prevalence: float
    vote_rates: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, known_true: np.ndarray
    ) -> "LabelModel":
        """Fit by expectation-maximisation (Dawid and Skene, 1979) until the bounded objective converges."""
        one_hot_votes = np.eye(3)[votes + 1]
        model = cls._maximise(one_hot_votes, np.zeros((len(votes), 2)))
        objective = -np.inf
        while True:
            joint = model._joint(votes)
            joint[known_true, 0] = 0.0
            evidence = joint.sum(axis=1)
            prev_objective = objective
            objective = counts @ np.log(evidence) + model._log_prior()
            if objective - prev_objective <= TOLERANCE * abs(objective):
                return model
            model = cls._maximise(one_hot_votes, joint * (counts / evidence)[:, None])

    def probability(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each span is true, given its votes."""
        joint = self._joint(votes)
        return joint[:, 1] / joint.sum(axis=1)

    @classmethod
    def _maximise(
        cls, one_hot_votes: np.ndarray, expected_counts: np.ndarray
    ) -> "LabelModel":
        vote_counts = (
            np.einsum("nlv,nt->ltv", one_hot_votes, expected_counts) + PRIOR_VOTES
        )
        class_counts = vote_counts[0].sum(axis=1)
        return cls(
            class_counts[1] / class_counts.sum(), vote_counts / class_counts[:, None]
        )

    def _joint(self, votes: np.ndarray) -> np.ndarray:
        likelihoods = self.vote_rates[np.arange(votes.shape[1]), :, votes + 1]
        return likelihoods.prod(axis=1) * [1 - self.prevalence, self.prevalence]

    def _log_prior(self) -> float:
        log_class_probs = np.log([1 - self.prevalence, self.prevalence])
        return (PRIOR_VOTES * np.log(self.vote_rates)).sum() + PRIOR_VOTES.sum(
            axis=1
        ) @ log_class_probs


def fit_classifier(
    label_model: LabelModel,
    votes: np.ndarray,
    surface_features: np.ndarray,
    counts: np.ndarray,
    known_true: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression to the soft labels.

    Returns the weights of three vote indicators per labeler, followed by those of ``surface_features``. Every
    possible vote pattern is added once without surface features, so the model generalizes to unseen patterns.
    """
    patterns = np.array(list(product((-1, 0, 1), repeat=votes.shape[1])))
    targets = np.append(
        np.where(known_true, 1.0, label_model.probability(votes)),
        label_model.probability(patterns),
    )
    counts = np.append(counts, np.ones(len(patterns)))
    indicators = np.eye(3)[np.vstack([votes, patterns]) + 1].reshape(len(counts), -1)
    design_matrix = np.hstack(
        [indicators, np.pad(surface_features, ((0, len(patterns)), (0, 0)))]
    )
    penalties = np.repeat(
        [VOTE_PENALTY, SURFACE_PENALTY],
        [indicators.shape[1], surface_features.shape[1]],
    )

    def loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        return (
            counts @ (np.logaddexp(0, logits) - targets * logits)
            + penalties @ weights**2 / 2
        )

    weights = np.zeros(design_matrix.shape[1])
    while True:
        probs = np.exp(-np.logaddexp(0, -design_matrix @ weights))
        gradient = design_matrix.T @ (counts * (probs - targets)) + penalties * weights
        hessian = (
            design_matrix.T * (counts * probs * (1 - probs))
        ) @ design_matrix + np.diag(penalties)
        newton_step = np.linalg.solve(hessian, gradient)
        new_weights = min(
            (weights - newton_step / 2**halvings for halvings in range(8)), key=loss
        )
        if loss(weights) - loss(new_weights) <= TOLERANCE * loss(new_weights):
            return new_weights
        weights = new_weights
