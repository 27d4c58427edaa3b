"""Multiple-instance learning with a leaky noisy-OR: a bag is positive if any instance is, or through the leak term.

Probabilities are represented as hazards, -log(1 - probability), which turns the noisy-OR into a sum.
"""

from dataclasses import dataclass, replace

import numpy as np

BASE_LOG_ODDS = -4.0
LEARNING_RATE = 0.3


def instance_hazard(evidence: np.ndarray) -> np.ndarray:
    """Return the logistic hazard minus its baseline, so any number of instances without evidence contribute zero."""
    return np.logaddexp(0, BASE_LOG_ODDS + evidence) - np.logaddexp(0, BASE_LOG_ODDS)


def probability(hazard: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazard)


@dataclass(frozen=True)
class Bags:
    """Training data: a label and weight per bag, a bag per instance, and an (instance, feature) pair per occurrence."""

    positive: np.ndarray
    weight: np.ndarray
    bag: np.ndarray
    instance: np.ndarray
    feature: np.ndarray

    def fit(
        self, penalties: np.ndarray, dropout: float, steps: int, seed: int
    ) -> tuple[np.ndarray, float]:
        """Fit feature weights and the leak hazard with projected Adam on bag-level log loss plus L1 ``penalties``.

        Weights are non-negative, so benign words cannot offset toxic ones. The penalties favour features that explain
        many positive bags over those that merely co-occur with them. Each step drops a ``dropout`` fraction of the
        feature occurrences; otherwise a predictive feature that always co-occurs with another would get no weight.
        """
        parameters = np.append(np.full(len(penalties), 0.5), BASE_LOG_ODDS)
        rng = np.random.default_rng(seed)
        first_moment = np.zeros_like(parameters)
        second_moment = np.zeros_like(parameters)
        for step in range(1, steps + 1):
            keep_mask = rng.random(len(self.feature)) >= dropout
            masked_bags = replace(
                self, instance=self.instance[keep_mask], feature=self.feature[keep_mask]
            )
            gradient = masked_bags._gradient(
                parameters[:-1], np.exp(parameters[-1]), penalties
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.05 * (gradient**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
            )
            parameters -= LEARNING_RATE * min(1.0, 2 * (1 - step / steps)) * direction
            np.maximum(parameters[:-1], 0, out=parameters[:-1])
        return parameters[:-1], float(np.exp(parameters[-1]))

    def _gradient(
        self, weights: np.ndarray, leak: float, penalties: np.ndarray
    ) -> np.ndarray:
        """Return the loss gradient w.r.t. the weights and log(leak). A pseudocount of 0.5 keeps the leak positive."""
        evidence = np.bincount(self.instance, weights[self.feature], len(self.bag))
        hazard = leak + np.bincount(
            self.bag, instance_hazard(evidence), len(self.positive)
        )
        grad_hazard = self.weight * np.where(
            self.positive, 1 - 1 / probability(hazard), 1.0
        )
        grad_evidence = grad_hazard[self.bag] / (1 + np.exp(-BASE_LOG_ODDS - evidence))
        grad_weights = (
            np.bincount(self.feature, grad_evidence[self.instance], len(weights))
            + penalties
        )
        return np.append(grad_weights, grad_hazard.sum() * leak - 0.5)
