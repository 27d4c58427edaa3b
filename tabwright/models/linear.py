"""Single-pass polynomial ridge and lasso regression.

Means and covariances are sufficient statistics for both objectives and for the squared error of any linear
model. Spark computes them once per fold, so any number of candidates can be fitted, cross-validated and
refitted without rescanning the data.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, covar_pop, lit

from tabwright.models.polynomial import Candidate, PolynomialModel
from tabwright.operators.polynomial import monomials, polynomial_features
from tabwright.runtime import NotConvergedError

Penalty = Literal["ridge", "lasso"]
SIGN_CHANGES_PER_TERM = 100


@dataclass(frozen=True)
class Moments:
    """Row count, means, scatter matrix and ranges of the polynomial terms and the target (last index)."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        n = self.n + other.n
        delta = other.mean - self.mean
        return Moments(
            n,
            self.mean + delta * (other.n / n),
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n * other.n / n),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    def squared_error(self, model: PolynomialModel) -> float:
        """Return the model's sum of squared errors over the summarised rows."""
        intercept, *slopes = model.unscaled_coefficients()
        residual = np.zeros(len(self.mean))
        residual[: len(slopes)], residual[-1] = slopes, -1.0
        return max(
            0.0,
            float(
                residual @ self.scatter @ residual
                + self.n * (residual @ self.mean + intercept) ** 2
            ),
        )

    def r2(self, model: PolynomialModel) -> float | None:
        """Return the model's R2 score, or ``None`` if the target is constant."""
        if self.low[-1] == self.high[-1]:
            return None
        return 1 - self.squared_error(model) / float(self.scatter[-1, -1])


@dataclass(frozen=True)
class RegressionData:
    """Per-fold sufficient statistics for polynomial regression up to a maximum degree."""

    inputs: Sequence[str]
    folds: Sequence[Moments]

    @classmethod
    def summarize(
        cls,
        df: DataFrame,
        inputs: Sequence[str],
        target_col: str,
        max_degree: int,
        fold: Column | None = None,
    ) -> "RegressionData":
        """Compute per-fold moments in a single pass. Values must be finite. An empty DataFrame produces no folds."""
        columns = [*monomials(inputs, max_degree), target_col]
        upper_indices = np.triu_indices(len(columns))
        fold_stats_df = (
            polynomial_features(df, inputs, max_degree)
            .groupBy((lit(0) if fold is None else fold).alias("fold"))
            .agg(
                count("*"),
                array(
                    *[covar_pop(columns[i], columns[j]) for i, j in zip(*upper_indices)]
                ),
                *[array(*map(agg_func, columns)) for agg_func in (avg, F.min, F.max)],
            )
        )
        folds = []
        for _, n, covariances, mean, low, high in sorted(fold_stats_df.collect()):
            cov_matrix = np.zeros((len(columns), len(columns)))
            cov_matrix[upper_indices] = cov_matrix.T[upper_indices] = covariances
            folds.append(
                Moments(
                    n, np.array(mean), n * cov_matrix, np.array(low), np.array(high)
                )
            )
        return cls(inputs, folds)

    @property
    def total(self) -> Moments:
        return reduce(operator.add, self.folds)

    @property
    def input_ranges(self) -> dict[str, tuple[float, float]]:
        return dict(
            zip(self.inputs, zip(self.total.low.tolist(), self.total.high.tolist()))
        )

    def fit(self, penalty: Penalty, candidate: Candidate) -> PolynomialModel:
        """Standardise the terms and fit on all folds, leaving the intercept unpenalised.

        Ridge minimises the sum of squared errors plus alpha * sum(w^2). Lasso minimises half the mean squared
        error plus alpha * sum(|w|).
        """
        moments = self.total
        n_terms = len(monomials(self.inputs, candidate.degree))
        has_variance = (moments.low < moments.high)[:n_terms]
        scales = np.where(
            has_variance,
            np.sqrt(np.abs(np.diag(moments.scatter)[:n_terms]) / moments.n),
            1.0,
        )
        inv_scales = has_variance / scales
        gram = (
            moments.scatter[:n_terms, :n_terms]
            * np.outer(inv_scales, inv_scales)
            / moments.n
        )
        target_cov = moments.scatter[:n_terms, -1] * inv_scales / moments.n
        if penalty == "ridge":
            weights = (
                np.linalg.lstsq(
                    gram + np.eye(n_terms) * candidate.strength / moments.n, target_cov
                )[0]
                * has_variance
            )
        else:
            weights = _solve_lasso(gram, target_cov, candidate.strength)
        return PolynomialModel(
            self.inputs,
            candidate.degree,
            moments.n,
            moments.mean[:n_terms],
            scales,
            weights,
            float(moments.mean[-1]),
        )

    def cross_validate(self, penalty: Penalty, candidate: Candidate) -> float:
        """Return the mean out-of-fold R2. A fold with a constant target scores 0."""
        if len(self.folds) < 2:
            return 0.0
        scores = []
        for held_out in self.folds:
            train_data = RegressionData(
                self.inputs, [fold for fold in self.folds if fold is not held_out]
            )
            scores.append(held_out.r2(train_data.fit(penalty, candidate)) or 0.0)
        return float(np.mean(scores))


def _solve_lasso(gram: np.ndarray, target_cov: np.ndarray, alpha: float) -> np.ndarray:
    """Minimise w'Gw / 2 - t'w + alpha * |w| exactly using feature-sign search (Lee et al., 2007).

    Powers of the same input are so collinear that coordinate descent would need millions of iterations.
    """
    weights = np.zeros(len(target_cov))
    gram = gram + 1e-13 * np.eye(len(target_cov))
    for _ in range(SIGN_CHANGES_PER_TERM * len(target_cov)):
        neg_gradient = np.where(weights == 0, target_cov - gram @ weights, 0.0)
        entering_index = np.abs(neg_gradient).argmax()
        if abs(neg_gradient[entering_index]) <= alpha * (1 + 1e-9):
            return weights
        signs = np.sign(weights)
        signs[entering_index] = np.sign(neg_gradient[entering_index])
        while True:
            active = np.flatnonzero(signs)
            new_weights = np.zeros(len(target_cov))
            new_weights[active] = np.linalg.solve(
                gram[np.ix_(active, active)], (target_cov - alpha * signs)[active]
            )
            sign_flips = np.flatnonzero(new_weights * signs < 0)
            if not len(sign_flips):
                break
            step_sizes = weights[sign_flips] / (
                weights[sign_flips] - new_weights[sign_flips]
            )
            weights = weights + step_sizes.min() * (new_weights - weights)
            signs[sign_flips[step_sizes.argmin()]] = 0
        weights = new_weights
    raise NotConvergedError(
        f"The lasso with alpha {alpha} did not settle on the signs of its weights."
    )
