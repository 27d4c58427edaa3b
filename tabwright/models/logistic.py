"""Polynomial logistic regression that batches all fits of a hyperparameter search into shared data passes.

Searching 30 candidates on 5 folds takes 150 fits, which would scan the table thousands of times if run
sequentially. Instead, each pass aggregates the gradient and Hessian of every unconverged fit. One fit per degree
is solved first to warm-start the others, which then converge in two or three Newton steps.

Each fit minimises C * sum(log loss) + sum(w^2) / 2, where w holds the weights of its standardised terms.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit

from tabwright.evaluation.binary import predicted_class
from tabwright.models.polynomial import Candidate, PolynomialModel
from tabwright.operators.arrays import PackedRows
from tabwright.operators.polynomial import monomials, polynomial_features
from tabwright.operators.scaling import Scaler, fit_standard_scaler
from tabwright.runtime import NotConvergedError

MAX_NEWTON_STEPS = 100
SUMMATION_TOLERANCE = 1e-11
# Convergence tolerances on the squared Newton decrement (the squared step length in standard errors), used for
# warm starts, cross-validation fits and the final fit, respectively.
NEARBY, SCORABLE, EXACT = 1.0, 1e-3, 1e-8
NO_FOLD = -1
FITS_IN_CACHE = 6


def classify(model: PolynomialModel, df: DataFrame) -> DataFrame:
    """Add ``prob``, the probability of class 1, and the ``predicted`` class."""
    scored_df = model.predict(df, "prob").withColumn(
        "prob", 1 / (1 + exp(-col("prob")))
    )
    return scored_df.withColumn("predicted", predicted_class())


@contextmanager
def logistic_data(
    df: DataFrame,
    inputs: Sequence[str],
    label: str,
    max_degree: int,
    fold: Column | None = None,
    folds: int = 1,
) -> Iterator["LogisticData"]:
    """Cache the polynomial terms and label on the executors. ``inputs`` must be finite and ``label`` 0 or 1."""
    expanded_df = polynomial_features(df, inputs, max_degree)
    scaler = fit_standard_scaler(expanded_df, list(monomials(inputs, max_degree)))
    columns = [lit(0) if fold is None else fold, label, lit(1), *scaler.outputs]
    with PackedRows.of(scaler.transform(expanded_df), columns).cached() as rows:
        yield LogisticData(inputs, scaler, rows, rows.sum(partial(_fold_sums, folds)))


@dataclass(frozen=True)
class LogisticSearchResult:
    """The cross-validated accuracy of every candidate, and the best one refitted on all rows."""

    accuracies: dict[Candidate, float]
    best: Candidate
    model: PolynomialModel


@dataclass(frozen=True)
class LogisticData:
    """Packed rows of (fold, label, 1, terms), with per-fold sums and sums of squares of (label, 1, terms)."""

    inputs: Sequence[str]
    scaler: Scaler
    rows: PackedRows
    fold_sums: np.ndarray

    @property
    def n(self) -> int:
        return int(self.fold_sums[:, 0, 1].sum())

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.fold_sums[:, 0, 0].sum() < self.n

    def fit(
        self, candidate: Candidate, start: np.ndarray | None = None
    ) -> PolynomialModel:
        """Fit one candidate on all rows."""
        (solution,), _ = self._solve(
            [(candidate, NO_FOLD)], None if start is None else [start], EXACT
        )
        scalings = [
            self.scaler.columns[term]
            for term in monomials(self.inputs, candidate.degree)
        ]
        centres, scales = np.array([[s.centre, s.scale] for s in scalings]).T
        weights = solution[1 : 1 + len(scalings)]
        return PolynomialModel(
            self.inputs,
            candidate.degree,
            self.n,
            centres,
            scales,
            weights,
            float(solution[0]),
        )

    def search(self, candidates: Sequence[Candidate]) -> LogisticSearchResult:
        """Score each candidate by mean cross-validated accuracy and refit the best on all rows."""
        least_penalised = {c.degree: c for c in sorted(candidates)}
        initial_coefs, _ = self._solve(
            [(c, NO_FOLD) for c in least_penalised.values()], None, NEARBY
        )
        warm_starts = dict(zip(least_penalised, initial_coefs))

        fold_sizes = self.fold_sums[:, 0, 1]
        fits = [
            (candidate, fold)
            for candidate in candidates
            for fold in np.flatnonzero(fold_sizes)
        ]
        _, correct_counts = self._solve(
            fits, [warm_starts[candidate.degree] for candidate, _ in fits], SCORABLE
        )
        scores = (
            correct_counts.reshape(len(candidates), -1) / fold_sizes[fold_sizes > 0]
        ).mean(axis=1)
        best = candidates[scores.argmax()]
        return LogisticSearchResult(
            dict(zip(candidates, scores.tolist())),
            best,
            self.fit(best, warm_starts[best.degree]),
        )

    def _penalties(
        self, candidate: Candidate, held_out: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mask of active coefficients and the per-coefficient L2 penalty for a fit.

        The packed terms are standardised over all rows. Standardising over the training folds instead only
        rescales each weight, which is equivalent to multiplying its penalty by the term's variance in those folds.
        """
        sums, sum_squares = self.fold_sums[
            np.arange(len(self.fold_sums)) != held_out, :, 1:
        ].sum(axis=0)
        n = max(sums[0], 1.0)
        variance = sum_squares / n - (sums / n) ** 2
        active = (
            np.arange(len(sums)) <= len(monomials(self.inputs, candidate.degree))
        ) & (variance > 1e-12)
        penalty = np.where(active, variance / candidate.strength, 0.0)
        active[0] = True
        return active, penalty

    def _solve(
        self,
        fits: Sequence[tuple[Candidate, int]],
        warm_starts: Sequence[np.ndarray] | None,
        tolerance: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fit each (candidate, held-out fold) pair using the damped Newton method.

        Return the coefficients and the number of correct held-out predictions for each fit.
        """
        active, penalty = map(np.array, zip(*[self._penalties(*fit) for fit in fits]))
        held_out = np.array([fold for _, fold in fits])
        n_coefs = active.shape[1]
        coefficients = active * np.array(warm_starts or 0.0)
        step = np.zeros(active.shape)
        best_loss = np.full(len(fits), np.inf)
        correct_counts = np.zeros(len(fits))
        pending = list(range(len(fits)))
        for _ in range(MAX_NEWTON_STEPS):
            trials = (coefficients + step)[pending]
            distinct, inverse = np.unique(
                np.column_stack([trials, held_out[pending]]),
                axis=0,
                return_inverse=True,
            )
            sums = self.rows.sum(
                partial(_newton_sums, distinct[:, :-1], distinct[:, -1])
            )[inverse]
            for i, trial, (data_loss, n_correct, *derivatives) in zip(
                list(pending), trials, sums
            ):
                loss = data_loss + penalty[i] @ trial**2 / 2
                if loss > best_loss[i] * (1 + SUMMATION_TOLERANCE):
                    step[i] /= 2
                    continue
                gradient = (derivatives[:n_coefs] + penalty[i] * trial)[active[i]]
                hessian = np.reshape(
                    derivatives[n_coefs:], (n_coefs, n_coefs)
                ) + np.diag(penalty[i] + 1e-12)
                coefficients[i], best_loss[i], correct_counts[i] = (
                    trial,
                    loss,
                    n_correct,
                )
                step[i, active[i]] = -np.linalg.solve(
                    hessian[np.ix_(active[i], active[i])], gradient
                )
                if -gradient @ step[i, active[i]] <= tolerance:
                    coefficients[i] += step[i]
                    pending.remove(i)
            if not pending:
                return coefficients, correct_counts
        raise NotConvergedError(
            f"{len(pending)} logistic fits are unfinished after {MAX_NEWTON_STEPS} Newton steps."
        )


def _fold_sums(folds: int, matrix: np.ndarray) -> np.ndarray:
    fold_mask = (matrix[:, 0] == np.arange(folds)[:, None]).astype(float)
    return np.stack([fold_mask @ matrix[:, 1:], fold_mask @ matrix[:, 1:] ** 2], axis=1)


def _newton_sums(
    coefficients: np.ndarray, held_out: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Compute each fit's log loss, correct held-out count, gradient and flattened Hessian over ``matrix``."""
    fold = matrix[:, 0].copy()
    sign = 2 * matrix[:, 1] - 1
    terms = matrix[:, 2:]
    outer_products = (terms[:, :, None] * terms[:, None, :]).reshape(
        len(terms), terms.shape[1] ** 2
    )

    def compute_sums(fits: slice) -> np.ndarray:
        train_mask = fold != held_out[fits, None]
        log_odds = coefficients[fits] @ terms.T
        margin = np.clip(log_odds * sign, -700, 700)
        p_correct = 1 / (1 + np.exp(-margin))
        p_error = (1 - p_correct) * train_mask
        n_correct = np.count_nonzero(
            ((log_odds > 0) == (sign > 0)) & ~train_mask, axis=1
        )
        loss = -(np.log(p_correct) * train_mask).sum(axis=1)
        return np.column_stack(
            [
                loss,
                n_correct,
                -(p_error * sign) @ terms,
                (p_error * p_correct) @ outer_products,
            ]
        )

    return np.vstack(
        [
            compute_sums(slice(i, i + FITS_IN_CACHE))
            for i in range(0, len(held_out), FITS_IN_CACHE)
        ]
    )
