"""Multi-label classification with one logistic regression per tag, fitted in shared passes over the data.

Each model minimises sum(log loss) + sum(w^2) / 2 with an unpenalised intercept. Rows are sparse, so each pass
accumulates only the products of non-zero features into the Hessians.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    exp,
    explode,
    get,
    lit,
    zeroifnull,
)

from tabwright.evaluation.binary import predicted_class
from tabwright.functions.literals import array_literal
from tabwright.models.logistic import EXACT, MAX_NEWTON_STEPS, SUMMATION_TOLERANCE
from tabwright.operators.arrays import PackedRows
from tabwright.operators.preprocessing import Preprocessor
from tabwright.runtime import NotConvergedError

MAX_HESSIAN_BYTES_PER_PASS = 32 * 2**20
# Logit magnitude that gives a probability of exactly 0 or 1, for tags present in no training rows or in all of them.
SATURATED_LOGIT = 1000.0


@dataclass(frozen=True)
class TagClassifier:
    """A multi-label classifier. ``weights`` has one row per tag: the preprocessed features' weights, then the intercept."""

    preprocessor: Preprocessor
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        keys: Sequence[str],
        preprocessor: Preprocessor,
        tags: str,
        n_tags: int,
    ) -> "TagClassifier":
        """Fit one model per tag. Numeric features must be finite and column ``tags`` must list codes below ``n_tags``."""
        layout = _RowLayout(
            len(preprocessor.scaler.columns),
            len(preprocessor.vocabularies),
            preprocessor.dense_width(),
        )
        positions = [coalesce(name, lit(-1)) for name in preprocessor.position_columns]
        tag_indicators = [
            array_contains(tags, code).cast("int") for code in range(n_tags)
        ]
        columns = [*preprocessor.scaler.outputs, *positions, *tag_indicators]
        with PackedRows.of(
            preprocessor.transform(train_df, keys), columns
        ).cached() as rows:
            n, *tag_counts = rows.sum(
                lambda matrix: np.append(len(matrix), layout.labels(matrix).sum(axis=0))
            )
            weights = np.zeros((n_tags, layout.width + 1))
            trainable_tags = [
                tag for tag, count in enumerate(tag_counts) if 0 < count < n
            ]
            weights[:, -1] = np.where(tag_counts, SATURATED_LOGIT, -SATURATED_LOGIT)
            weights[trainable_tags, -1] = [
                np.log(tag_counts[tag] / (n - tag_counts[tag]))
                for tag in trainable_tags
            ]
            for batch in batched(
                trainable_tags,
                max(1, MAX_HESSIAN_BYTES_PER_PASS // (4 * weights.shape[1] ** 2)),
            ):
                weights[list(batch)] = _fit_newton(
                    rows, layout, np.array(batch), weights[list(batch)]
                )
        return cls(preprocessor, weights)

    def predict(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Explode each row into one row per ``tag`` code and add the ``prob`` and ``predicted`` columns."""
        n_tags, n_coefs = self.weights.shape
        weights = array_literal(self.weights.ravel().tolist(), "double")

        def get_weight(position: Column | int) -> Column:
            return zeroifnull(get(weights, col("tag") * n_coefs + position))

        numeric_terms = [
            get_weight(i) * col(name)
            for i, name in enumerate(self.preprocessor.scaler.outputs)
        ]
        categorical_terms = [
            get_weight(col(name)) for name in self.preprocessor.position_columns
        ]
        log_odds = sum([*numeric_terms, *categorical_terms], get_weight(n_coefs - 1))
        exploded_df = self.preprocessor.transform(df, keys).withColumn(
            "tag", explode(array_literal(range(n_tags), "int"))
        )
        scored_df = exploded_df.select(
            *df.columns, "tag", (1 / (1 + exp(-log_odds))).alias("prob")
        )
        return scored_df.withColumn("predicted", predicted_class())


@dataclass(frozen=True)
class _RowLayout:
    """Layout of a packed row: ``numeric`` values, ``categorical`` one-hot indices (-1 if missing), then the labels."""

    numeric: int
    categorical: int
    width: int

    def labels(self, matrix: np.ndarray) -> np.ndarray:
        return matrix[:, self.numeric + self.categorical :]

    def nonzeros(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's sparse feature indices and values, in ascending index order with the intercept last."""
        one_hot_indices = matrix[:, self.numeric : self.numeric + self.categorical]
        ones = np.ones((len(matrix), 1))
        indices = np.hstack(
            [
                ones * np.arange(self.numeric),
                np.maximum(one_hot_indices, 0),
                ones * self.width,
            ]
        )
        values = np.hstack([matrix[:, : self.numeric], one_hot_indices >= 0, ones])
        return np.maximum.accumulate(indices.astype(int), axis=1), values


def _fit_newton(
    rows: PackedRows, layout: _RowLayout, tags: np.ndarray, initial_weights: np.ndarray
) -> np.ndarray:
    """Fit the given tags using the damped Newton method, updating all unconverged models in each pass."""
    n_coefs = layout.width + 1
    penalty = np.append(np.ones(layout.width), 0.0)
    lower_indices = np.tril_indices(n_coefs)
    weights = initial_weights.copy()
    step = np.zeros_like(initial_weights)
    best_loss = np.full(len(tags), np.inf)
    pending = list(range(len(tags)))
    for _ in range(MAX_NEWTON_STEPS):
        trials = (weights + step)[pending]
        totals = rows.sum(partial(_newton_sums, layout, tags[pending], trials))
        for i, trial, sums in zip(list(pending), trials, totals):
            loss = sums[0] + penalty @ trial**2 / 2
            if loss > best_loss[i] * (1 + SUMMATION_TOLERANCE):
                step[i] /= 2
                continue
            gradient = sums[1 : 1 + n_coefs] + penalty * trial
            hessian = np.empty((n_coefs, n_coefs))
            hessian[lower_indices] = hessian.T[lower_indices] = sums[1 + n_coefs :]
            weights[i], best_loss[i] = trial, loss
            step[i] = -np.linalg.solve(hessian + np.diag(penalty + 1e-12), gradient)
            if -gradient @ step[i] <= EXACT:
                weights[i] += step[i]
                pending.remove(i)
        if not pending:
            return weights
    raise NotConvergedError(
        f"{len(pending)} tag models are unfinished after {MAX_NEWTON_STEPS} Newton steps."
    )


def _newton_sums(
    layout: _RowLayout, tags: np.ndarray, trials: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Compute the log loss, gradient and lower triangle of the Hessian for each tag over ``matrix``."""
    (indices, values), n_coefs = layout.nonzeros(matrix), layout.width + 1
    tril_rows, tril_cols = np.tril_indices(indices.shape[1])
    flat_indices = (
        indices[:, tril_rows] * (indices[:, tril_rows] + 1) // 2 + indices[:, tril_cols]
    ).ravel()
    products = values[:, tril_rows] * values[:, tril_cols]
    totals = np.empty((len(tags), 1 + n_coefs + n_coefs * (n_coefs + 1) // 2))
    for sums, weights, label in zip(totals, trials, layout.labels(matrix).T[tags]):
        log_odds = (weights[indices] * values).sum(axis=1)
        prob = np.exp(-np.logaddexp(0, -log_odds))
        sums[0] = (np.logaddexp(0, log_odds) - label * log_odds).sum()
        sums[1 : 1 + n_coefs] = np.bincount(
            indices.ravel(), (values * (prob - label)[:, None]).ravel(), n_coefs
        )
        sums[1 + n_coefs :] = np.bincount(
            flat_indices,
            (products * (prob * (1 - prob))[:, None]).ravel(),
            len(sums) - 1 - n_coefs,
        )
    return totals
