"""Shared components for polynomial models: the fitted model, hyperparameter candidates and plotting grids."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr

from tabwright.functions.hashing import DEFAULT_SEED
from tabwright.functions.literals import linspace_point, weighted_sum
from tabwright.operators.polynomial import monomials, polynomial_features
from tabwright.runtime import compute_task_count


class Candidate(NamedTuple):
    """A polynomial degree and a regularisation parameter: alpha for ridge and lasso, C for logistic regression."""

    degree: int
    strength: float


def random_candidates(
    degrees: Sequence[int],
    count: int = 30,
    low: float = 0.001,
    high: float = 100.0,
    seed: int = DEFAULT_SEED,
) -> list[Candidate]:
    """Sample random search candidates with a log-uniform strength between ``low`` and ``high``."""
    rng = np.random.default_rng(seed)
    return [
        Candidate(
            int(rng.choice(degrees)),
            math.exp(rng.uniform(math.log(low), math.log(high))),
        )
        for _ in range(count)
    ]


@dataclass(frozen=True)
class PolynomialModel:
    """A linear model over the standardised monomials of ``inputs``, fitted on ``n`` rows."""

    inputs: Sequence[str]
    degree: int
    n: int
    centres: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    intercept: float

    @property
    def terms(self) -> list[str]:
        return list(monomials(self.inputs, self.degree))

    def unscaled_coefficients(self) -> list[float]:
        """Return the coefficients in the original input units, intercept first."""
        slopes = self.weights / self.scales
        return [float(self.intercept - slopes @ self.centres), *slopes.tolist()]

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the polynomial's value: the prediction for a regression, or the log-odds for a logistic model."""
        intercept, *slopes = self.unscaled_coefficients()
        prediction = weighted_sum(self.terms, slopes, intercept)
        return polynomial_features(df, self.inputs, self.degree).select(
            *df.columns, prediction.alias(output_col)
        )


def value_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return the minimum and maximum of each column."""
    ranges = df.agg(
        *[array(F.min(name), F.max(name)).alias(name) for name in columns]
    ).first()
    return {name: tuple(ranges[name]) for name in columns}


def build_uniform_grid(
    spark: SparkSession, ranges: Mapping[str, tuple[float, float]], n_points: int = 200
) -> DataFrame:
    """Build the Cartesian product of ``n_points`` evenly spaced values per range.

    The result has the ``<name>_no`` index columns followed by the ``<name>`` value columns.
    """
    indices = {
        name: expr(f"int(id div {n_points**axis} % {n_points})")
        for axis, name in enumerate(ranges)
    }
    n_rows = n_points ** len(ranges)
    return spark.range(n_rows, numPartitions=compute_task_count(spark, n_rows)).select(
        *[index.alias(f"{name}_no") for name, index in indices.items()],
        *[
            linspace_point(index, *ranges[name], n_points).alias(name)
            for name, index in indices.items()
        ],
    )
