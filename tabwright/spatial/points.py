"""Rows as points in a Euclidean space of scaled numeric and one-hot encoded categorical features.

A point is stored compactly, as its numeric features followed by the one-hot index of each category. Two points that
differ in a category differ in two one-hot features, so distances never need the dense form.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, get, lit

from tabwright.functions.literals import array_literal, squared_distance, weighted_sum
from tabwright.operators.preprocessing import Preprocessor
from tabwright.operators.ranking import add_row_numbers
from tabwright.operators.relational import filter_complete_rows
from tabwright.runtime import materialize

# Contribution of one mismatched category to a squared distance.
CATEGORY_MISMATCH_PENALTY = 2.0
LOW_CARDINALITY_THRESHOLD = 32
FLOAT32_EPSILON = float(np.finfo(np.float32).eps)
# Allowed estimation error as a fraction of the squared radius; small enough that few pairs need an exact check.
BORDERLINE_FRACTION = 1e-3


@dataclass(frozen=True)
class MetricSpace:
    """Task-local distance computations on compact points, whose first ``numeric`` coordinates are numeric features."""

    numeric: int

    def dense(self, points: np.ndarray, width: int) -> np.ndarray:
        """Expand compact points to dense vectors with one-hot encoded categories."""
        dense = np.zeros((len(points), width))
        dense[:, : self.numeric] = points[:, : self.numeric]
        np.put_along_axis(dense, points[:, self.numeric :].astype(int), 1.0, axis=1)
        return dense

    def distances(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the Euclidean distances between corresponding rows of ``a`` and ``b``."""
        diffs = a - b
        numeric_diffs = diffs[:, : self.numeric]
        return np.sqrt(
            (numeric_diffs * numeric_diffs).sum(axis=1)
            + CATEGORY_MISMATCH_PENALTY * (diffs[:, self.numeric :] != 0).sum(axis=1)
        )

    def estimate_squared(
        self, a: np.ndarray, b: np.ndarray, tolerance: float = 0.0
    ) -> tuple[np.ndarray, float]:
        """Estimate pairwise squared distances with one matrix product, and return them with their error bound.

        The product uses single precision, at half the cost, if the resulting bound is below ``tolerance``.
        """
        origin = b[0, : self.numeric]
        x = a[:, : self.numeric] - origin
        y = b[:, : self.numeric] - origin
        x_norms = (x * x).sum(axis=1)
        y_norms = (y * y).sum(axis=1)
        left = [x, x_norms, np.ones(len(x))]
        right = [-2 * y, np.ones(len(y)), y_norms]
        high_cardinality_axes = []
        for axis in range(self.numeric, a.shape[1]):
            # Nearby points have few distinct categories, so one-hot encoding them in the product is cheap.
            if len(values := np.unique(b[:, axis])) <= LOW_CARDINALITY_THRESHOLD:
                left.append(CATEGORY_MISMATCH_PENALTY * (a[:, axis, None] != values))
                right.append(b[:, axis, None] == values)
            else:
                high_cardinality_axes.append(axis)
        left = np.column_stack(left)
        right = np.column_stack(right)
        scale = float(1 + a.shape[1] - self.numeric + x_norms.max() + y_norms.max())
        # The terms of a sum total at most twice the scale. Each is rounded once, as are factors and thresholds.
        float32_error = (
            (left.shape[1] + len(high_cardinality_axes) + 4) * FLOAT32_EPSILON * scale
        )
        dtype, error = (
            (np.float32, float32_error)
            if float32_error < tolerance
            else (np.float64, 1e-12 * scale)
        )
        sq_distances = (
            left.astype(dtype, copy=False) @ right.astype(dtype, copy=False).T
        )
        for axis in high_cardinality_axes:
            sq_distances += CATEGORY_MISMATCH_PENALTY * (
                a[:, axis, None] != np.ascontiguousarray(b[:, axis])
            )
        return sq_distances, error

    def within(self, a: np.ndarray, b: np.ndarray, radius: float) -> np.ndarray:
        """Return a mask of the (a, b) pairs at most ``radius`` apart. Borderline pairs use exact distances."""
        sq_distances, error = self.estimate_squared(
            a, b, tolerance=min(BORDERLINE_FRACTION * radius**2, 1.0)
        )
        in_radius = sq_distances <= radius**2 + error
        definitely_in_radius = sq_distances < radius**2 - error
        if np.count_nonzero(in_radius) > np.count_nonzero(definitely_in_radius):
            rows, columns = find_nonzero_indices(in_radius != definitely_in_radius)
            in_radius[rows, columns] = self.distances(a[rows], b[columns]) <= radius
        return in_radius


def find_nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of true entries; several times faster than ``nonzero`` on sparse masks."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


@dataclass(frozen=True)
class Points:
    """A DataFrame of points identified by ``keys``, with coordinate columns produced by ``preprocessor``."""

    frame: DataFrame
    keys: Sequence[str]
    preprocessor: Preprocessor

    @classmethod
    def standardized(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str] = (),
    ) -> "Points":
        """Keep rows whose numeric features are all finite, then fit and apply scaling and encoding on them."""
        complete_df = filter_complete_rows(df, numeric_cols)
        preprocessor = Preprocessor.fit(complete_df, numeric_cols, categorical_cols)
        # No nulls remain. Non-nullable columns avoid null checks in every distance and keep the generated code small.
        non_nullable = {
            name: coalesce(name, lit(0.0)) for name in preprocessor.scaler.outputs
        }
        return cls(
            preprocessor.transform(complete_df, keys).withColumns(non_nullable),
            keys,
            preprocessor,
        )

    def with_single_key(self, name: str) -> "Points":
        """Re-key the points with an integer surrogate key, assigned in the order of the current keys."""
        return replace(
            self,
            frame=materialize(add_row_numbers(self.frame, [], self.keys, name)),
            keys=[name],
        )

    @property
    def space(self) -> MetricSpace:
        return MetricSpace(len(self.preprocessor.scaler.columns))

    @property
    def coordinates(self) -> list[str]:
        return [*self.preprocessor.scaler.outputs, *self.preprocessor.position_columns]

    def point(self) -> Column:
        """Return the compact coordinates as an array column."""
        return array(*self.coordinates).cast("array<double>")

    def identified(self) -> DataFrame:
        """Return (id, point) rows, for operators that need a single integer key."""
        (key,) = self.keys
        return self.frame.select(
            col(key).cast("bigint").alias("id"), self.point().alias("point")
        )

    def dot(self, vector: np.ndarray) -> Column:
        """Return the dot product of each row's dense form with a constant vector."""
        product = weighted_sum(
            self.preprocessor.scaler.outputs, vector[: self.space.numeric]
        )
        return sum(self._hot_entries(vector), product)

    def squared_distance_to(self, vector: np.ndarray) -> Column:
        """Return the squared distance from each row's dense form to a constant vector."""
        numeric, categorical = np.split(vector, [self.space.numeric])
        base_distance = squared_distance(
            self.preprocessor.scaler.outputs, numeric
        ) + float(categorical @ categorical)
        return sum(self._hot_entries(1 - 2 * vector), base_distance)

    def _hot_entries(self, vector: np.ndarray) -> list[Column]:
        return [
            get(array_literal(vector.tolist(), "double"), name)
            for name in self.preprocessor.position_columns
        ]
