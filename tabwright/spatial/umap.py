"""UMAP (McInnes, Healy and Melville, 2018) as a method for :func:`tabwright.spatial.layout.lay_out`.

Each step samples edges by weight. Negative samples are drawn from the points available to the block and from the
density grid of all other points, in proportion to their row counts.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

import numpy as np

from tabwright.functions.hashing import DEFAULT_SEED
from tabwright.spatial.density import DensityGrid
from tabwright.spatial.layout import Patch, solve_decay

NEGATIVE_SAMPLES = 5
GRADIENT_CLIP = 4.0
# Each step applies a point's updates as one batch, so the learning rate is lower than for sequential updates.
LEARNING_RATE = 0.1


@dataclass(frozen=True)
class Umap:
    """UMAP layout method. ``min_distance`` controls how closely neighbours may be packed in the embedding."""

    neighbors: int = 15
    min_distance: float = 0.1
    steps: int = 500
    seed: int = DEFAULT_SEED
    initial_spread: float = 4.0
    precision: ClassVar[type[np.floating]] = np.float64

    def edge_weights(self, distances: np.ndarray) -> np.ndarray:
        nearest = distances.min(
            axis=1, keepdims=True, where=distances > 0, initial=np.inf
        )
        shifted_distances = np.maximum(distances - nearest, 0)
        return solve_decay(
            shifted_distances,
            lambda weights: weights.sum(axis=1),
            np.log2(self.neighbors),
        )

    def mutual_weight(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        return forward + backward - forward * backward

    def curve(self) -> tuple[float, float]:
        """Fit a and b in 1 / (1 + a * d^2b) to a curve that is flat up to ``min_distance``, then decays."""
        distance = np.linspace(0, 3, 300)[1:]
        target, (a, b) = np.exp(-np.maximum(distance - self.min_distance, 0)), (
            1.0,
            1.0,
        )
        for _ in range(60):
            power = distance ** (2 * b)
            fitted = 1 / (1 + a * power)
            jacobian = -(power * fitted**2) * np.stack(
                [np.ones_like(distance), 2 * a * np.log(distance)]
            )
            a, b = (a, b) + np.linalg.solve(
                jacobian @ jacobian.T, jacobian @ (target - fitted)
            ) / 2
        return float(a), float(b)

    def overview(self, grid: DensityGrid, duplicate_pairs: float) -> DensityGrid:
        return grid

    def improve(self, patch: Patch, grid: DensityGrid, steps: range) -> np.ndarray:
        """Run stochastic gradient descent steps with a learning rate that decays linearly to zero."""
        a, b = self._curve
        rng = np.random.default_rng([self.seed, patch.block, steps.start])
        size = len(patch.own)
        local_points = np.vstack([patch.own, patch.foreign])
        cumulative_rows = patch.mass.cumsum()
        n_remote_rows = grid.rows - cumulative_rows[-1]
        # Approximate the remote rows with as many grid samples as one step draws negative samples.
        n_grid_samples = (
            math.ceil(NEGATIVE_SAMPLES * patch.weight.sum()) if n_remote_rows else 0
        )
        grid_samples = grid.draw_others(n_grid_samples, local_points, patch.mass, rng)
        # Store each coordinate as a contiguous row, so every gather and sum is a single pass over a vector.
        positions = np.vstack([local_points, grid_samples]).T.copy()

        def apply_force(
            heads: np.ndarray,
            tails: np.ndarray,
            force_fn: Callable,
            learning_rate: float,
        ) -> None:
            offsets = [axis.take(tails) - axis.take(heads) for axis in positions]
            coefficients = force_fn(offsets[0] ** 2 + offsets[1] ** 2)
            for axis, delta in zip(positions, offsets):
                delta *= coefficients
                axis[:size] += learning_rate * np.bincount(
                    heads, delta.clip(-GRADIENT_CLIP, GRADIENT_CLIP, out=delta), size
                )

        def attraction(sq_distances: np.ndarray) -> np.ndarray:
            scaled = a * sq_distances**b
            return 2 * b * scaled / ((sq_distances + 1e-12) * (1 + scaled))

        def repulsion(sq_distances: np.ndarray) -> np.ndarray:
            return -2 * b / ((sq_distances + 0.001) * (1 + a * sq_distances**b))

        for step in steps:
            learning_rate = LEARNING_RATE * (1 - step / self.steps)
            sample_counts = patch.weight + rng.random(len(patch.weight))
            active_edges = np.flatnonzero(sample_counts >= 1)
            sampled_edges = np.repeat(
                active_edges, sample_counts[active_edges].astype(int)
            )
            # Each edge is stored in both directions and each copy moves both endpoints, so a head is updated twice.
            apply_force(
                patch.head[sampled_edges],
                patch.tail[sampled_edges],
                attraction,
                2 * learning_rate,
            )
            sampled_rows = rng.integers(
                cumulative_rows[-1] + n_remote_rows,
                size=NEGATIVE_SAMPLES * len(sampled_edges),
            )
            negatives = (
                positions.shape[1]
                - 1
                - rng.integers(max(1, len(grid_samples)), size=len(sampled_rows))
            )
            local_indices = np.flatnonzero(sampled_rows < cumulative_rows[-1])
            negatives[local_indices] = np.searchsorted(
                cumulative_rows, sampled_rows[local_indices], side="right"
            )
            apply_force(
                np.repeat(patch.head[sampled_edges], NEGATIVE_SAMPLES),
                negatives,
                repulsion,
                learning_rate,
            )
        return positions[:, :size].T

    @cached_property
    def _curve(self) -> tuple[float, float]:
        return self.curve()
