"""K-means that updates all initialisations and all values of k in the same pass over the data.

An elbow curve needs about a hundred runs. MLlib would fit them sequentially, and supports neither restarts nor
custom initial centres. Here each Lloyd iteration aggregates statistics for all unconverged runs at once. Initial
centres come from k-means++ on a lightweight coreset (Bachem, Lucic and Krause, 2018), so few full passes are needed.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, lit, struct

from tabwright.functions.hashing import DEFAULT_SEED, random_fraction
from tabwright.operators.arrays import PackedRows
from tabwright.runtime import NotConvergedError, create_small_dataframe
from tabwright.spatial.points import Points

MIN_CORESET_ROWS = 2048
CORESET_ROWS_PER_COORDINATE = 8
MAX_REFINEMENT_ITERATIONS = 300
MAX_PASSES = 10_000
# Convergence tolerances on the relative decrease in inertia. In order, they are tight enough to compare runs,
# for nearly every row to be nearest the mean of its own cluster, and for no cluster assignment to have changed.
COMPARABLE, SETTLED, UNCHANGED = 3e-4, 5e-6, 1e-27

ClusterStatsFn = Callable[[Sequence[np.ndarray]], np.ndarray]


@dataclass(frozen=True)
class Clustering:
    """Per-cluster means, sizes and inertias after assigning each row to the nearest of ``centres``."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    inertias: np.ndarray

    @classmethod
    def from_tally(cls, centres: np.ndarray, stats: np.ndarray) -> "Clustering":
        sums = stats[:, :-2]
        sizes = stats[:, -2]
        sum_squares = stats[:, -1]
        means = np.divide(
            sums, sizes[:, None], out=centres.copy(), where=sizes[:, None] > 0
        )
        return cls(
            centres,
            means,
            sizes,
            np.maximum(sum_squares - (sums * means).sum(axis=1), 0),
        )

    @property
    def inertia(self) -> float:
        return float(self.inertias.sum())

    @property
    def gain(self) -> float:
        """The decrease in the sum of squared distances from moving the centres to the means."""
        return float(self.sizes @ ((self.means - self.centres) ** 2).sum(axis=1))

    def largest_first(self) -> "Clustering":
        """Sort the clusters by descending size, so their order does not depend on the initialisation."""
        order = np.lexsort((self.means[:, 0], -self.sizes))
        return Clustering(
            self.centres[order],
            self.means[order],
            self.sizes[order],
            self.inertias[order],
        )


def nearest_centre(points: Points, centres: np.ndarray) -> Column:
    """Return a struct of the nearest centre's ``squared`` distance and index (``number``, the lowest on a tie)."""
    candidates = [
        struct(
            points.squared_distance_to(centre).alias("squared"),
            lit(cluster_id).alias("number"),
        )
        for cluster_id, centre in enumerate(centres)
    ]
    return array_min(
        array(*candidates).cast("array<struct<squared: double, number: int>>")
    )


def fit_kmeans_from_centres(
    points: Points, centres: np.ndarray, max_iter: int = MAX_REFINEMENT_ITERATIONS
) -> Clustering:
    """Run up to ``max_iter`` Lloyd iterations, until assignments stop changing. Empty clusters keep their centres."""
    with _pack_points(points, DEFAULT_SEED).cached() as rows:
        (clustering,) = _run_lloyd(
            [centres],
            _make_distributed_stats_fn(points, rows),
            UNCHANGED,
            stop_after=max_iter,
        )
    return clustering


@dataclass(frozen=True)
class KMeansFamily:
    """The best clustering found for each k, with k capped at the number of distinct points."""

    points: Points
    best: dict[int, Clustering]

    @classmethod
    def fit(
        cls,
        points: Points,
        k_values: Collection[int],
        n_init: int = 10,
        seed: int = DEFAULT_SEED,
        coreset_rows: int | None = None,
    ) -> "KMeansFamily":
        """Compare ``n_init`` runs per k on the full dataset, then refine the best for each k until it converges.

        Initial centres are chosen on a weighted sample of about ``coreset_rows`` rows. The default is eight rows per
        coordinate per centre, with a minimum of 2,048.
        """
        n_coordinates = max(k_values) * len(points.coordinates)
        size = coreset_rows or max(
            MIN_CORESET_ROWS, CORESET_ROWS_PER_COORDINATE * n_coordinates
        )
        with _pack_points(points, seed).cached() as rows:
            sample, weights = _sample_coreset(points, rows, size, max(k_values))
            if not len(sample):
                return cls(points, {})
            valid_ks = sorted({min(k, len(sample)) for k in k_values})
            initial_centres = [
                _init_kmeans_plus_plus(
                    sample, weights, k, np.random.default_rng([seed, k, init_index])
                )
                for k in valid_ks
                for init_index in range(n_init)
            ]
            coreset_runs = _run_lloyd(
                initial_centres,
                partial(_compute_cluster_stats, sample, weights),
                COMPARABLE,
                sample,
            )
            distinct_centres = {
                run.largest_first().means.round(9).tobytes(): run.means
                for run in coreset_runs
            }
            stats_fn = _make_distributed_stats_fn(points, rows)
            runs = _run_lloyd(
                list(distinct_centres.values()), stats_fn, COMPARABLE, sample
            )
            best = {
                k: min(
                    (run for run in runs if len(run.means) == k),
                    key=lambda run: run.inertia,
                )
                for k in valid_ks
            }
            unconverged = [
                k for k in valid_ks if best[k].gain > SETTLED * best[k].inertia
            ]
            best |= zip(
                unconverged,
                _run_lloyd(
                    [best[k].means for k in unconverged], stats_fn, SETTLED, sample
                ),
            )
        return cls(points, {k: run.largest_first() for k, run in best.items()})

    def clustering(self, k: int) -> Clustering:
        """Return the clustering for ``k``; it has fewer clusters if there are fewer than ``k`` distinct points."""
        if not self.best:
            return Clustering(
                np.empty((0, 0)), np.empty((0, 0)), np.empty(0), np.empty(0)
            )
        return self.best[min(k, max(self.best))]

    def cluster(self, k: int) -> Column:
        """Return each row's cluster id, numbered from 0 in descending order of cluster size."""
        return nearest_centre(self.points, self.clustering(k).centres)["number"]

    def elbow_curve(self, spark: SparkSession) -> DataFrame:
        """Return one (k, n, inertia, sizes) row for each fitted k."""
        rows = [
            (k, int(run.sizes.sum()), run.inertia, run.sizes.astype(int).tolist())
            for k, run in self.best.items()
        ]
        return create_small_dataframe(
            spark, rows, "k int, n bigint, inertia double, sizes array<bigint>"
        )


def name_clusters(
    means: Sequence[Mapping[str, float]], rules: Mapping[str, str], default: str
) -> list[str]:
    """Return a name per cluster. Each rule in turn names the unnamed cluster with the lowest mean of its column."""
    names = {}
    for column, name in list(rules.items())[: len(means)]:
        unnamed = [
            cluster_id for cluster_id in range(len(means)) if cluster_id not in names
        ]
        names[min(unnamed, key=lambda cluster_id: means[cluster_id][column])] = name
    return [names.get(cluster_id, default) for cluster_id in range(len(means))]


def _pack_points(points: Points, seed: int) -> PackedRows:
    """Pack each point's compact coordinates, followed by a random fraction used for coreset sampling."""
    return PackedRows.of(
        points.frame,
        [*points.coordinates, random_fraction(points.keys, seed, "coreset")],
    )


def _compute_cluster_stats(
    dense: np.ndarray, weights: np.ndarray, runs: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the weighted coordinate sums, row count and sum of squared norms for each cluster of each run."""
    row_stats = (
        np.column_stack([dense, np.ones(len(dense)), (dense * dense).sum(axis=1)])
        * weights[:, None]
    )
    stats_by_run = []
    for centres in runs:
        nearest = ((centres * centres).sum(axis=1) / 2 - dense @ centres.T).argmin(
            axis=1
        )
        stats_by_run.append(
            (nearest == np.arange(len(centres))[:, None]).astype(float) @ row_stats
        )
    return np.concatenate(stats_by_run)


def _make_distributed_stats_fn(points: Points, rows: PackedRows) -> ClusterStatsFn:
    space = points.space
    width = points.preprocessor.dense_width()
    return lambda runs: rows.sum(
        lambda matrix: _compute_cluster_stats(
            space.dense(matrix[:, :-1], width), np.ones(len(matrix)), runs
        )
    )


def _run_lloyd(
    initial_centres: Sequence[np.ndarray],
    stats_fn: ClusterStatsFn,
    tolerance: float,
    reseed_points: np.ndarray | None = None,
    stop_after: int | None = None,
) -> list[Clustering]:
    """Iterate all runs together. If ``reseed_points`` is given, reseed an empty cluster at the farthest of them."""
    results = {}
    pending = dict(enumerate(initial_centres))
    for _ in range(stop_after or MAX_PASSES):
        if not pending:
            break
        runs = list(pending.values())
        stats_by_run = np.split(
            stats_fn(runs), np.cumsum([len(centres) for centres in runs])[:-1]
        )
        for run_id, centres, stats in zip(list(pending), runs, stats_by_run):
            results[run_id] = run = Clustering.from_tally(centres, stats)
            pending[run_id] = run.means.copy()
            if reseed_points is not None and not run.sizes.all():
                farthest = (
                    _compute_squared_distances(reseed_points, run.means[run.sizes > 0])
                    .min(axis=0)
                    .argmax()
                )
                pending[run_id][run.sizes.argmin()] = reseed_points[farthest]
            elif run.gain <= tolerance * run.inertia:
                del pending[run_id]
    if pending and stop_after is None:
        raise NotConvergedError(
            f"{len(pending)} k-means runs have not settled after {MAX_PASSES} passes."
        )
    return list(results.values())


def _sample_coreset(
    points: Points, rows: PackedRows, size: int, min_distinct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct sampled points and their weights. Points far from the mean are oversampled to cover outliers."""
    space = points.space
    width = points.preprocessor.dense_width()
    origin = np.zeros((1, width))
    global_stats = Clustering.from_tally(
        origin, _make_distributed_stats_fn(points, rows)([origin])
    )
    n = max(1.0, global_stats.sizes[0])
    mean = global_stats.means
    inertia = global_stats.inertia or 1.0

    def sampling_probability(matrix: np.ndarray) -> np.ndarray:
        sq_distances = _compute_squared_distances(
            space.dense(matrix[:, :-1], width), mean
        )[0]
        return np.minimum(1.0, size / 2 * (1 / n + sq_distances / inertia))

    sample = rows.sample(lambda matrix: matrix[:, -1] < sampling_probability(matrix))
    compact = sample[:, :-1]
    weights = 1 / sampling_probability(sample)
    if len(np.unique(compact, axis=0)) < min_distinct:
        extra_rows = (
            points.frame.select(points.point().alias("point"))
            .distinct()
            .orderBy("point")
            .take(min_distinct)
        )
        compact = np.vstack([compact, *[row.point for row in extra_rows]])
        weights = np.append(weights, np.ones(len(extra_rows)))
    distinct, inverse_indices = np.unique(compact + 0.0, axis=0, return_inverse=True)
    return space.dense(distinct, width), np.bincount(inverse_indices, weights)


def _init_kmeans_plus_plus(
    sample: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++: each centre is the best of a few candidates sampled in proportion to squared distance."""
    centre_indices = [rng.choice(len(sample), p=weights / weights.sum())]
    sq_distances = _compute_squared_distances(sample, sample[centre_indices])[0]
    for _ in range(1, k):
        candidates = rng.choice(
            len(sample),
            2 + int(np.log(k)),
            p=weights * sq_distances / (weights @ sq_distances),
        )
        candidate_sq_distances = np.minimum(
            sq_distances, _compute_squared_distances(sample, sample[candidates])
        )
        best = (candidate_sq_distances @ weights).argmin()
        centre_indices.append(candidates[best])
        sq_distances = candidate_sq_distances[best]
    return sample[centre_indices]


def _compute_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    offsets = points - centres[:, None]
    return np.einsum("cpd,cpd->cp", offsets, offsets)
