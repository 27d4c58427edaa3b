"""Tests for distance joins and clustering against brute force. Small blocks exercise every cross-block code path."""

from dataclasses import replace

import numpy as np
import pytest

from tabwright.runtime import NotConvergedError, create_small_dataframe
from tabwright.spatial import kmeans
from tabwright.spatial.components import connected_components
from tabwright.spatial.dbscan import SMALL_BLOCK_COUNT, DensityIndex
from tabwright.spatial.kmeans import (
    KMeansFamily,
    fit_kmeans_from_centres,
    name_clusters,
    nearest_centre,
)
from tabwright.spatial.points import MetricSpace
from tests import brute_force
from tests.support import as_points, collect_as_pandas, to_tuples


def make_clustering_test_points(seed: int = 0) -> np.ndarray:
    """Generate three Gaussian blobs, a thin chain linking two of them, uniform noise, an outlier and duplicates."""
    rng = np.random.default_rng(seed)
    blobs = [
        rng.normal(centre, 0.5, (200, 3))
        for centre in ((0, 0, 0), (6, 0, 0), (0, 5, 3))
    ]
    chain = np.linspace((0, 0, 0), (6, 0, 0), 40) + rng.normal(0, 0.01, (40, 3))
    coords = np.vstack(
        [
            *blobs,
            chain,
            rng.uniform(-3, 8, (150, 3)),
            [[1e4, 0, 0]],
            np.tile((3.0, 3, -2), (400, 1)),
        ]
    )
    return rng.permutation(coords)


def one_hot_encode(categories: np.ndarray) -> np.ndarray:
    return np.hstack(
        [column[:, None] == np.unique(column) for column in categories.T]
    ).astype(float)


def test_distance_estimates_are_within_error_bound_for_low_and_high_cardinality():
    rng = np.random.default_rng(5)
    space = MetricSpace(2)
    a, b = (
        np.hstack([rng.normal(size=(n, 2)), rng.integers([1, 4, 90], size=(n, 3))])
        for n in (7, 200)
    )
    sq_distances, error_bound = space.estimate_squared(a, b)
    assert (
        np.abs(sq_distances - [space.distances(row[None], b) ** 2 for row in a]).max()
        <= error_bound
    )


@pytest.mark.parametrize(("spread", "precision"), [(1, np.float32), (1e4, np.float64)])
def test_distance_estimates_use_float32_when_tolerance_allows(spread, precision):
    rng = np.random.default_rng(5)
    space = MetricSpace(13)
    a, b = (
        np.hstack([rng.normal(0, spread, (n, 13)), rng.integers([4, 90], size=(n, 2))])
        for n in (70, 200)
    )
    sq_distances, error_bound = space.estimate_squared(a, b, tolerance=1e-3)
    assert sq_distances.dtype == precision
    assert (
        np.abs(sq_distances - [space.distances(row[None], b) ** 2 for row in a]).max()
        <= error_bound
    )


def test_radius_check_is_exact_near_boundary():
    rng = np.random.default_rng(3)
    centre = rng.normal(size=(1, 13))
    directions = rng.normal(size=(500, 13))
    is_inside = rng.random(500) < 0.5
    scales = np.where(is_inside, 1.5 - 1e-12, 1.5 + 1e-12) / np.linalg.norm(
        directions, axis=1
    )
    assert (
        MetricSpace(13).within(centre, centre + directions * scales[:, None], 1.5)[0]
        == is_inside
    ).all()


@pytest.mark.parametrize(
    ("block_rows", "eps", "min_samples"),
    [
        (12, 0.35, 3),
        (12, 0.5, 12),
        (12, 1.2, 5),
        (100, 0.35, 3),
        (100, 0.5, 12),
        (5000, 0.3, 1),
    ],
)
def test_dbscan_matches_brute_force(spark, block_rows, eps, min_samples):
    index = DensityIndex.of(as_points(spark, make_clustering_test_points()), block_rows)
    assert (index.tiling.blocks > SMALL_BLOCK_COUNT) == (block_rows == 12)
    result = index.dbscan(eps, min_samples)
    clusters, is_core = brute_force.dbscan(
        make_clustering_test_points(), eps, min_samples
    )
    assert (
        collect_as_pandas(result.label_rows("cluster"), "id").cluster.tolist()
        == clusters.tolist()
    )
    noise = clusters < 0
    cores_per_cluster = np.bincount(clusters[is_core])
    counts = (
        len(cores_per_cluster),
        is_core.sum(),
        (~is_core & ~noise).sum(),
        noise.sum(),
        cores_per_cluster.max(),
    )
    assert to_tuples(result.summary()) == [counts]


def test_dbscan_assigns_shared_border_point_to_lowest_cluster_id(spark):
    coords = np.array(
        [[4.0], [4.1], [4.2], [4.3], [3.0], [2.0], [1.9], [1.8], [1.7], [9.0]]
    )
    labelled_df = (
        DensityIndex.of(as_points(spark, coords)).dbscan(1.0, 4).label_rows("cluster")
    )
    assert collect_as_pandas(labelled_df, "id").cluster.tolist() == [
        0,
        0,
        0,
        0,
        0,
        1,
        1,
        1,
        1,
        -1,
    ]


def test_dbscan_handles_all_noise_input(spark):
    result = DensityIndex.of(as_points(spark, np.arange(6.0)[:, None])).dbscan(0.5, 2)
    assert to_tuples(result.summary()) == [(0, 0, 0, 6, 0)]


def test_connected_components_handles_graph_too_large_for_one_task(spark):
    chain = [(i, i + 1) for i in range(150)]
    star = [(1000, 1000 + i) for i in range(1, 100)]
    edges_df = create_small_dataframe(
        spark,
        [*chain, *star, (2000, 2001), (2001, 2000), (3000, 3000)],
        "a bigint, b bigint",
    )
    result = collect_as_pandas(connected_components(edges_df, max_edges_per_task=40))
    components = sorted(sorted(nodes) for _, nodes in result.groupby("component").node)
    assert components == [list(range(151)), list(range(1000, 1100)), [2000, 2001]]


def test_kmeans_finds_outlier_that_uniform_sampling_would_miss(spark):
    coords = np.vstack(
        [np.random.default_rng(3).normal(size=(30_000, 2)), [[900.0, 900.0]]]
    )
    models = KMeansFamily.fit(as_points(spark, coords), [1, 2])
    assert models.best[1].inertia == pytest.approx(
        len(coords) * coords.var(axis=0).sum()
    )
    assert models.best[2].sizes.tolist() == [30_000, 1]


def test_kmeans_best_runs_converge_or_fit_raises(spark, monkeypatch):
    points = as_points(spark, np.random.default_rng(7).random((3000, 2)))
    assert all(
        run.gain <= kmeans.SETTLED * run.inertia
        for run in KMeansFamily.fit(points, [3, 7]).best.values()
    )
    monkeypatch.setattr(kmeans, "MAX_PASSES", 1)
    with pytest.raises(NotConvergedError):
        KMeansFamily.fit(points, [7], coreset_rows=100)


def test_kmeans_caps_k_at_distinct_point_count(spark):
    coords = np.array([[0.0]] * 9000 + [[1.0]] * 3000 + [[0.25]])
    elbow_df = KMeansFamily.fit(as_points(spark, coords), range(1, 11)).elbow_curve(
        spark
    )
    assert [(k, sizes) for k, _, _, sizes in to_tuples(elbow_df)] == [
        (1, [12_001]),
        (2, [9001, 3000]),
        (3, [9000, 3000, 1]),
    ]


def test_kmeans_assignments_match_fit_statistics_with_categorical_features(spark):
    rng = np.random.default_rng(4)
    numeric = rng.normal(size=(400, 2)) * 0.4
    categorical = rng.integers(0, 3, (400, 2))
    points = as_points(spark, numeric, categorical)
    models = KMeansFamily.fit(points, [3])
    clusters = collect_as_pandas(
        points.frame.withColumn("cluster", models.cluster(3)), "id"
    ).cluster.to_numpy()
    features = np.hstack([numeric, one_hot_encode(categorical)])
    brute_force.assert_kmeans_near_optimal(features, clusters, 3)
    assert np.bincount(clusters).tolist() == models.best[3].sizes.tolist()
    assert models.best[3].inertia == pytest.approx(
        brute_force.inertia(features, clusters)
    )


def test_ties_use_first_centre_and_empty_clusters_keep_initial_centre(spark):
    points = as_points(spark, np.array([[-2.0], [0.0], [2.0]]))
    centres = np.array([[-1.0], [1.0], [50.0]])
    nearest_df = points.frame.select("id", nearest_centre(points, centres)["number"])
    assert sorted(to_tuples(nearest_df)) == [(0, 0), (1, 0), (2, 1)]
    model = fit_kmeans_from_centres(points, centres)
    assert (model.means.ravel().tolist(), model.sizes.tolist()) == (
        [-1.0, 2.0, 50.0],
        [2, 1, 0],
    )


def test_name_clusters_applies_only_first_matching_rule():
    means = [
        {"year": 2020, "score": 6},
        {"year": 1980, "score": 4},
        {"year": 2021, "score": 5},
    ]
    assert name_clusters(means, {"year": "old", "score": "weak"}, "rest") == [
        "rest",
        "old",
        "weak",
    ]
