"""Single-machine reference implementations, written for clarity, used to verify the Spark implementations."""

import csv
import io
import re
from itertools import product, zip_longest

import numpy as np
import pandas as pd

from tabwright.sources.csv_tables import MISSING_MARKERS


def parse_delivered_records(
    files: pd.DataFrame, feed: str
) -> tuple[list[tuple[int, dict]], list[int]]:
    """Return (file id, fields by name) per valid record, and the file id of each record longer than its header."""
    accepted, rejected_file_ids = [], []
    for file in files[files.feed == feed].itertuples():
        text = io.StringIO(
            file.csv_text.removeprefix("\N{BYTE ORDER MARK}"), newline=""
        )
        header, *records = filter(None, csv.reader(text))
        for record in records:
            if len(record) > len(header):
                rejected_file_ids.append(file.file_id)
                continue
            values = [None if field in MISSING_MARKERS else field for field in record]
            accepted.append(
                (
                    file.file_id,
                    {
                        name: value
                        for name, value in zip_longest(header, values)
                        if name
                    },
                )
            )
    return accepted, rejected_file_ids


def parse_decimal(text: str | None) -> float | None:
    return (
        float(text)
        if text and re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text)
        else None
    )


def filter_complete_rows(df: pd.DataFrame, columns, key: str) -> pd.DataFrame:
    """Return the rows with finite values in all ``columns``, sorted by ``key``."""
    return df[np.isfinite(df[list(columns)].astype(float)).all(axis=1)].sort_values(
        key, ignore_index=True
    )


def standardize(values, fit_values=None) -> np.ndarray:
    values = np.asarray(values, float)
    fit_values = values if fit_values is None else np.asarray(fit_values, float)
    has_variance = fit_values.min(axis=0) < fit_values.max(axis=0)
    return (values - fit_values.mean(axis=0)) / np.where(
        has_variance, fit_values.std(axis=0), 1.0
    )


def distance_matrix(a: np.ndarray, b: np.ndarray | None = None) -> np.ndarray:
    return np.array(
        [np.sqrt(((row - (a if b is None else b)) ** 2).sum(axis=1)) for row in a]
    )


def dbscan(
    points: np.ndarray, eps: float, min_samples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cluster labels and core point mask. Rows must be sorted by id."""
    adjacency = distance_matrix(points) <= eps
    is_core = adjacency.sum(axis=1) >= min_samples
    labels, cluster_id = np.full(len(points), -1), 0
    for seed in np.flatnonzero(is_core):
        if labels[seed] >= 0:
            continue
        stack, labels[seed] = [seed], cluster_id
        while stack:
            neighbors = np.flatnonzero(adjacency[stack.pop()] & (labels < 0))
            labels[neighbors] = cluster_id
            stack += [row for row in neighbors if is_core[row]]
        cluster_id += 1
    return labels, is_core


def nearest_neighbors(points: np.ndarray, k: int) -> list[tuple]:
    """Return (row, rank, neighbour, distance) tuples, breaking ties by the lower row index."""
    edges = []
    for row, distances in enumerate(distance_matrix(points)):
        neighbors = [
            index
            for index in np.argsort(distances, kind="stable").tolist()
            if index != row
        ]
        edges += [
            (row, rank, index, float(distances[index]))
            for rank, index in enumerate(neighbors[:k], 1)
        ]
    return edges


def principal_axes(
    points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the PCA projections, sign-normalised components and explained variance ratios."""
    centred = points - points.mean(axis=0)
    _, singular_values, axes = np.linalg.svd(centred, full_matrices=False)
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:k]])
    return centred @ axes.T, axes, (singular_values**2 / (singular_values**2).sum())[:k]


def run_lloyd(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return the final labels and centres. Empty clusters keep their centres."""
    labels = None
    for _ in range(300):
        previous, labels = labels, distance_matrix(centres, points).argmin(axis=0)
        centres = np.array(
            [
                points[labels == i].mean(axis=0) if i in labels else c
                for i, c in enumerate(centres)
            ]
        )
        if np.array_equal(previous, labels):
            break
    return labels, centres


def inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def find_min_inertia(points: np.ndarray, k: int, n_init: int = 20) -> float:
    rng = np.random.default_rng(0)
    distinct = np.unique(points, axis=0)
    return min(
        inertia(points, run_lloyd(points, rng.choice(distinct, k, replace=False))[0])
        for _ in range(n_init)
    )


def assert_kmeans_near_optimal(points: np.ndarray, labels: np.ndarray, k: int) -> None:
    """Assert that nearly all rows are assigned to the nearest mean and inertia is near the best of many restarts."""
    unique_labels = np.array(sorted(set(labels)))
    means = np.array([points[labels == label].mean(axis=0) for label in unique_labels])
    assert len(unique_labels) == k
    assert (
        unique_labels[distance_matrix(means, points).argmin(axis=0)] == labels
    ).mean() >= 0.99
    assert inertia(points, labels) <= 1.05 * find_min_inertia(points, k)


def polynomial_features(values, degree: int) -> np.ndarray:
    return np.column_stack(
        [np.asarray(values, float) ** power for power in range(1, degree + 1)]
    )


def fit_ridge(features: np.ndarray, target: np.ndarray, alpha: float) -> np.ndarray:
    """Return the ridge regression weights. Features must be centred."""
    return np.linalg.solve(
        features.T @ features + alpha * np.eye(features.shape[1]), features.T @ target
    )


def fit_lasso(
    features: np.ndarray, target: np.ndarray, alpha: float
) -> tuple[float, np.ndarray]:
    """Return the minimum lasso objective and its weights for centred features, by trying every sign pattern."""
    n, candidates = len(target), []
    for signs in map(np.array, product((0, -1, 1), repeat=features.shape[1])):
        weights = np.zeros(len(signs))
        active = features[:, signs != 0]
        weights[signs != 0] = np.linalg.lstsq(
            active.T @ active / n, active.T @ target / n - alpha * signs[signs != 0]
        )[0]
        residuals = target - target.mean() - features @ weights
        candidates.append(
            ((residuals**2).mean() / 2 + alpha * np.abs(weights).sum(), weights)
        )
    return min(candidates, key=lambda candidate: candidate[0])


def fit_logistic(features: np.ndarray, labels: np.ndarray, c: float) -> np.ndarray:
    """Fit logistic regression with damped Newton steps, and return the intercept followed by the weights."""
    design = np.column_stack([np.ones(len(labels)), features])
    penalty = np.diag([0] + [1 / c] * features.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(150):
        prob = sigmoid(design @ weights)
        hessian = design.T * (prob * (1 - prob)) @ design + penalty
        weights -= 0.3 * np.linalg.solve(
            hessian, design.T @ (prob - labels) + penalty @ weights
        )
    return weights


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def roc_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (1 + np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean()) / 2
    )
