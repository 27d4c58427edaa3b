"""Tests for the clustering and label-audit jobs against brute-force reference implementations."""

import numpy as np
import pytest

from tabwright.plans import audits, clusters
from tabwright.sources.schemas import INDICATOR_MEASURES, PANEL_MEASURES
from tests import brute_force
from tests.support import assert_same_rows, collect_as_pandas, read_input, read_output


def panel_rows(source):
    rows = brute_force.filter_complete_rows(
        read_input(source, "finance_panel"), PANEL_MEASURES, "record_id"
    )
    return rows, brute_force.standardize(rows[list(PANEL_MEASURES)])


def indicator_rows(source):
    rows = brute_force.filter_complete_rows(
        read_input(source, "finance_indicators"), INDICATOR_MEASURES, "sample_id"
    )
    return rows, brute_force.standardize(rows[list(INDICATOR_MEASURES)])


@pytest.mark.parametrize(
    ("job", "read"),
    [
        (clusters.panel_elbow_curve, panel_rows),
        (clusters.indicator_elbow_curve, indicator_rows),
    ],
)
def test_elbow_curve(spark, source, job, read):
    _, points = read(source)
    curve = collect_as_pandas(job(spark, source), "k")
    assert curve.k.tolist() == list(range(1, 11))
    assert (
        curve.inertia[0] == pytest.approx(points.size)
        and curve.inertia.is_monotonic_decreasing
    )
    for k, n, inertia, sizes in curve.itertuples(index=False):
        assert len(sizes) == k and sizes.min() > 0 and sizes.sum() == n == len(points)
        assert sizes.tolist() == sorted(sizes, reverse=True)
        assert inertia <= 1.05 * brute_force.find_min_inertia(points, k)


def test_pca_variance(spark, source):
    _, components, variance_ratios = brute_force.principal_axes(
        panel_rows(source)[1], 3
    )
    expected = [
        (i + 1, PANEL_MEASURES[j], float(value), float(variance_ratios[i]))
        for (i, j), value in np.ndenumerate(components)
    ]
    assert_same_rows(clusters.panel_pca_variance(spark, source), expected)


def test_density_sweep(spark, source):
    expected = []
    for eps, min_samples in clusters.DBSCAN_PARAM_GRID:
        cluster_ids, is_core = brute_force.dbscan(
            indicator_rows(source)[1], eps, min_samples
        )
        counts = (
            cluster_ids.max() + 1,
            is_core.sum(),
            (~is_core & (cluster_ids >= 0)).sum(),
            (cluster_ids < 0).sum(),
        )
        expected.append(
            (
                eps,
                min_samples,
                *map(int, counts),
                int(np.bincount(cluster_ids[is_core], minlength=1).max()),
            )
        )
    assert_same_rows(clusters.indicator_density_sweep(spark, source), expected)


@pytest.mark.parametrize(
    ("job", "read", "ks", "density"),
    [
        (clusters.panel_cluster_exploration, panel_rows, (2, 3), (1.5, 3)),
        (clusters.indicator_cluster_exploration, indicator_rows, (2,), (1.2, 5)),
    ],
)
def test_cluster_exploration(spark, tables, tmp_path, job, read, ks, density):
    rows, points = read(tables)
    result = collect_as_pandas(job(spark, tables, str(tmp_path)), rows.columns[0])
    assert (
        result.density_cluster.tolist()
        == brute_force.dbscan(points, *density)[0].tolist()
    )
    np.testing.assert_allclose(
        result.liquidez_scaled, brute_force.standardize(rows.liquidez), atol=1e-12
    )
    kmeans_sizes = read_output(tmp_path, "kmeans_sizes.csv").sort_values("cluster")
    for k in ks:
        brute_force.assert_kmeans_near_optimal(
            points, result[f"kmeans_{k}"].to_numpy(), k
        )
        assert (
            kmeans_sizes[kmeans_sizes.k == k].n.tolist()
            == np.bincount(result[f"kmeans_{k}"]).tolist()
        )
    assert len(read_output(tmp_path, "elbow_curve.parquet")) == 10
    dbscan_sizes = read_output(tmp_path, "density_sizes.csv").set_index("cluster").n
    assert dbscan_sizes.to_dict() == result.density_cluster.value_counts().to_dict()


@pytest.mark.parametrize(
    ("job", "read", "dimensions", "density"),
    [
        (clusters.panel_density_map, panel_rows, 2, (3.0, 3)),
        (clusters.indicator_density_map, indicator_rows, 3, (1.5, 5)),
    ],
)
def test_density_map(spark, source, tmp_path, job, read, dimensions, density):
    rows, points = read(source)
    result = collect_as_pandas(job(spark, source, str(tmp_path)), rows.columns[0])
    assert (
        result.density_cluster.tolist()
        == brute_force.dbscan(points, *density)[0].tolist()
    )
    np.testing.assert_allclose(
        result.filter(like="pc"),
        brute_force.principal_axes(points, dimensions)[0],
        atol=1e-9,
    )
    assert (
        read_output(tmp_path, "density_summary.csv").n_noise[0]
        == (result.density_cluster < 0).sum()
    )


def test_cluster_sample_is_drawn_from_full_density_map(spark, tables):
    population = collect_as_pandas(clusters.panel_density_map(spark, tables))
    sample = collect_as_pandas(
        clusters.panel_cluster_scatter_sample(spark, tables),
        "density_cluster",
        "draw_no",
    )
    for cluster, members in population.groupby("density_cluster"):
        cluster_sample = sample[sample.density_cluster == cluster]
        assert cluster_sample.draw_no.tolist() == list(
            range(1, min(200, len(members)) + 1)
        )
        assert cluster_sample.record_id.is_unique and set(
            cluster_sample.group_rows
        ) == {len(members)}
        source_rows = members.set_index("record_id").loc[cluster_sample.record_id]
        np.testing.assert_allclose(
            cluster_sample[["pc1", "pc2"]], source_rows[["pc1", "pc2"]], atol=1e-9
        )
    assert (
        abs(sample.record_id.mean() - population.record_id.mean())
        < population.record_id.std() / 4
    )


def test_kmeans_from_profiles(spark, source):
    rows, points = indicator_rows(source)
    measures = rows[list(INDICATOR_MEASURES)].to_numpy()
    profiles = read_input(source, "peer_profiles").sort_values("profile_id")
    cluster_ids, centroids = brute_force.run_lloyd(
        points, brute_force.standardize(profiles[list(INDICATOR_MEASURES)], measures)
    )
    expected = [
        (
            profile_id,
            int((cluster_ids == i).sum()),
            float(((points[cluster_ids == i] - centroid) ** 2).sum()),
            *(centroid * measures.std(axis=0) + measures.mean(axis=0)).tolist(),
        )
        for i, (profile_id, centroid) in enumerate(
            zip(profiles.profile_id.tolist(), centroids)
        )
    ]
    assert_same_rows(audits.indicator_kmeans_from_profiles(spark, source), expected)


def assert_valid_audit(result, rows, points):
    assert result.label.tolist() == rows.label.tolist()
    brute_force.assert_kmeans_near_optimal(points, result.cluster.to_numpy(), 2)
    assert (
        result.majority_label
        == (result.groupby("cluster").label.transform("mean") >= 0.5)
    ).all()
    assert (result.suspect == (result.label != result.majority_label)).all()
    np.testing.assert_allclose(
        result[["pc1", "pc2"]], brute_force.principal_axes(points, 2)[0], atol=1e-9
    )


def test_panel_audit_keeps_labels_and_names_aligned(spark, source, tmp_path):
    rows, points = panel_rows(source)
    result = collect_as_pandas(
        audits.panel_label_audit(spark, source, str(tmp_path)), "record_id"
    )
    assert_valid_audit(result, rows, points)
    assert result.unidad.tolist() == rows.unidad.tolist()

    false_negative_counts = result[
        (result.label == 1) & (result.majority_label == 0)
    ].unidad.value_counts()
    report = read_output(tmp_path, "false_negatives.csv")
    assert list(zip(report.unidad, report.n)) == sorted(
        false_negative_counts.items(), key=lambda item: (-item[1], item[0])
    )
    assert (
        read_output(tmp_path, "worst_unit.csv").unidad.tolist()
        == report.unidad[:1].tolist()
    )


def test_indicator_audit(spark, source, tmp_path):
    result = collect_as_pandas(
        audits.indicator_label_audit(spark, source, str(tmp_path)), "sample_id"
    )
    assert_valid_audit(result, *indicator_rows(source))
    assert (
        sorted(read_output(tmp_path, "suspects.parquet").sample_id)
        == result.sample_id[result.suspect].tolist()
    )
    assert (
        read_output(tmp_path, "label_agreement.csv").n_suspects.sum()
        == result.suspect.sum()
    )
