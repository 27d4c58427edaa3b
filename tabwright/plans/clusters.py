"""Unsupervised analysis of the finance tables: k-means, DBSCAN, PCA and neighbour search.

Every job filters to rows whose measures are all finite, then standardises each measure over those rows.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from tabwright.functions.hashing import DEFAULT_SEED
from tabwright.operators.relational import union_all
from tabwright.operators.sampling import sample_per_group
from tabwright.runtime import run_in_parallel
from tabwright.sources.schemas import INDICATOR_MEASURES, PANEL_MEASURES
from tabwright.sources.tables import write_outputs, load, read_table
from tabwright.spatial.dbscan import DensityClusters, DensityIndex
from tabwright.spatial.kmeans import KMeansFamily
from tabwright.spatial.neighbors import nearest_neighbors, radius_pairs
from tabwright.spatial.pca import PrincipalAxes
from tabwright.spatial.points import Points

ELBOW_K_VALUES = range(1, 11)
# (eps, min_samples)
DBSCAN_PARAM_GRID = ((1.2, 5), (1.5, 3), (1.5, 5))


def read_panel_points(spark: SparkSession, source: str) -> Points:
    """Read the complete panel rows as standardised points."""
    return Points.standardized(
        read_table(spark, source, "finance_panel"), ["record_id"], PANEL_MEASURES
    )


def read_indicator_points(spark: SparkSession, source: str) -> Points:
    """Read the indicator samples as standardised points."""
    return Points.standardized(
        read_table(spark, source, "finance_indicators"),
        ["sample_id"],
        INDICATOR_MEASURES,
    )


def panel_elbow_curve(
    spark: SparkSession, source: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the panel's k-means inertia and cluster sizes for k = 1 to 10, for choosing k by the elbow method."""
    return KMeansFamily.fit(
        read_panel_points(spark, source), ELBOW_K_VALUES, seed=seed
    ).elbow_curve(spark)


def indicator_elbow_curve(
    spark: SparkSession, source: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute k-means inertia and cluster sizes of the indicator samples for k = 1 to 10."""
    return KMeansFamily.fit(
        read_indicator_points(spark, source), ELBOW_K_VALUES, seed=seed
    ).elbow_curve(spark)


def panel_pca_variance(
    spark: SparkSession, source: str, *, components: int = 3
) -> DataFrame:
    """Return the explained variance and loadings of the panel's leading principal components."""
    return PrincipalAxes.fit(read_panel_points(spark, source), components).loadings()


def panel_radius_pairs(
    spark: SparkSession, source: str, *, radius: float = 1.5
) -> DataFrame:
    """Find all pairs of finance records within ``radius`` of each other."""
    return radius_pairs(read_panel_points(spark, source), radius).toDF(
        "record_a", "record_b", "distance"
    )


def indicator_neighbor_graph(
    spark: SparkSession, source: str, *, neighbors: int = 15
) -> DataFrame:
    """Build the exact k-nearest-neighbour graph of the indicator samples."""
    graph = nearest_neighbors(read_indicator_points(spark, source), neighbors)
    return graph.toDF("sample_id", "position", "neighbor_id", "distance")


def indicator_density_sweep(spark: SparkSession, source: str) -> DataFrame:
    """Run a DBSCAN parameter sweep on the indicator table and return cluster, core, border and noise counts."""
    index = DensityIndex.of(read_indicator_points(spark, source))

    def summarize_dbscan(eps: float, min_samples: int) -> DataFrame:
        counts = index.dbscan(eps, min_samples).summary()
        return counts.select(
            lit(eps).alias("eps"), lit(min_samples).alias("min_samples"), "*"
        )

    return union_all(
        *run_in_parallel(
            spark, *[partial(summarize_dbscan, *params) for params in DBSCAN_PARAM_GRID]
        )
    )


def panel_cluster_exploration(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    eps: float = 1.5,
    min_samples: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign k-means (k = 2 and 3) and DBSCAN cluster labels to each panel row.

    Writes the elbow curve and all cluster sizes.
    """
    clustered_df = _explore_clusters(
        read_panel_points(spark, source), output, (2, 3), eps, min_samples, seed
    )
    return clustered_df.select(
        "record_id",
        "liquidez_scaled",
        "gp_ratio_scaled",
        "kmeans_2",
        "kmeans_3",
        "density_cluster",
    )


def indicator_cluster_exploration(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    eps: float = 1.2,
    min_samples: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign k-means (k = 2) and DBSCAN cluster labels to each indicator sample.

    Writes the elbow curve and all cluster sizes.
    """
    clustered_df = _explore_clusters(
        read_indicator_points(spark, source), output, (2,), eps, min_samples, seed
    )
    return clustered_df.select(
        "sample_id",
        "liquidez_scaled",
        "dias_efectivo_scaled",
        "kmeans_2",
        "density_cluster",
    )


def panel_density_map(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    eps: float = 3.0,
    min_samples: int = 3,
) -> DataFrame:
    """Return the panel's DBSCAN clusters and noise in a 2D PCA projection, using a large default ``eps``."""
    return _write_dbscan_projection(
        read_panel_points(spark, source), output, 2, eps, min_samples
    )


def indicator_density_map(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    eps: float = 1.5,
    min_samples: int = 5,
) -> DataFrame:
    """Return the indicator table's DBSCAN clusters and noise in a 3D PCA projection."""
    return _write_dbscan_projection(
        read_indicator_points(spark, source), output, 3, eps, min_samples
    )


def panel_cluster_scatter_sample(
    spark: SparkSession,
    source: str,
    *,
    size: int = 200,
    eps: float = 3.0,
    min_samples: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample the panel's PCA projection per DBSCAN cluster, so small clusters and noise stay visible in plots."""
    projected_df, _ = _compute_dbscan_projection(
        read_panel_points(spark, source), 2, eps, min_samples
    )
    sampled_df = sample_per_group(
        projected_df, ["record_id"], "density_cluster", size, seed
    )
    return sampled_df.select(
        "density_cluster", "draw_no", "record_id", "pc1", "pc2", "group_rows"
    )


def _explore_clusters(
    points: Points,
    output: str | None,
    k_values: Sequence[int],
    eps: float,
    min_samples: int,
    seed: int,
) -> DataFrame:
    spark = points.frame.sparkSession
    kmeans_models, dbscan_result = run_in_parallel(
        spark,
        lambda: KMeansFamily.fit(points, ELBOW_K_VALUES, seed=seed),
        lambda: DensityIndex.of(points).dbscan(eps, min_samples),
    )
    elbow_df = kmeans_models.elbow_curve(spark)
    cluster_sizes = elbow_df.filter(col("k").isin(*k_values)).select(
        "k", "inertia", posexplode("sizes").alias("cluster", "n")
    )
    write_outputs(
        spark,
        output,
        {
            "elbow_curve.parquet": elbow_df,
            "kmeans_sizes.csv": cluster_sizes,
            **_build_dbscan_reports(dbscan_result),
        },
    )
    return dbscan_result.label_rows("density_cluster").withColumns(
        {f"kmeans_{k}": kmeans_models.cluster(k) for k in k_values}
    )


def _write_dbscan_projection(
    points: Points, output: str | None, components: int, eps: float, min_samples: int
) -> DataFrame:
    projected_df, reports = _compute_dbscan_projection(
        points, components, eps, min_samples
    )
    output_dir = write_outputs(
        points.frame.sparkSession,
        output,
        {"density_map.parquet": projected_df} | reports,
    )
    return load(output_dir / "density_map.parquet", projected_df.schema)


def _compute_dbscan_projection(
    points: Points, components: int, eps: float, min_samples: int
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return each row's DBSCAN label and PCA coordinates, plus the explained variance and cluster reports."""
    spark = points.frame.sparkSession
    pca, dbscan_result = run_in_parallel(
        spark,
        lambda: PrincipalAxes.fit(points, components),
        lambda: DensityIndex.of(points).dbscan(eps, min_samples),
    )
    projected_df = dbscan_result.label_rows("density_cluster").select(
        *points.keys, "density_cluster", *pca.coordinates()
    )
    return projected_df, {
        "explained_variance.csv": pca.explained_variance()
    } | _build_dbscan_reports(dbscan_result)


def _build_dbscan_reports(dbscan_result: DensityClusters) -> dict[str, DataFrame]:
    return {
        "density_summary.csv": dbscan_result.summary(),
        "density_sizes.csv": dbscan_result.sizes(),
    }


JOBS = (
    panel_elbow_curve,
    indicator_elbow_curve,
    panel_pca_variance,
    panel_radius_pairs,
    indicator_neighbor_graph,
    indicator_density_sweep,
    panel_cluster_exploration,
    indicator_cluster_exploration,
    panel_density_map,
    indicator_density_map,
    panel_cluster_scatter_sample,
)
