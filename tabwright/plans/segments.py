"""Catalog segmentation into three named k-means clusters, and classifiers trained to predict them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, when

from tabwright.evaluation.multiclass import (
    classification_report,
    confusion_matrix,
    multiclass_metrics,
)
from tabwright.functions.hashing import DEFAULT_SEED
from tabwright.functions.literals import array_literal
from tabwright.models.boosting import BoostingConfig
from tabwright.models.ensembles import FOREST_ROWS_PER_CLASS, Forest, OneVsRestBoosting
from tabwright.models.training import TrainingSet
from tabwright.operators.preprocessing import Preprocessor
from tabwright.operators.sampling import (
    build_class_balance_report,
    build_undersampling_mask,
    three_way_split,
)
from tabwright.plans.catalog import (
    CATEGORICAL,
    KEYS,
    NUMERIC,
    catalog_points,
    clean_catalog,
    read_merged,
)
from tabwright.runtime import (
    run_in_parallel,
    materialize,
    create_small_dataframe,
    ensure_min_partitions,
)
from tabwright.sources.tables import write_outputs
from tabwright.spatial.kmeans import KMeansFamily, name_clusters

# Names are assigned in order: first the cluster with the lowest mean year, then the remaining cluster with the
# lowest mean score. The last cluster gets the default name.
SEGMENT_NAMES_BY_LOWEST_MEAN = {
    "release_year": "Clásicos/Premium",
    "imdb_score": "Entretenimiento Popular",
}
DEFAULT_SEGMENT_NAME = "Contenido Diverso"
NUM_SEGMENTS = 3
KMEANS_N_INIT = 20


@dataclass(frozen=True)
class Segmentation:
    """Catalog rows with their ``segment``, and a profile with one row per segment."""

    rows: DataFrame
    profile: DataFrame


def segment_catalog(cleaned_df: DataFrame, seed: int = DEFAULT_SEED) -> Segmentation:
    """Cluster the cleaned rows that have a year and a duration, and name the clusters."""
    points = catalog_points(cleaned_df)
    kmeans = KMeansFamily.fit(points, [NUM_SEGMENTS], KMEANS_N_INIT, seed=seed)
    clustering = kmeans.clustering(NUM_SEGMENTS)
    unscale = points.preprocessor.scaler.unscale_point
    means = [
        dict(zip(NUMERIC, unscale(mean[: len(NUMERIC)].tolist())))
        for mean in clustering.means
    ]
    names = name_clusters(means, SEGMENT_NAMES_BY_LOWEST_MEAN, DEFAULT_SEGMENT_NAME)
    profile = create_small_dataframe(
        cleaned_df.sparkSession,
        [
            (
                name,
                int(size),
                mean["release_year"],
                mean["imdb_score"],
                mean["duration_num"],
                float(inertia),
            )
            for name, size, mean, inertia in zip(
                names, clustering.sizes, means, clustering.inertias
            )
        ],
        "segment string, n bigint, mean_year double, mean_score double, mean_duration double, inertia double",
    )
    segment = get(array_literal(names, "string"), kmeans.cluster(NUM_SEGMENTS))
    return Segmentation(
        points.frame.select(*cleaned_df.columns, segment.alias("segment")), profile
    )


def catalog_segments(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each segment's size, mean year, score and duration, and inertia. Writes the segment assignments."""
    segments = segment_catalog(clean_catalog(read_merged(spark, source)), seed)
    write_outputs(
        spark,
        output,
        {"title_segments.parquet": segments.rows.select(*KEYS, "segment")},
    )
    return segments.profile


def catalog_segment_classify(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    trees: int = 100,
    forest_rows_per_class: int = FOREST_ROWS_PER_CLASS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each title's segment along with the random forest and gradient boosting predictions.

    Both models are fitted on the training split, undersampled to the size of the smallest segment. The forest
    trains on at most ``forest_rows_per_class`` rows per segment, but all rows are scored. Writes the segment
    profile, the class sizes, and each model's metrics and confusion matrices.
    """
    cleaned_df = clean_catalog(read_merged(spark, source)).drop("genres")
    segments = segment_catalog(three_way_split(cleaned_df, KEYS, seed=seed), seed)
    titles = materialize(segments.rows)
    is_train = col("split") == "train"
    titles = titles.withColumn(
        "balanced",
        is_train
        & build_undersampling_mask(titles.filter(is_train), KEYS, "segment", seed),
    )

    preprocessor = Preprocessor.fit(titles.filter("balanced"), NUMERIC, CATEGORICAL)
    train = TrainingSet.of(titles.filter("balanced"), KEYS, "segment", preprocessor)
    forest_model, boosted_model = run_in_parallel(
        spark,
        lambda: Forest.fit(train, trees, seed, forest_rows_per_class),
        lambda: OneVsRestBoosting.fit(train, BoostingConfig(trees, depth=3, seed=seed)),
    )
    vectors = preprocessor.vectorize(ensure_min_partitions(titles), KEYS)
    scored_df = boosted_model.predict(
        forest_model.predict(vectors, "forest_segment"), "boosted_segment"
    )
    result = materialize(
        scored_df.select(
            *KEYS, "split", "segment", "balanced", "forest_segment", "boosted_segment"
        )
    )

    predictions = _get_evaluation_predictions(result)
    group_cols = ["model", "split"]
    write_outputs(
        spark,
        output,
        {
            "segment_profile.csv": segments.profile,
            "class_sizes.csv": build_class_balance_report(
                result.filter(is_train), "segment", "balanced"
            ),
            "model_metrics.csv": multiclass_metrics(predictions, group_cols),
            "class_metrics.csv": classification_report(
                predictions.filter(col("split") == "valid"), group_cols
            ),
            "confusion_matrices.csv": confusion_matrix(predictions, group_cols),
        },
    )
    return result


def _get_evaluation_predictions(scored_df: DataFrame) -> DataFrame:
    """Return (model, split, actual, predicted) for the balanced training rows and the validation rows."""
    evaluation_df = scored_df.filter(
        col("balanced") | (col("split") == "valid")
    ).select(
        when(col("balanced"), "balanced").otherwise("valid").alias("split"),
        col("segment").alias("actual"),
        col("forest_segment").alias("forest"),
        col("boosted_segment").alias("boosted"),
    )
    return evaluation_df.unpivot(
        ["split", "actual"], ["forest", "boosted"], "model", "predicted"
    )


JOBS = (catalog_segments, catalog_segment_classify)
