"""Prepare training data for MLlib tree estimators and read fitted trees as DataFrames."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, when

from tabwright.functions.hashing import DEFAULT_SEED, random_sort_key
from tabwright.operators.preprocessing import Preprocessor
from tabwright.operators.sampling import assign_split_index
from tabwright.runtime import materialize, materialize_with_metrics, new_scratch_dir

MAX_ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class TrainingSet:
    """``n`` training rows of (order, features, label) and the preprocessor that produced the features."""

    rows: DataFrame
    n: int
    preprocessor: Preprocessor

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        label_col: str,
        preprocessor: Preprocessor,
    ) -> "TrainingSet":
        """Vectorize and materialize ``df`` for reuse across fits, each of which launches hundreds of jobs on it."""
        n_rows = df.count()
        if not n_rows:
            raise ValueError("There are no labelled rows to train on.")
        shuffled_df = repartition_deterministically(
            df.withColumn("order", random_sort_key(keys, DEFAULT_SEED, "training")),
            n_rows,
        )
        vectorized_df = preprocessor.vectorize(shuffled_df, keys).select(
            "order", "features", col(label_col).alias("label")
        )
        return cls(materialize(vectorized_df), n_rows, preprocessor)

    def at_most(self, rows_per_class: int) -> "TrainingSet":
        """Downsample each class to its first ``rows_per_class`` rows by the random sort key."""
        split_sizes = [rows_per_class]
        split_index = assign_split_index(
            self.rows,
            col("order"),
            "label",
            lambda counts: dict.fromkeys(counts, split_sizes),
        )
        sampled_df, n_rows = materialize_with_metrics(
            self.rows.filter(split_index == 0)
        )
        return replace(self, rows=sampled_df, n=n_rows)


def repartition_deterministically(
    df: DataFrame, n_rows: int, min_rows_per_task: int = 6000
) -> DataFrame:
    """Repartition by ``order`` and sort each partition by it.

    MLlib's sampling depends on partition and row position, so this makes a model independent of the input layout
    and cluster size. Each level of each tree runs a job with a fixed per-task overhead, so the partition count
    initially grows only with the square root of the row count.
    """
    n_partitions = max(
        math.isqrt(n_rows // min_rows_per_task), math.ceil(n_rows / MAX_ROWS_PER_TASK)
    )
    return df.repartition(n_partitions, "order").sortWithinPartitions("order")


def read_tree_nodes(
    spark: SparkSession, model: MLWritable, preprocessor: Preprocessor
) -> DataFrame:
    """Save an MLlib tree or ensemble and read it back as one row per node. ``feature`` is null for leaves.

    ``position`` is the index in the feature vector, and ``mean`` is the node's weighted mean target.
    """
    model_dir = new_scratch_dir(spark)
    model.write().save(model_dir)
    model_df = spark.read.parquet(f"{model_dir}/data")
    nodes_df = (
        model_df.select("treeID", "nodeData.*")
        if "treeID" in model_df.columns
        else model_df.withColumn("treeID", lit(0))
    )
    is_split = col("leftChild") >= 0
    return (
        nodes_df.withColumn("position", col("split.featureIndex"))
        .join(preprocessor.features(spark), "position", "left")
        .select(
            col("treeID").alias("tree"),
            col("id").alias("node"),
            when(is_split, col("leftChild")).alias("left"),
            when(is_split, col("rightChild")).alias("right"),
            "position",
            "feature",
            get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
            col("rawCount").alias("n_rows"),
            get("impurityStats", 0).alias("weight"),
            col("prediction").alias("mean"),
        )
    )
