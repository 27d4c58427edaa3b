"""MLlib tree ensembles for multiclass classification with string labels."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    element_at,
    get,
    lit,
)

from tabwright.functions.hashing import DEFAULT_SEED
from tabwright.models.boosting import BoostingConfig, with_probability
from tabwright.models.training import TrainingSet, repartition_deterministically
from tabwright.operators.sampling import count_rows_per_class
from tabwright.runtime import run_in_parallel

# Maximum tree depth supported by MLlib.
MAX_DEPTH = 30
# A random forest trains all its trees in the same passes, so the per-row cost is much higher than in boosting.
FOREST_MIN_ROWS_PER_TASK = 200
FOREST_ROWS_PER_CLASS = 50_000


@dataclass(frozen=True)
class Forest:
    """A random forest of fully grown trees that considers sqrt(n_features) features at each split."""

    classes: list[str]
    model: RandomForestClassificationModel

    @classmethod
    def fit(
        cls,
        train: TrainingSet,
        trees: int = 100,
        seed: int = DEFAULT_SEED,
        rows_per_class: int = FOREST_ROWS_PER_CLASS,
    ) -> "Forest":
        """Train on a hash-based sample of at most ``rows_per_class`` rows per class.

        The cap limits memory use: fully grown trees have up to two nodes per row, and every machine holds a full copy.
        """
        train = train.at_most(rows_per_class)
        classes = list(count_rows_per_class(train.rows, "label"))
        train_df = repartition_deterministically(
            train.rows, train.n, FOREST_MIN_ROWS_PER_TASK
        )
        indexed_df = train_df.withColumn(
            "label", array_position(lit(classes), col("label")) - 1
        )
        # Cache node IDs to avoid traversing from the root at every level, which dominates the cost for deep trees.
        estimator = RandomForestClassifier(
            numTrees=trees,
            maxDepth=MAX_DEPTH,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=True,
            seed=seed,
        )
        return cls(classes, estimator.fit(indexed_df))

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted class to a vectorized DataFrame."""
        predicted = get(lit(self.classes), col("prediction").cast("int"))
        return self.model.transform(df).select(*df.columns, predicted.alias(output_col))


@dataclass(frozen=True)
class OneVsRestBoosting:
    """One gradient-boosted model per class, trained in parallel. Predicts the class with the highest probability.

    MLlib's boosting only supports binary classification, and its built-in ``OneVsRest`` predicts with Python UDFs.
    """

    classes: list[str]
    models: Sequence[GBTClassificationModel]

    @classmethod
    def fit(cls, train: TrainingSet, config: BoostingConfig) -> "OneVsRestBoosting":
        classes = list(count_rows_per_class(train.rows, "label"))

        def fit_binary(label: str) -> GBTClassificationModel:
            return config.estimator().fit(
                train.rows.withColumn("label", (col("label") == label).cast("int"))
            )

        return cls(
            classes,
            run_in_parallel(
                train.rows.sparkSession,
                *[partial(fit_binary, label) for label in classes],
            ),
        )

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted class to a vectorized DataFrame."""
        scored_df = df
        for i, model in enumerate(self.models):
            scored_df = with_probability(model, scored_df, f"_prob{i}")
        probabilities = array(*scored_df.columns[len(df.columns) :])
        best_position = array_position(probabilities, array_max(probabilities)).cast(
            "int"
        )
        return scored_df.select(
            *df.columns, element_at(lit(self.classes), best_position).alias(output_col)
        )
