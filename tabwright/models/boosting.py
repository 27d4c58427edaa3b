"""MLlib gradient-boosted trees for binary classification, with early stopping and feature importance."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabwright.evaluation.binary import predicted_class
from tabwright.functions.hashing import DEFAULT_SEED
from tabwright.models.split_gains import split_gains
from tabwright.models.training import TrainingSet, read_tree_nodes
from tabwright.operators.preprocessing import Preprocessor
from tabwright.runtime import create_small_dataframe
from tabwright.sources.storage import Location


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for a gradient-boosted classifier."""

    rounds: int = 100
    depth: int = 5
    rate: float = 0.1
    min_leaf_rows: int = 1
    seed: int = DEFAULT_SEED

    def estimator(self) -> GBTClassifier:
        return GBTClassifier(
            maxIter=self.rounds,
            maxDepth=self.depth,
            stepSize=self.rate,
            minInstancesPerNode=self.min_leaf_rows,
            seed=self.seed,
        )

    def fit(self, train: TrainingSet) -> "BoostedClassifier":
        """Train for the configured number of rounds, without early stopping."""
        return BoostedClassifier(
            train.preprocessor, self.estimator().fit(train.rows), self
        )

    def fit_with_early_stop(
        self, train: TrainingSet, valid: DataFrame, patience: int = 10
    ) -> tuple["BoostedClassifier", DataFrame]:
        """Train until log loss on the vectorized ``valid`` rows has not improved for ``patience`` rounds.

        Returns the model truncated to its best round, and the learning curve up to the stopping point. MLlib stops
        at the first round that increases the loss and cannot resume, so the model is refit with more rounds until
        the stopping criterion is met. This is valid because a shorter fit is a prefix of a longer one.
        """
        spark = train.rows.sparkSession
        train_df, valid_df = (
            df.select("features", "label") for df in (train.rows, valid)
        )
        combined_df = train_df.withColumn("valid", lit(False)).union(
            valid_df.withColumn("valid", lit(True))
        )
        estimator = self.estimator().setParams(
            validationIndicatorCol="valid", validationTol=0.0
        )
        model = BoostedClassifier(train.preprocessor, estimator.fit(combined_df), self)
        while True:
            valid_losses = model.log_losses(valid)
            best = best_round(valid_losses, patience)
            if len(valid_losses) >= min(best + patience, self.rounds):
                break
            model = replace(
                self, rounds=min(self.rounds, best + patience + len(valid_losses) // 2)
            ).fit(train)
        losses = list(zip(model.log_losses(train.rows), valid_losses))[
            : best + patience
        ]
        learning_curve = create_small_dataframe(
            spark,
            [
                (round_no, *round_losses, round_no == best)
                for round_no, round_losses in enumerate(losses, 1)
            ],
            "round_no int, train_log_loss double, valid_log_loss double, is_best boolean",
        )
        return model.cut(spark, best), learning_curve


def best_round(losses: Sequence[float], patience: int) -> int:
    """Return the earliest round with the lowest loss, stopping after ``patience`` rounds without improvement."""
    best = 1
    for round_no, loss in enumerate(losses, 1):
        if round_no > best + patience:
            break
        if loss < losses[best - 1]:
            best = round_no
    return best


@dataclass(frozen=True)
class BoostedClassifier:
    """A fitted gradient-boosted model and its input preprocessor."""

    preprocessor: Preprocessor
    model: GBTClassificationModel
    settings: BoostingConfig

    def score(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add ``prob``, the probability of label 1, and the ``predicted`` class to raw rows."""
        scored = with_probability(
            self.model, self.preprocessor.vectorize(df, keys), "prob"
        )
        return scored.drop("features").withColumn("predicted", predicted_class())

    def log_losses(self, df: DataFrame) -> list[float]:
        """Return the mean log loss (natural log) after each round. MLlib reports deviance, which is twice that."""
        return [deviance / 2 for deviance in self.model.evaluateEachIteration(df)]

    def cut(self, spark: SparkSession, rounds: int) -> "BoostedClassifier":
        """Return the model truncated to its first ``rounds`` trees. Only the JVM constructor accepts existing trees."""
        java_model = self.model._java_obj
        java_cls = spark._jvm.org.apache.spark.ml.classification.GBTClassificationModel
        truncated = java_cls(
            java_model.uid(),
            java_model.trees()[:rounds],
            java_model.treeWeights()[:rounds],
        )
        return replace(self, model=GBTClassificationModel(truncated))

    def feature_importance(self, train: TrainingSet, top: int = 15) -> DataFrame:
        """Return the top features per ``kind``: 'gain' (mean gain, normalized over all features) and 'splits'.

        A split's gain is its reduction in log loss on ``train``. Features without positive gain are excluded.
        """
        spark = train.rows.sparkSession
        nodes = (
            read_tree_nodes(spark, self.model, self.preprocessor).toArrow().to_pandas()
        )
        splits = split_gains(nodes, self.model.treeWeights, train.rows)
        per_feature = splits.groupby("feature").gain.agg(["mean", "size"])
        positive = per_feature[per_feature["mean"] > 0]
        rows = []
        for kind, importances in (
            ("gain", positive["mean"] / positive["mean"].sum()),
            ("splits", positive["size"]),
        ):
            ranked = sorted(importances.items(), key=lambda item: (-item[1], item[0]))[
                :top
            ]
            rows += [
                (kind, rank, name, float(importance))
                for rank, (name, importance) in enumerate(ranked, 1)
            ]
        return create_small_dataframe(
            spark, rows, "kind string, position int, feature string, importance double"
        )

    def save(self, model_dir: Location) -> None:
        """Save the trees, hyperparameters and preprocessor to a new directory."""
        self.model.write().save((model_dir / "trees").path)
        (model_dir / "boosting.json").write_text(
            json.dumps(asdict(self.settings), indent=2)
        )
        self.preprocessor.save(model_dir)

    @classmethod
    def load(cls, model_dir: Location) -> "BoostedClassifier":
        """Load a classifier written by :meth:`save`."""
        config = BoostingConfig(**json.loads((model_dir / "boosting.json").read_text()))
        return cls(
            Preprocessor.load(model_dir),
            GBTClassificationModel.load((model_dir / "trees").path),
            config,
        )


def with_probability(
    model: GBTClassificationModel, df: DataFrame, output_column: str
) -> DataFrame:
    """Add the probability of label 1 to vectorized rows, omitting MLlib's other prediction columns."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias(output_column)
    )
