"""Shallow, class-balanced decision trees for a binary label, returned as interpretable node tables."""

from collections.abc import Iterator, Sequence

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, Row

from tabwright.functions.hashing import DEFAULT_SEED
from tabwright.functions.literals import map_lookup
from tabwright.models.training import TrainingSet, read_tree_nodes
from tabwright.operators.sampling import count_rows_per_class
from tabwright.operators.scaling import ColumnScaling
from tabwright.runtime import collect_bounded, create_small_dataframe

# Passed as maxBins. MLlib samples maxBins^2 rows to compute the split thresholds.
CANDIDATE_THRESHOLDS = 512
NODE_SCHEMA = (
    "max_depth int, node_id int, feature string, threshold double, n_rows bigint, "
    "weight_0 double, weight_1 double, gini double, predicted int"
)


def fit_balanced_trees(
    train: TrainingSet, depths: Sequence[int] = (2, 3, 4), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit one class-balanced Gini tree per depth and return their nodes.

    Node n routes rows at or below its unscaled threshold to node 2n and the rest to node 2n + 1.

    A shallower greedy tree is a truncation of a deeper one, so only the deepest is trained. It is trained as a
    regression on the label, whose variance is half the Gini impurity. MLlib's classifier would merge sibling
    leaves that predict the same class, and those splits are needed to interpret the tree.
    """
    spark = train.rows.sparkSession
    class_counts = count_rows_per_class(train.rows, "label")
    estimator = DecisionTreeRegressor(
        maxDepth=max(depths),
        maxBins=CANDIDATE_THRESHOLDS,
        minInfoGain=1e-12,
        weightCol="weight",
        seed=seed,
    )
    class_weights = {
        label: train.n / len(class_counts) / count
        for label, count in class_counts.items()
    }
    model = estimator.fit(
        train.rows.withColumn(
            "weight", map_lookup(train.rows["label"], class_weights, "double")
        )
    )
    node_rows = collect_bounded(
        read_tree_nodes(spark, model, train.preprocessor),
        2 ** (max(depths) + 1),
        "tree nodes",
    )
    nodes = {node.node: node for node in node_rows}

    def flatten_tree(node: Row, node_id: int, remaining_depth: int) -> Iterator[tuple]:
        # Recover integer row counts first so that equally weighted classes tie exactly.
        n_positive = round(
            node.mean
            * node.weight
            * class_counts.get(1, 0)
            * len(class_counts)
            / train.n
        )
        weight_0 = (node.n_rows - n_positive) / class_counts.get(0, 1) * train.n / 2
        weight_1 = n_positive / class_counts.get(1, 1) * train.n / 2
        gini = 2 * weight_0 * weight_1 / (weight_0 + weight_1) ** 2
        node_stats = (node.n_rows, weight_0, weight_1, gini, int(weight_1 > weight_0))
        if node.feature is None or not remaining_depth:
            yield node_id, None, None, *node_stats
            return
        scaling = train.preprocessor.scaler.columns.get(node.feature, ColumnScaling())
        yield node_id, node.feature, node.threshold * scaling.scale + scaling.centre, *node_stats
        yield from flatten_tree(nodes[node.left], 2 * node_id, remaining_depth - 1)
        yield from flatten_tree(nodes[node.right], 2 * node_id + 1, remaining_depth - 1)

    return create_small_dataframe(
        spark,
        [(depth, *row) for depth in depths for row in flatten_tree(nodes[0], 1, depth)],
        NODE_SCHEMA,
    )
