"""Split gains for boosted models, measured as the reduction in training log loss.

MLlib only records each split's variance reduction on its tree's targets, which are labels for the first tree
and gradients for the rest. This module traverses the trees again with the training rows to sum the actual loss.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabwright.operators.arrays import PackedRows


def split_gains(
    nodes: pd.DataFrame, tree_weights: Sequence[float], df: DataFrame
) -> pd.DataFrame:
    """Compute (feature, gain) over the vectorized ``df`` for each split in ``nodes``.

    ``nodes`` comes from :func:`training.read_tree_nodes`. A row's margin at a node is its margin from the earlier
    trees plus the node's weighted mean. A split's gain is the loss at its node minus the loss at its children.
    """
    nodes = nodes.sort_values(["tree", "node"], ignore_index=True)
    is_split = nodes.feature.notna()
    feature_indices, column = np.unique(
        nodes.position.where(is_split, 0).astype(int), return_inverse=True
    )
    roots = np.flatnonzero(nodes.node == 0)
    children = [
        roots[nodes.tree] + nodes[side].fillna(nodes.node).to_numpy(int)
        for side in ("left", "right")
    ]
    values = nodes["mean"].to_numpy() * np.array(tree_weights)[nodes.tree]
    thresholds = nodes.threshold.to_numpy(float)

    sliced_df = VectorSlicer(
        inputCol="features", outputCol="used", indices=feature_indices.tolist()
    ).transform(df)
    columns = ["label", *[col("used")[i] for i in range(len(feature_indices))]]
    packed = PackedRows.of(
        sliced_df.withColumn("used", vector_to_array("used")), columns
    )
    gains = packed.sum(
        partial(
            _loss_reductions,
            roots,
            column,
            thresholds,
            np.column_stack(children),
            values,
        )
    )
    return nodes.assign(gain=gains).loc[is_split, ["feature", "gain"]]


def _loss_reductions(
    roots: np.ndarray,
    column: np.ndarray,
    thresholds: np.ndarray,
    children: np.ndarray,
    values: np.ndarray,
    matrix: np.ndarray,
) -> np.ndarray:
    """Compute each node's log loss reduction over a matrix of (label, features) rows.

    A leaf is encoded as its own child, and the log odds are twice the margin.
    """
    label_factor = 2 - 4 * matrix[:, 0]
    features = matrix[:, 1:]
    row_ids = np.arange(len(matrix))
    gains = np.zeros(len(values))
    margin = np.zeros(len(matrix))
    for root in roots:
        nodes = np.full(len(matrix), root)
        loss = np.logaddexp(0, label_factor * (margin + values[nodes]))
        while not np.array_equal(
            nodes,
            next_nodes := children[
                nodes,
                (features[row_ids, column[nodes]] > thresholds[nodes]).astype(int),
            ],
        ):
            next_loss = np.logaddexp(0, label_factor * (margin + values[next_nodes]))
            gains += np.bincount(nodes, loss - next_loss, len(values))
            nodes, loss = next_nodes, next_loss
        margin += values[nodes]
    return gains
