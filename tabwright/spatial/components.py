"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tabwright.operators.arrays import Arrays, concatenate, map_arrays
from tabwright.operators.joins import Lookup, join_lookup
from tabwright.runtime import materialize_with_metrics

MAX_EDGES_PER_TASK = 2_000_000


def connected_components(
    edges_df: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK, level: int = 0
) -> DataFrame:
    """Return (node, component) for the endpoints of edges (a, b). A component's ID is one of its node IDs.

    Each level contracts nodes that share the same lowest-hash neighbour (Lacki, Mirrokni and Wlodarczyk, 2018),
    which shrinks even a path graph by a constant factor, until the remaining edges fit in a single task.
    """
    undirected_df = edges_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    edges_df, edge_count = materialize_with_metrics(
        undirected_df.filter(F.col("a") != F.col("b")).distinct()
    )
    if edge_count <= max_edges_per_task:
        return map_arrays(
            edges_df.coalesce(1),
            _find_partition_components,
            "node bigint, component bigint",
        )

    endpoints_df = edges_df.select(explode(array("a", "b")).alias("node"), "a", "b")
    min_hash_node = least(
        *[
            struct(xxhash64(lit(level), col).alias("hash"), F.col(col).alias("id"))
            for col in "ab"
        ]
    )
    leaders = Lookup.of(
        endpoints_df.groupBy("node").agg(F.min(min_hash_node)["id"].alias("leader"))
    )
    for endpoint, other in ("ab", "ba"):
        joined_df = join_lookup(
            edges_df,
            leaders.select(F.col("node").alias(endpoint), "leader"),
            [endpoint],
            [other],
        )
        edges_df = joined_df.select(F.col("leader").alias(endpoint), other).distinct()
    components_df = connected_components(
        edges_df, max_edges_per_task, level + 1
    ).withColumnRenamed("node", "leader")
    resolved_df = join_lookup(leaders.table, components_df, ["leader"], ["node"])
    return resolved_df.select(
        "node", coalesce("component", "leader").alias("component")
    )


def local_components(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the minimum node ID in each node's component.

    Uses vectorized union-find: link each root to its smallest neighbouring root, then apply path compression.
    """
    nodes, endpoints = np.unique(np.stack([a, b]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def _find_partition_components(batches: Iterator[Arrays]) -> Iterator[Arrays]:
    if edge_batches := list(batches):
        nodes, roots = local_components(**concatenate(edge_batches))
        yield {"node": nodes, "component": roots}
