"""Exact DBSCAN without materializing all neighbour pairs, which grow quadratically with the row count.

1. Deduplicate identical points into weighted points (sites).
2. Within each block, identify core points using only local neighbours and connect them into components.
3. Replicate only the remaining points to nearby blocks to complete their counts. Denser data leaves fewer of them.
4. Probe adjacent blocks with a pilot sample of core points, which is enough to merge a dense region into one component.
5. Replicate each core point only to blocks in range that contain a larger component than its own. Most of a large
   cluster is therefore not replicated, while the smaller of any two adjacent components still finds the connecting edge.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from tabwright.functions.hashing import DEFAULT_SEED, random_fraction
from tabwright.operators.arrays import Arrays, slice_batches, take
from tabwright.operators.joins import Lookup, join_lookup
from tabwright.operators.ranking import add_row_numbers
from tabwright.runtime import materialize, materialize_with_metrics
from tabwright.spatial.components import connected_components
from tabwright.spatial.points import Points, find_nonzero_indices
from tabwright.spatial.tiling import BLOCK_ROWS, Tiling
from tabwright.spatial.tree import Worthwhile

NOISE = -1
PILOT_SAMPLE_FRACTION = 0.125
# Up to this many blocks, replicating every core point to all of them is cheaper than the extra pruning stages.
SMALL_BLOCK_COUNT = 32

_SITE_SCHEMA = "id bigint, point array<double>, weight bigint, block int"
_CORE_COLUMNS = ("id", "point", "component")


@dataclass(frozen=True)
class DensityClusters:
    """DBSCAN results. ``sites`` has one (point, weight, is_core, cluster) row per distinct point."""

    points: Points
    sites: Lookup

    def label_rows(self, output_col: str) -> DataFrame:
        """Return the input rows with their cluster label in ``output_col``."""
        points_df = self.points.frame.withColumn("point", self.points.point())
        clusters = self.sites.select("point", col("cluster").alias(output_col))
        return join_lookup(points_df, clusters, ["point"], self.points.keys).drop(
            "point"
        )

    def sizes(self) -> DataFrame:
        """Return row counts per cluster as (cluster, n, n_core), including noise."""
        core_weight = when(col("is_core"), col("weight")).otherwise(0)
        return self.sites.table.groupBy("cluster").agg(
            F.sum("weight").alias("n"), F.sum(core_weight).alias("n_core")
        )

    def summary(self) -> DataFrame:
        """Return one row with the cluster count, core/border/noise row counts and maximum core rows per cluster."""
        is_clustered = col("cluster") != NOISE
        totals_df = self.sizes().agg(
            count_if(is_clustered).alias("n_clusters"),
            F.sum("n_core").alias("n_core"),
            F.sum(when(is_clustered, col("n") - col("n_core"))).alias("n_border"),
            F.sum(when(~is_clustered, col("n"))).alias("n_noise"),
            F.max("n_core").alias("largest_core"),
        )
        return totals_df.fillna(0)


@dataclass(frozen=True)
class DensityIndex:
    """A spatial index of distinct points with their minimum ID and row count, reusable across DBSCAN parameters."""

    points: Points
    sites: DataFrame
    tiling: Tiling

    @classmethod
    def of(cls, points: Points, block_rows: int = BLOCK_ROWS) -> "DensityIndex":
        distinct_df = (
            points.identified()
            .groupBy("point")
            .agg(F.min("id").alias("id"), F.count("*").alias("weight"))
        )
        sites_df, count = materialize_with_metrics(distinct_df)
        return cls(
            points, sites_df, Tiling.fit(sites_df, count, points.space, block_rows)
        )

    def dbscan(self, eps: float, min_samples: int) -> DensityClusters:
        """Cluster the points. A row is a core point if at least ``min_samples`` rows, itself included, are within ``eps``.

        Clusters are numbered from 0 in order of minimum core point ID. A non-core row gets the lowest cluster label
        among core points within ``eps``, or is labelled noise if there are none.
        """
        local_df = materialize(self._cluster_within_blocks(eps, min_samples))
        recounted_df = materialize(self._recount(local_df, eps, min_samples))
        core_df = local_df.filter("is_core").unionByName(
            recounted_df.filter("is_core").drop("neighbors")
        )

        if self.tiling.blocks > SMALL_BLOCK_COUNT:
            core_df = materialize(self._merge(core_df, self._scouts(core_df), eps))
            core_df = self._merge(core_df, self._challengers(core_df, eps), eps)
        else:
            core_df = self._merge(core_df, self._everyone(core_df, eps), eps)

        min_ids_df = core_df.groupBy("component").agg(F.min("id").alias("lowest"))
        ranked_df = add_row_numbers(min_ids_df, [], ["lowest"], "position")
        clusters_df = ranked_df.select(
            "component", (col("position") - 1).alias("cluster")
        )
        core_df = join_lookup(core_df, clusters_df, ["component"], ["id"])
        columns = ["point", "weight", "is_core", "cluster"]
        non_core_df = _assign_border_points(
            recounted_df.filter(~col("is_core")), core_df
        )
        return DensityClusters(
            self.points,
            Lookup.of(core_df.select(*columns).union(non_core_df.select(*columns))),
        )

    def _cluster_within_blocks(self, eps: float, min_samples: int) -> DataFrame:
        """Compute provisional ``is_core`` and ``component`` values using only neighbours in the same block."""
        space = self.tiling.space

        def cluster_block(block: Arrays) -> Iterator[Arrays]:
            adjacency = space.within(block["point"], block["point"], eps)
            is_core = np.count_nonzero(adjacency, axis=1) >= min_samples
            is_core[~is_core] = adjacency[~is_core] @ block["weight"] >= min_samples
            yield block | {
                "is_core": is_core,
                "component": block["id"][_label_core_components(adjacency, is_core)],
            }

        schema = f"{_SITE_SCHEMA}, is_core boolean, component bigint"
        return self.tiling.each_block(
            self.tiling.place(self.sites), cluster_block, schema
        )

    def _recount(self, local_df: DataFrame, eps: float, min_samples: int) -> DataFrame:
        """Compute the final ``is_core`` flag and a ``neighbors`` list for points not yet known to be core.

        Each block returns at most ``min_samples`` neighbours per point, which is enough to determine core status.
        Points that remain below that threshold have a complete neighbour list.
        """
        tiling, space = self.tiling, self.tiling.space

        def find_neighbors(
            block: Arrays, query_batches: Iterator[Arrays]
        ) -> Iterator[Arrays]:
            for queries in slice_batches(query_batches):
                query_idx, neighbor_idx = find_nonzero_indices(
                    space.within(queries["point"], block["point"], eps)
                )
                within_limit = (
                    np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
                    < min_samples
                )
                matches = take(block, neighbor_idx[within_limit])
                yield {
                    "id": queries["id"][query_idx[within_limit]],
                    "neighbor": matches["id"],
                    "rows": matches["weight"],
                }

        candidates_df = local_df.filter(~col("is_core")).drop("is_core")
        queries_df = tiling.visit(
            candidates_df.drop("component").withColumn("radius", lit(eps))
        ).drop("radius")
        pairs_df = tiling.meet(
            local_df,
            queries_df,
            find_neighbors,
            "id bigint, neighbor bigint, rows bigint",
        )
        core_status_df = pairs_df.groupBy("id").agg(
            (F.sum("rows") >= min_samples).alias("is_core"),
            F.slice(collect_list("neighbor"), 1, min_samples).alias("neighbors"),
        )
        return candidates_df.join(core_status_df, "id")

    def _everyone(self, core_df: DataFrame, eps: float) -> DataFrame:
        """Replicate each core point to the blocks within ``eps`` whose ID is at least that of its own block."""
        queries_df = core_df.select(
            *_CORE_COLUMNS, col("block").alias("home"), lit(eps).alias("radius")
        )
        return (
            self.tiling.visit(queries_df)
            .filter(col("block") >= col("home"))
            .drop("home", "radius")
        )

    def _scouts(self, core_df: DataFrame) -> DataFrame:
        """Sample the core points and route each sampled point to an adjacent block."""
        is_sampled = (
            random_fraction(["id"], DEFAULT_SEED, "scouts") < PILOT_SAMPLE_FRACTION
        )
        return self.tiling.stray(core_df.filter(is_sampled).select(*_CORE_COLUMNS))

    def _challengers(self, core_df: DataFrame, eps: float) -> DataFrame:
        """Replicate each core point to tiles within ``eps`` that contain a larger component, breaking ties by ID."""
        tiling = self.tiling
        block_counts_df = materialize(core_df.groupBy("block", "component").count())
        sizes_df = block_counts_df.groupBy("component").agg(
            F.sum("count").alias("size")
        )
        with_sizes_df = join_lookup(block_counts_df, sizes_df, ["component"], ["block"])
        largest = F.max(struct("size", "component")).alias("largest")
        tile_maxima = (
            tiling.with_tile(with_sizes_df).groupBy("tile").agg(largest).collect()
        )

        ranks = {
            component: rank
            for rank, (_, component) in enumerate(
                sorted({row.largest for row in tile_maxima}), 1
            )
        }
        subtree_max_rank = tiling.tree.highest_below(
            {row.tile: ranks[row.largest.component] for row in tile_maxima}
        )

        def build_rank_filter(batch: Arrays) -> Worthwhile:
            components, inverse = np.unique(batch["component"], return_inverse=True)
            query_ranks = np.array(
                [ranks.get(component, 0) for component in components.tolist()]
            )[inverse]
            return lambda rows, nodes: subtree_max_rank[nodes] > query_ranks[rows]

        return tiling.visit(
            core_df.select(*_CORE_COLUMNS, lit(eps).alias("radius")), build_rank_filter
        ).drop("radius")

    def _merge(
        self, core_df: DataFrame, queries_df: DataFrame, eps: float
    ) -> DataFrame:
        """Relabel core points, merging components wherever a query point is within ``eps`` of a core point."""
        space = self.tiling.space

        def find_edges(
            block: Arrays, query_batches: Iterator[Arrays]
        ) -> Iterator[Arrays]:
            sorted_block = take(block, np.argsort(block["component"]))
            components, offsets = np.unique(
                sorted_block["component"], return_index=True
            )
            for queries in slice_batches(query_batches):
                adjacency = space.within(queries["point"], sorted_block["point"], eps)
                query_idx, component_idx = find_nonzero_indices(
                    np.logical_or.reduceat(adjacency, offsets, axis=1)
                )
                a, b = np.unique(
                    [queries["component"][query_idx], components[component_idx]], axis=1
                )
                yield {"a": a, "b": b}

        edges_df = self.tiling.meet(
            core_df, queries_df, find_edges, "a bigint, b bigint"
        )
        mapping_df = connected_components(edges_df).toDF("component", "merged")
        merged_df = join_lookup(core_df, mapping_df, ["component"], ["id"])
        return merged_df.withColumn("component", coalesce("merged", "component")).drop(
            "merged"
        )


def _assign_border_points(non_core_df: DataFrame, core_df: DataFrame) -> DataFrame:
    """Assign each non-core point the lowest cluster label among its core neighbours, or noise if it has none."""
    pairs_df = non_core_df.select("id", explode("neighbors").alias("neighbor"))
    core_neighbors_df = pairs_df.join(
        core_df.select(col("id").alias("neighbor"), "cluster"), "neighbor"
    )
    labels_df = core_neighbors_df.groupBy("id").agg(F.min("cluster").alias("cluster"))
    return non_core_df.join(labels_df, "id", "left").fillna({"cluster": NOISE})


def _label_core_components(adjacency: np.ndarray, is_core: np.ndarray) -> np.ndarray:
    """Label each core point with the first row index in its component, using BFS. Other rows keep their own index."""
    labels = np.arange(len(adjacency))
    unvisited = is_core.copy()
    while unvisited.any():
        seed = unvisited.argmax()
        frontier = np.array([seed])
        while len(frontier):
            labels[frontier], unvisited[frontier] = seed, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels
