"""Exact top-k search by integer inner product, using histogram-based radix selection.

Queries are broadcast in fixed-size blocks, so candidates are never shuffled. Each pass scores a block against all
candidates and builds a per-query histogram of the next few score bits within the bin containing the k-th highest
score. A final pass filters on that score. Only counts and about k rows per query and task are shuffled.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    forall,
    lit,
    row_number,
    transform,
    when,
)

from tabwright.functions.columns import as_column, prevent_inlining
from tabwright.llm.batches import compress_arrays, decompress_arrays
from tabwright.llm.corpus import column, identified
from tabwright.runtime import (
    materialize_with_metrics,
    new_scratch_dir,
    create_small_dataframe,
)

QUERIES_PER_BLOCK = 4096
BITS_PER_PASS = 10
_VECTORS_PER_MATRIX = 1024
_QUERIES_PER_STEP = 128
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"

Vectors = tuple[np.ndarray, np.ndarray]


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each component to floor(scale * x). Nulls, non-finite values and 64-bit overflows become null."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(as_column(vector), quantize_component)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    queries_per_block: int = QUERIES_PER_BLOCK,
    bits_per_pass: int = BITS_PER_PASS,
) -> DataFrame:
    """Return up to ``k`` highest-scoring candidates per query as (query_id, rank, vec_id, score).

    Vectors in both DataFrames must be integer arrays. Candidates with the query's own id are excluded, and ties are
    broken by ascending id. Vectors that are null or contain nulls are skipped; shorter vectors are zero-padded.
    Queries are deduplicated, but duplicate candidates are ranked separately. Raises ``OverflowError`` if the vector
    norms are large enough that a score might not fit in 62 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = candidates.sparkSession
    matrices, candidate_norm = materialize_with_metrics(
        _pack_vectors(candidates, id_column, vector_column), F.max("norm")
    )
    distinct_df = queries.select(column(id_column), column(vector_column)).distinct()
    packed_df, query_norm = materialize_with_metrics(
        _pack_vectors(distinct_df, id_column, vector_column), F.max("norm")
    )
    # By Cauchy-Schwarz, the product of the norms bounds every score. The margin covers floating-point rounding.
    score_bits = math.ceil(query_norm * candidate_norm * (1 + 1e-9)).bit_length()
    if score_bits > 62:
        raise OverflowError(
            "The inner products of these vectors may not fit into 64-bit integers."
        )

    scratch_dir = new_scratch_dir(spark)
    create_small_dataframe(spark, [], _RESULT_SCHEMA).write.parquet(scratch_dir)
    for block in _iter_query_blocks(
        (_unpack_vectors(row.vectors) for row in packed_df.toLocalIterator()),
        queries_per_block,
    ):
        search = _BlockSearch(
            matrices, spark.sparkContext.broadcast(block), len(block[0]), k, score_bits
        )
        search.best(search.kth_scores(bits_per_pass)).write.mode("append").parquet(
            scratch_dir
        )
        search.queries.destroy()
    return spark.read.schema(_RESULT_SCHEMA).parquet(scratch_dir)


@dataclass(frozen=True)
class _BlockSearch:
    """Top-k search for one query block over all candidates. Absolute scores are below 2 ** ``score_bits``."""

    matrices: DataFrame
    queries: Broadcast
    n_queries: int
    k: int
    score_bits: int

    def kth_scores(self, bits_per_pass: int) -> np.ndarray:
        """Return each query's k-th highest score, or its lowest if it has fewer than k candidates."""
        low = np.full(self.n_queries, -(2**self.score_bits), np.int64)
        remaining = np.full(self.n_queries, self.k, np.int64)
        higher_bins = (
            Window.partitionBy("query")
            .orderBy(desc("bin"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        for range_bits in range(self.score_bits + 1, 0, -bits_per_pass):
            bin_bits = max(0, range_bits - bits_per_pass)
            bins = (
                self._histograms(low, remaining, range_bits, bin_bits)
                .groupBy("query", "wanted", "bin")
                .sum("n")
            )
            bins = bins.withColumn(
                "above", coalesce(F.sum("sum(n)").over(higher_bins), lit(0))
            )
            kth_bins = (
                bins.filter(col("above") < col("wanted"))
                .groupBy("query")
                .agg(F.min("bin"), F.max("above"))
            )
            query_idx, bin_idx, n_above = (
                np.array(kth_bins.collect(), np.int64).reshape(-1, 3).T
            )
            low[query_idx] += bin_idx << bin_bits
            remaining[query_idx] -= n_above
        return low

    def best(self, thresholds: np.ndarray) -> DataFrame:
        """Rank candidates at or above their query's threshold. Each task first trims ties to k rows per query."""
        queries = self.queries
        k = self.k
        score_bits = self.score_bits

        def select_local_top_k(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            local_top_k = np.empty((3, 0), np.int64)
            for rows, ids, scores, valid_mask in _iter_score_tiles(
                queries.value, batches, score_bits
            ):
                query, candidate = np.nonzero(
                    valid_mask & (scores >= thresholds[rows, None])
                )
                if len(query):
                    matches = np.stack(
                        [
                            queries.value[0][rows][query],
                            ids[candidate],
                            scores[query, candidate],
                        ]
                    )
                    local_top_k = _select_top_k(
                        np.concatenate([local_top_k, matches], axis=1), k
                    )
            yield pa.record_batch(
                list(np.ascontiguousarray(local_top_k)), ["query_id", "vec_id", "score"]
            )

        matches_df = self.matrices.mapInArrow(
            select_local_top_k, "query_id long, vec_id long, score long"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return matches_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)

    def _histograms(
        self, low: np.ndarray, remaining: np.ndarray, range_bits: int, bin_bits: int
    ) -> DataFrame:
        """Compute per-task score histograms.

        Bins below a task's local top ``remaining`` scores cannot contain the global k-th score, so they are pruned
        before the shuffle.
        """
        queries = self.queries
        score_bits = self.score_bits
        n_bins = 2 ** (range_bits - bin_bits)

        def build_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((len(low), n_bins), np.int64)
            for rows, _, scores, valid_mask in _iter_score_tiles(
                queries.value, batches, score_bits
            ):
                bins = (scores - low[rows, None]) >> bin_bits
                flat_idx = (bins + n_bins * np.arange(len(bins))[:, None])[
                    valid_mask & (bins >= 0) & (bins < n_bins)
                ]
                counts[rows] += np.bincount(
                    flat_idx, minlength=len(bins) * n_bins
                ).reshape(-1, n_bins)
            n_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
            query, bins = np.nonzero((counts > 0) & (n_above < remaining[:, None]))
            yield pa.record_batch(
                {
                    "query": query,
                    "wanted": remaining[query],
                    "bin": bins,
                    "n": counts[query, bins],
                }
            )

        return self.matrices.mapInArrow(
            build_histograms, "query long, wanted long, bin long, n long"
        )


def _pack_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Pack valid vectors into small compressed matrices and record the maximum row norm of each."""
    vector = prevent_inlining(column(vector_column).cast("array<long>")).alias("vector")
    rows = identified(df, id_column).select(
        column(id_column).cast("long").alias("id"), vector
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _VECTORS_PER_MATRIX):
                ids, vectors = batch.slice(start, _VECTORS_PER_MATRIX).columns
                lengths = vectors.value_lengths().to_numpy()
                matrix = np.zeros((len(ids), max(1, lengths.max())), np.int64)
                matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
                    vectors.flatten().to_numpy()
                )
                norm = np.linalg.norm(matrix, axis=1).max()
                yield pa.record_batch(
                    {
                        "vectors": [compress_arrays(ids.to_numpy(), matrix.ravel())],
                        "norm": [norm],
                    }
                )

    return rows.filter(forall("vector", lambda x: x.isNotNull())).mapInArrow(
        pack, "vectors binary, norm double"
    )


def _unpack_vectors(packed: bytes) -> Vectors:
    ids, values = decompress_arrays(packed, np.int64, np.int64)
    return ids, values.reshape(len(ids), -1)


def _iter_query_blocks(
    matrices: Iterable[Vectors], block_size: int
) -> Iterator[Vectors]:
    for rows in batched(
        (row for ids, matrix in matrices for row in zip(ids, matrix)), block_size
    ):
        block = np.zeros((len(rows), max(len(vector) for _, vector in rows)), np.int64)
        for block_row, (_, vector) in zip(block, rows):
            block_row[: len(vector)] = vector
        yield np.array([query_id for query_id, _ in rows]), block


def _iter_score_tiles(
    queries: Vectors, batches: Iterable[pa.RecordBatch], score_bits: int
) -> Iterator[tuple]:
    """Yield (query row slice, candidate ids, scores, mask excluding self-matches) for each tile.

    Uses float64 when scores are below 2 ** 53, where it is exact, and int64 otherwise.
    """
    dtype = np.float64 if score_bits <= 53 else np.int64
    query_ids = queries[0]
    query_matrix = queries[1].astype(dtype)
    for packed in (value for batch in batches for value in batch["vectors"]):
        ids, matrix = _unpack_vectors(packed.as_py())
        n_dims = min(matrix.shape[1], query_matrix.shape[1])
        candidates_t = matrix[:, :n_dims].T.astype(dtype)
        for start in range(0, len(query_ids), _QUERIES_PER_STEP):
            rows = slice(start, start + _QUERIES_PER_STEP)
            yield rows, ids, (query_matrix[rows, :n_dims] @ candidates_t).astype(
                np.int64
            ), query_ids[rows, None] != ids


def _select_top_k(matches: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` matches per query. Each column of ``matches`` is a (query, id, score) triple."""
    ordered = matches[:, np.lexsort((matches[1], -matches[2], matches[0]))]
    return ordered[
        :, np.arange(ordered.shape[1]) - np.searchsorted(ordered[0], ordered[0]) < k
    ]
