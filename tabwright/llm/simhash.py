"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Fingerprints are deduplicated, then bucketed so that every pair within the Hamming distance threshold shares a bucket.
They are compared within each bucket using bit planes and grouped into connected components. No match is missed, and
the full list of pairs is never materialized.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    sequence,
    xxhash64,
)

from tabwright.functions.literals import array_literal
from tabwright.llm.batches import lengths_to_offsets
from tabwright.llm.bit_slices import BITS, unpack_bits, find_pairs_within_radius
from tabwright.llm.corpus import select_id_and_text, select_kept_documents
from tabwright.operators.arrays import Arrays, concatenate, map_arrays, take
from tabwright.operators.joins import Lookup, join_lookup
from tabwright.operators.relational import union_all
from tabwright.runtime import materialize
from tabwright.spatial.components import connected_components, local_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
MAX_BUCKET_SIZE = 32_768
_HASHES_PER_STEP = 2**15


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row.

    See :func:`compute_fingerprints` and :func:`group_fingerprints`.
    """
    return group_fingerprints(
        compute_fingerprints(docs, shingle_words, id_column, text_column), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each component, with all its columns. Duplicate rows are kept only once."""
    grouped = find_near_duplicates(
        docs, shingle_words, max_distance, id_column, text_column
    )
    return select_kept_documents(
        docs,
        grouped.withColumn("kept", col("doc_id") == col("component_id")),
        id_column,
    )


def compute_fingerprints(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Compute each row's SimHash and return (doc_id, fingerprint).

    Each bit is a majority vote over the XXH64 hashes of all shingles, including duplicates; ties resolve to 0.
    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle. Null text or text without words has a fingerprint of zero.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = (
                _compute_simhash(text.as_py(), shingle_words)
                for text in batch["text"].cast(pa.large_binary())
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": np.fromiter(hashes, np.int64),
                }
            )

    return select_id_and_text(docs, id_column, text_column).mapInArrow(
        hash_partition, "doc_id long, fingerprint long"
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Add component_id, the smallest doc_id in the row's connected component, to (doc_id, fingerprint).

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``.
    ``max_bucket_size`` bounds the work per task and does not change the result.
    """
    rows = materialize(fingerprints)
    distinct = materialize(
        rows.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), count("*").alias("n")
        )
    )
    buckets = _assign_buckets(
        distinct.select("fingerprint", "node"), max_distance, max_bucket_size
    )
    components = materialize(
        connected_components(_find_spanning_edges(buckets, max_distance))
    )
    min_nodes = components.groupBy("component").agg(F.min("node").alias("smallest"))
    node_labels = join_lookup(components, min_nodes, ["component"], ["node"]).select(
        "node", "smallest"
    )

    duplicates = distinct.join(node_labels, "node", "left").filter(
        (col("n") > 1) | col("smallest").isNotNull()
    )
    canonical_ids = duplicates.select(
        "fingerprint", coalesce("smallest", "node").alias("leader")
    )
    labelled = join_lookup(rows, canonical_ids, ["fingerprint"], ["doc_id"])
    return labelled.select(
        "doc_id", "fingerprint", coalesce("leader", "doc_id").alias("component_id")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> np.int64:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts, n_hashes = np.zeros(BITS, np.int64), 0
    while len(hash_batch := np.fromiter(islice(hashes, _HASHES_PER_STEP), np.uint64)):
        bit_counts += unpack_bits(hash_batch).sum(axis=0, dtype=np.uint16)
        n_hashes += len(hash_batch)
    return np.packbits(2 * bit_counts > n_hashes, bitorder="little").view(np.int64)[0]


def _assign_buckets(distinct: DataFrame, max_distance: int, max_size: int) -> DataFrame:
    """Replicate (fingerprint, node) into bounded-size buckets so that every pair within ``max_distance`` shares one.

    With the bits split into ``max_distance + 1`` bands, such a pair must match on at least one band. Oversized buckets
    are split the same way on their remaining bits. This terminates because fewer free bits allow fewer fingerprints.
    """
    n_bands = max_distance + 1
    max_size = max(max_size, 2**max_distance)
    df, masks, finalized = distinct.withColumn("band", lit(0)), [0], []
    while True:
        masks = [
            mask | band_mask
            for mask in masks
            for band_mask in _partition_free_bits(mask, n_bands)
        ]
        mask = get(
            array_literal(np.array(masks, np.uint64).view(np.int64).tolist(), "long"),
            "band",
        )
        df = df.withColumn(
            "band",
            explode(sequence(col("band") * n_bands, (col("band") + 1) * n_bands - 1)),
        )
        df = df.withColumn(
            "bucket", xxhash64(mask, col("fingerprint").bitwiseAND(mask))
        )
        oversized_buckets = Lookup.of(
            df.groupBy("bucket").count().filter(col("count") > max_size)
        )
        if not oversized_buckets.rows:
            return union_all(*finalized, df).drop("band")
        joined = join_lookup(df, oversized_buckets, ["bucket"], ["fingerprint"])
        finalized.append(joined.filter(col("count").isNull()).drop("count"))
        df = materialize(joined.filter(col("count").isNotNull()).drop("count"))


def _partition_free_bits(mask: int, n_bands: int) -> list[int]:
    free_bits = [1 << bit for bit in range(BITS) if not mask >> bit & 1]
    return [sum(free_bits[band::n_bands]) for band in range(n_bands)]


def _find_spanning_edges(buckets: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (a, b), at most one per row, with the same connectivity as all matching pairs within buckets."""

    def find_partition_edges(batches: Iterator[Arrays]) -> Iterator[Arrays]:
        for rows in _rebatch_by_bucket(batches):
            _, bucket_sizes = np.unique(rows["bucket"], return_counts=True)
            bucket_ends = np.repeat(lengths_to_offsets(bucket_sizes)[1:], bucket_sizes)
            members = roots = np.empty(0, np.int64)
            for a, b in find_pairs_within_radius(
                rows["fingerprint"], bucket_ends, max_distance
            ):
                if len(a):
                    members, roots = local_components(
                        np.append(members, a), np.append(roots, b)
                    )
            yield take(
                {"a": rows["node"][members], "b": rows["node"][roots]}, members != roots
            )

    return map_arrays(
        buckets.repartition("bucket").sortWithinPartitions("bucket"),
        find_partition_edges,
        "a long, b long",
    )


def _rebatch_by_bucket(batches: Iterator[Arrays]) -> Iterator[Arrays]:
    """Rebatch rows so that no bucket spans two batches. The input must be sorted by bucket."""
    pending = []
    for batch in batches:
        rows = concatenate([*pending, batch])
        last_bucket_start = np.searchsorted(rows["bucket"], rows["bucket"][-1])
        if last_bucket_start:
            yield take(rows, slice(last_bucket_start))
        pending = [take(rows, slice(last_bucket_start, None))]
    yield from pending
