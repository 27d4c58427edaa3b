"""Exact deduplication. Quotient filters find duplicate fingerprints, and only those texts are compared."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2, xxhash64

from tabwright.llm.batches import lengths_to_offsets
from tabwright.llm.corpus import column, identified, select_kept_documents, with_ids
from tabwright.llm.quotient_filter import QuotientFilter
from tabwright.operators.joins import join_lookup
from tabwright.runtime import materialize, materialize_with_metrics, compute_task_count

FINGERPRINTS_PER_FILTER = 1_000_000


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    fingerprint_bits: int = 64,
) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, text_sha256) per row, keeping the largest id for each text.

    Texts are compared byte by byte, and null equals empty. Repeated rows each count towards group_size and share
    their id's kept flag. Lowering ``fingerprint_bits`` causes more text comparisons but does not change the result.
    """
    text = coalesce(column(text_column), lit("")).cast("binary")
    texts = identified(docs, id_column).select(
        column(id_column).cast("long").alias("doc_id"), text.alias("text")
    )
    fingerprint = (
        xxhash64("text")
        .bitwiseAND(-(2 ** (64 - fingerprint_bits)))
        .alias("fingerprint")
    )
    digest = sha2("text", 256).alias("text_sha256")

    digests, n_rows = materialize_with_metrics(
        texts.select("doc_id", fingerprint, digest)
    )
    with_counts = join_lookup(
        digests,
        find_duplicate_fingerprints(digests, n_rows),
        ["fingerprint"],
        ["doc_id"],
    )
    is_candidate = col("occurrences").isNotNull()
    unique_docs = with_counts.filter(~is_candidate).withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )

    candidates = materialize(
        with_ids(texts, with_counts.filter(is_candidate).select("doc_id")).select(
            "*", fingerprint
        )
    )
    groups = candidates.groupBy("fingerprint", "text").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size"), digest
    )
    verified_docs = join_lookup(candidates, groups, ["fingerprint", "text"], ["doc_id"])

    columns = [
        "doc_id",
        "keep_id",
        "group_size",
        (col("doc_id") == col("keep_id")).alias("kept"),
        "text_sha256",
    ]
    return unique_docs.select(*columns).union(verified_docs.select(*columns))


def drop_exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all their columns and one row per id."""
    return select_kept_documents(
        docs, find_exact_duplicates(docs, id_column, text_column), id_column
    )


def find_duplicate_fingerprints(
    df: DataFrame, n_rows: int, per_filter: int = FINGERPRINTS_PER_FILTER
) -> DataFrame:
    """Return (fingerprint, occurrences) for duplicate fingerprints in a materialized DataFrame of ``n_rows`` rows.

    Each partition builds a filter for every shard of the fingerprint space, and a shard's filters are merged in one
    task. A shard holds at most about ``per_filter`` entries, and all duplicates of a text share a single slot.
    """
    n_shards = compute_task_count(df.sparkSession, n_rows, most=per_filter)

    def build_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fingerprints in _coalesce_batches(batches, per_filter):
            shard_ids = (fingerprints % n_shards).astype(np.int64)
            by_shard = fingerprints[np.argsort(shard_ids)]
            distinct_shards, sizes = np.unique(shard_ids, return_counts=True)
            filters = [
                QuotientFilter.of(by_shard[start:stop]).to_bytes()
                for start, stop in pairwise(lengths_to_offsets(sizes))
            ]
            yield pa.record_batch(
                {"shard": distinct_shards, "filter": pa.array(filters, pa.binary())}
            )

    def merge_filters(shard: pa.Table) -> pa.Table:
        merged = QuotientFilter.merge(
            QuotientFilter.from_bytes(serialized.as_py())
            for serialized in shard["filter"]
        )
        fingerprints, counts = merged.entries()
        return pa.table(
            {"fingerprint": fingerprints.view(np.int64), "occurrences": counts}
        ).filter(counts > 1)

    filters = (
        df.select("fingerprint")
        .coalesce(n_shards)
        .mapInArrow(build_filters, "shard long, filter binary")
    )
    return filters.groupBy("shard").applyInArrow(
        merge_filters, "fingerprint long, occurrences long"
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[np.ndarray]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy().view(np.uint64))
        n_rows += batch.num_rows
        if n_rows >= target_rows:
            yield np.concatenate(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield np.concatenate(buffer)
