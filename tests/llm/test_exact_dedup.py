from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when, xxhash64

from tabwright.llm import corpus, jobs, jobs_sql
from tabwright.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_duplicate_fingerprints,
)
from tabwright.llm.quotient_filter import QuotientFilter
from tests.llm.samples import create_documents_df, sha256, collect_sorted_tuples

FINGERPRINTS = (
    st.integers(0, 2**64 - 1) | st.integers(0, 20) | st.integers(2**64 - 20, 2**64 - 1)
)


def brute_force_dedup(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return sorted(
        (i, max(ids), len(ids), i == max(ids), sha256(text))
        for text, ids in groups.items()
        for i in ids
    )


@settings(deadline=None)
@given(st.lists(st.lists(FINGERPRINTS, max_size=60), min_size=1, max_size=5))
def test_quotient_filters_of_any_size_merge_losslessly(partitions):
    serialized = [
        QuotientFilter.of(np.array(partition, np.uint64)).to_bytes()
        for partition in partitions
    ]
    fingerprints, counts = QuotientFilter.merge(
        map(QuotientFilter.from_bytes, serialized)
    ).entries()
    assert list(zip(fingerprints.tolist(), counts.tolist())) == sorted(
        Counter(sum(partitions, [])).items()
    )


def test_finds_duplicate_fingerprints_across_partitions_and_shards(spark):
    value = when(col("id") % 3 == 0, -1).otherwise(col("id") % 2000)
    fingerprints_df = spark.range(0, 3000, 1, 7).select(
        xxhash64(value).alias("fingerprint")
    )
    expected_df = fingerprints_df.groupBy("fingerprint").count().filter("count > 1")
    assert collect_sorted_tuples(
        find_duplicate_fingerprints(fingerprints_df, 3000, per_filter=500)
    ) == collect_sorted_tuples(expected_df)


def test_job_matches_reference_sql(spark, tables):
    connection = duckdb.connect()
    connection.read_parquet(f"{tables}/documents.parquet").create_view("documents")
    assert collect_sorted_tuples(jobs.document_exact_copies(spark, tables)) == sorted(
        connection.sql(jobs_sql.EXACT_DUPLICATES_SQL).fetchall()
    )


@pytest.mark.parametrize("fingerprint_bits", [64, 2])
def test_dedup_is_byte_exact_despite_fingerprint_collisions(
    spark, odd_rows, fingerprint_bits
):
    similar_texts = ["one ", "One", "é", "e\u0301", odd_rows[-2][1], *["hot"] * 40]
    rows = [*odd_rows, *enumerate(similar_texts, start=100)]
    docs = create_documents_df(spark, [*rows, (None, "one")])
    assert collect_sorted_tuples(
        find_exact_duplicates(docs, fingerprint_bits=fingerprint_bits)
    ) == brute_force_dedup(rows)


@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_drop_exact_duplicates_keeps_max_id_and_all_columns(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (2, "b"),
        (3, "a"),
        (4, None),
        (0, ""),
        (None, "c"),
    ]
    docs = create_documents_df(spark, rows).withColumnRenamed("doc_id", "my.id")
    deduplicated_df = drop_exact_duplicates(docs, id_column="my.id")
    assert deduplicated_df.columns == docs.columns
    assert [row[:2] for row in collect_sorted_tuples(deduplicated_df)] == [
        (2, "b"),
        (3, "a"),
        (4, None),
    ]


def test_empty_input_returns_no_duplicates(no_docs):
    assert find_exact_duplicates(no_docs).collect() == []
