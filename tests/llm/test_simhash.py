import re

import numpy as np
import pytest
import xxhash

from tabwright.llm import jobs
from tabwright.llm.bit_slices import find_pairs_within_radius
from tabwright.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicates,
)
from tabwright.runtime import create_small_dataframe
from tests.llm.samples import create_documents_df, collect_sorted_tuples


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_components(
    ids: list[int], fingerprints: list[int], radius: int
) -> list[int]:
    values = np.array(fingerprints, np.uint64)
    labels = np.array(ids)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= radius
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, labels.max()).min(axis=1)
    ):
        labels = min_labels
    return labels.tolist()


def generate_fingerprint_chains(n: int, seed: int) -> np.ndarray:
    """Generate chains and clusters of fingerprints, each within Hamming distance 4 of an earlier one."""
    rng = np.random.default_rng(seed)
    fingerprints = [0xF0F0_1234_ABCD_0001]
    while len(fingerprints) < n:
        bits_to_flip = rng.choice(64, rng.integers(0, 5), replace=False)
        fingerprints.append(
            fingerprints[rng.integers(len(fingerprints))]
            ^ sum(1 << int(bit) for bit in bits_to_flip)
        )
    return np.array(fingerprints, np.uint64)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_pair_search_matches_brute_force(radius):
    fingerprints = generate_fingerprint_chains(400, radius)
    bucket_sizes = [1, 63, 64, 65, 2, 205]
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    actual = sorted(
        pair
        for a, b in find_pairs_within_radius(fingerprints, bucket_ends, radius)
        for pair in zip(a.tolist(), b.tolist())
    )
    pairs_within_radius = np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    ).tolist()
    assert actual == [(i, j) for i, j in pairs_within_radius if i < j < bucket_ends[i]]


@pytest.mark.parametrize("max_bucket_size", [10_000, 60])
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, max_bucket_size
):
    fingerprints = generate_fingerprint_chains(900, 5)
    ids = np.random.default_rng(6).permutation(900).tolist()
    fingerprints_df = create_small_dataframe(
        spark,
        zip(ids, fingerprints.view(np.int64).tolist()),
        "doc_id long, fingerprint long",
    )
    components_df = group_fingerprints(
        fingerprints_df.repartition(3), 2, max_bucket_size
    ).select("doc_id", "component_id")
    assert collect_sorted_tuples(components_df) == sorted(
        zip(ids, reference_components(ids, fingerprints.tolist(), 2))
    )


def test_job_matches_brute_force(spark, tables, sample_texts):
    ids = list(sample_texts)
    fingerprints = [reference_fingerprint(text) for text in sample_texts.values()]
    expected = zip(
        ids,
        (f"{value:016x}" for value in fingerprints),
        reference_components(ids, fingerprints, 2),
    )
    assert collect_sorted_tuples(
        jobs.document_near_duplicates(spark, tables)
    ) == sorted(expected)


def test_edge_case_texts_match_brute_force(odd_docs, odd_rows):
    ids = [doc_id for doc_id, _ in odd_rows]
    fingerprints = [reference_fingerprint(text) for _, text in odd_rows]
    actual = [
        (doc_id, value % 2**64, component)
        for doc_id, value, component in collect_sorted_tuples(
            find_near_duplicates(odd_docs)
        )
    ]
    assert actual == sorted(
        zip(ids, fingerprints, reference_components(ids, fingerprints, 2))
    )


def test_drop_near_duplicates_keeps_one_document_per_component(spark, no_docs):
    text = " ".join(f"word{i}" for i in range(5000))
    docs = create_documents_df(
        spark,
        [(3, text), (2, text.upper() + " more"), *[(9, "something else entirely")] * 2],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and collect_sorted_tuples(
        deduplicated_df.select("doc_id")
    ) == [(2,), (9,)]
    assert drop_near_duplicates(no_docs).collect() == []
