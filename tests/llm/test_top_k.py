import math

import duckdb
import numpy as np
import pytest

from tabwright.llm import jobs, jobs_sql
from tabwright.llm.top_k import quantize, top_k
from tabwright.runtime import create_small_dataframe
from tests.llm.samples import collect_sorted_tuples, with_clashing_columns


def vectors(spark, rows):
    return with_clashing_columns(
        create_small_dataframe(
            spark, rows, "vec_id long, vector array<long>"
        ).repartition(3)
    )


def brute_force_top_k(queries, candidates, k: int) -> list[tuple]:
    valid_candidates = [
        (i, vector)
        for i, vector in candidates
        if None not in (i, vector) and None not in vector
    ]
    matches = []
    for query_id, query in dict(
        row for row in queries if row in valid_candidates
    ).items():
        scored = sorted(
            (-sum(a * b for a, b in zip(query, candidate)), i)
            for i, candidate in valid_candidates
            if i != query_id
        )
        matches += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(scored[:k], 1)
        ]
    return sorted(matches)


def test_job_matches_reference_sql(spark, tables):
    connection = duckdb.connect()
    connection.read_parquet(f"{tables}/embeddings.parquet").create_view("embeddings")
    assert collect_sorted_tuples(jobs.embedding_top_matches(spark, tables)) == sorted(
        connection.sql(jobs_sql.TOP_MATCHES_SQL).fetchall()
    )


def test_handles_ties_duplicates_and_edge_case_vectors_across_blocks_and_passes(spark):
    rows = list(enumerate(np.random.default_rng(2).integers(-2, 3, (150, 3)).tolist()))
    rows += [(200 + i, [2, 2, 1]) for i in range(70)]
    rows += [
        (300, None),
        (310, [1, None, 2]),
        (320, []),
        (330, [5]),
        (340, [0, 0, 0]),
        (None, [9, 9, 9]),
        rows[10],
    ]
    queries = [row for row in rows if (row[0] or 0) % 10 == 0]
    matches_df = top_k(
        vectors(spark, queries),
        vectors(spark, rows),
        5,
        queries_per_block=16,
        bits_per_pass=2,
    )
    assert collect_sorted_tuples(matches_df) == brute_force_top_k(queries, rows, 5)


def test_fewer_candidates_than_k_with_scores_beyond_double_precision(spark):
    rows = [(0, [2**28, 1]), (1, [2**28, 1]), (2, [2**28, 2]), (3, [-(2**28), 0])]
    assert collect_sorted_tuples(
        top_k(vectors(spark, rows[:1]), vectors(spark, rows), 5)
    ) == brute_force_top_k(rows[:1], rows, 5)


def test_returns_no_rows_without_eligible_candidates(spark):
    single_df = vectors(spark, [(0, [1, 2])])
    empty_df = vectors(spark, [])
    assert (
        top_k(single_df, single_df, 5).collect()
        == top_k(single_df, empty_df, 5).collect()
        == top_k(empty_df, empty_df, 5).collect()
        == []
    )


def test_raises_when_scores_could_overflow(spark):
    overflow_df = vectors(spark, [(0, [2**40]), (1, [2**40])])
    with pytest.raises(OverflowError):
        top_k(overflow_df, overflow_df, 1)


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    rows = [(1, [0.5, -0.001, 0.0039]), (2, [math.nan, -math.inf, None]), (3, None)]
    embeddings_df = create_small_dataframe(
        spark, rows, "id long, embedding array<float>"
    )
    assert collect_sorted_tuples(embeddings_df.select("id", quantize("embedding"))) == [
        (1, [128, -1, 0]),
        (2, [None] * 3),
        (3, None),
    ]
