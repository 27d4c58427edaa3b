import pytest

from tabwright.llm import corpus
from tabwright.runtime import create_small_dataframe
from tests.llm.samples import (
    create_documents_df,
    get_executed_plan,
    collect_sorted_tuples,
)

EDGE_IDS = [
    -(2**63),
    -65,
    -64,
    -63,
    -1,
    0,
    1,
    31,
    32,
    62,
    63,
    64,
    65,
    127,
    2**40,
    2**63 - 1,
]


@pytest.mark.parametrize(
    "broadcast_bytes, join", [(2**20, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
@pytest.mark.parametrize("first", [0, 1])
def test_id_filters_match_exactly_the_listed_ids(
    spark, monkeypatch, broadcast_bytes, join, first
):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", broadcast_bytes)
    rows = [(doc_id, "text") for doc_id in [*EDGE_IDS, None]]
    docs = create_documents_df(spark, rows).withColumnRenamed("doc_id", "the.id.of.row")
    listed_ids = EDGE_IDS[first::2]
    unlisted_ids = EDGE_IDS[1 - first :: 2]
    ids = create_small_dataframe(
        spark,
        [(doc_id,) for doc_id in [*listed_ids, listed_ids[0], 999, None]],
        "id long",
    )
    for filter_fn, expected in (
        (corpus.with_ids, listed_ids),
        (corpus.without_ids, unlisted_ids),
    ):
        filtered_df = filter_fn(docs, ids, "the.id.of.row")
        assert filtered_df.columns == docs.columns and join in get_executed_plan(
            filtered_df
        )
        assert [row[0] for row in collect_sorted_tuples(filtered_df)] == expected


def test_dense_ids_are_compressed_below_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", 40_000)
    filtered_df = corpus.without_ids(
        spark.range(100_000), spark.range(0, 100_000, 2), "id"
    )
    assert "BroadcastHashJoin" in get_executed_plan(filtered_df)
    assert collect_sorted_tuples(filtered_df) == [
        (doc_id,) for doc_id in range(1, 100_000, 2)
    ]
