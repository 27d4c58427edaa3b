"""Tests for scans, joins and windows on skewed data, covering code paths normally reached only by large tables."""

from itertools import accumulate, groupby, product

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tabwright.operators import joins
from tabwright.operators.audit import flag_suspect_labels, label_agreement, label_votes
from tabwright.operators.joins import join_lookup, salted_join
from tabwright.operators.ranking import add_running_totals
from tabwright.operators.relational import filter_complete_rows
from tabwright.runtime import create_small_dataframe
from tabwright.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    collect_as_pandas,
    get_physical_plan,
    to_tuples,
)


def test_filter_complete_rows_pushes_down_predicates(spark, tiny_tables):
    plan = get_physical_plan(
        filter_complete_rows(
            read_table(spark, tiny_tables, "ship_passengers"), ["age"]
        ).select("fare")
    )
    assert (
        "PushedFilters: [IsNotNull(age), GreaterThanOrEqual(age" in plan
        and "full_name" not in plan
    )


@pytest.mark.parametrize("by", [["group"], []])
def test_running_totals_across_partitions(spark, by):
    rows = [
        (
            "hot" if i % 3 == 0 else None if i % 3 == 1 else f"g{i % 200}",
            i % 7,
            f"é{i}",
            i,
        )
        for i in range(3000)
    ]
    df = create_small_dataframe(
        spark, rows, "group string, score int, name string, amount bigint"
    ).repartition(5)
    totals_df = add_running_totals(
        df, by, [-col("score"), "name"], {"sum": col("amount")}, min_rows_per_slice=100
    )
    assert (
        "BroadcastHashJoin" in get_physical_plan(totals_df)
        or spark.sparkContext.defaultParallelism == 1
    )

    def get_group_key(row: tuple) -> str:
        return str(row[0]) if by else ""

    expected = []
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: (get_group_key(row), -row[1], row[2])),
        get_group_key,
    ):
        group_rows = list(group_rows)
        running_totals = list(accumulate(row[3] for row in group_rows))
        expected += [
            (*row, running_total, running_totals[-1])
            for row, running_total in zip(group_rows, running_totals)
        ]
    assert_same_rows(totals_df, expected)


def test_salted_join_salts_hot_keys_and_preserves_all_matches(spark):
    left_df = spark.range(900).selectExpr(
        "id AS a", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key"
    )
    right_df = spark.range(150).selectExpr(
        "id AS b", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key"
    )
    joined_df = salted_join(
        left_df, right_df, ["key"], ["a"], ["b"], min_rows_per_salt=10
    )
    assert "_salt0" in get_physical_plan(joined_df) and "_salt1" in get_physical_plan(
        joined_df
    )
    pairs = product(to_tuples(left_df), to_tuples(right_df))
    assert_same_rows(
        joined_df,
        [
            (a, left_key, b)
            for (a, left_key), (b, right_key) in pairs
            if left_key == right_key
        ],
    )


def test_salt_counts_scale_with_rows_per_task_without_upper_bound(spark):
    hot_key_df = spark.range(60_000).select(lit(1).alias("_key_hash"))
    assert to_tuples(joins._shares([hot_key_df], min_rows=1, max_rows=10)) == [
        (1, 6000, 1)
    ]
    assert to_tuples(
        joins._shares([hot_key_df, hot_key_df], min_rows=1, max_rows=10_000)
    ) == [(1, 600, 600)]


def test_partition_count_scales_with_rows_per_task(spark):
    totals_df = add_running_totals(
        spark.range(4000), [], ["id"], {"n": lit(1)}, max_rows_per_slice=100
    )
    partition_sizes = collect_as_pandas(
        totals_df.groupBy(spark_partition_id()).count()
    )["count"]
    assert (
        len(partition_sizes) == 40
        and partition_sizes.max() < 200
        and totals_df.filter("n_running <> id + 1").isEmpty()
    )


def test_salted_join_salts_key_with_small_inputs_but_high_fanout(spark):
    left_df, right_df = (
        spark.range(1000).select(col("id").alias(name), lit("same").alias("key"))
        for name in "ab"
    )
    joined_df = salted_join(left_df, right_df, ["key"], ["a"], ["b"])
    assert "_salt" in get_physical_plan(joined_df) and joined_df.count() == 1000 * 1000


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_join_lookup_broadcasts_only_below_size_threshold(spark, broadcast_bytes):
    df = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, NULL, id % 10) AS key")
    lookup_df = create_small_dataframe(
        spark, [(None, "none"), (1, "one"), (77, "unused")], "key bigint, name string"
    )
    joined_df = join_lookup(
        df, lookup_df, ["key"], ["id"], broadcast_bytes=broadcast_bytes
    )
    assert ("BroadcastHashJoin" if broadcast_bytes else "_salt0") in get_physical_plan(
        joined_df
    )
    assert dict(to_tuples(joined_df.groupBy("name").count())) == {
        "none": 30_000,
        "one": 6000,
        None: 54_000,
    }


def test_majority_vote_breaks_ties_by_larger_label(spark):
    df = create_small_dataframe(
        spark, [(1, 0, 0), (2, 0, 1), (3, 1, 1)], "id int, cluster int, label int"
    )
    votes_df = label_votes(df, "cluster", "label")
    assert to_tuples(
        flag_suspect_labels(df, ["id"], votes_df, "cluster", "label").filter("suspect")
    ) == [(1, 0, 0, 1, 0.5, True)]
    assert_same_rows(
        label_agreement(votes_df, "label"), [(0, 1, 0, 0.0), (1, 2, 2, 100.0)]
    )
