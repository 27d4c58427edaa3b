"""Tests that splits, folds and samples have exact sizes and are independent of partitioning."""

from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from tabwright.operators.sampling import (
    allocate_class_counts,
    build_undersampling_mask,
    assign_folds,
    sample_per_group,
    stratified_split,
    three_way_split,
    add_balanced_weights,
)
from tabwright.plans import panel, passengers
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_as_pandas,
    get_physical_plan,
    read_input,
    read_output,
    to_tuples,
)


def count_split_sizes(df) -> tuple[int, int, int]:
    counts = dict(to_tuples(df.groupBy("split").count()))
    return tuple(counts.get(name, 0) for name in ("train", "valid", "test"))


@pytest.mark.parametrize(
    ("n", "sizes"),
    [
        (0, (0, 0, 0)),
        (1, (0, 0, 1)),
        (15, (9, 3, 3)),
        (2207, (1324, 441, 442)),
        (1_000_001, (600_000, 200_000, 200_001)),
    ],
)
def test_three_way_split_has_exact_sizes_without_shuffle(spark, n, sizes):
    split_df = three_way_split(spark.range(n), ["id"])
    assert count_split_sizes(split_df) == sizes and "Exchange" not in get_physical_plan(
        split_df
    )


def test_split_assignment_depends_on_seed_not_partitioning(spark):
    df = spark.range(500).selectExpr("id div 20 AS a", "id % 20 AS b")
    split_df = three_way_split(df, ["a", "b"], valid=0.1, test=0.3)
    assert count_split_sizes(split_df) == (300, 50, 150)
    assert_same_rows(
        three_way_split(df.repartition(7), ["a", "b"], valid=0.1, test=0.3), split_df
    )
    assert set(
        to_tuples(three_way_split(df, ["a", "b"], valid=0.1, test=0.3, seed=1))
    ) != set(to_tuples(split_df))


def test_split_rejects_fractions_that_leave_no_training_rows(spark):
    with pytest.raises(ValueError, match="training"):
        three_way_split(spark.range(5), ["id"], valid=0.5, test=0.5)


def test_stratified_split_sizes_with_tied_remainders(spark):
    split_df = stratified_split(
        spark.range(80).selectExpr("id", "int(id < 38) AS label"), ["id"], "label"
    )
    assert count_split_sizes(split_df) == (48, 16, 16) and count_split_sizes(
        split_df.filter("label = 1")
    ) == (23, 7, 8)


@settings(database=None)
@given(st.lists(st.integers(0, 50), min_size=1, max_size=6), st.fractions(0, 1))
def test_class_allocation_is_proportional_and_sums_to_target(sizes, fraction):
    quotas = allocate_class_counts(dict(enumerate(sizes)), fraction)
    total = sum(quotas.values())
    assert total == -(-fraction * sum(sizes) // 1)
    assert all(
        abs(quotas[label] - Fraction(total * n, max(1, sum(sizes)))) < 1
        for label, n in enumerate(sizes)
    )


def test_undersampling_balances_string_labels(spark):
    df = spark.range(1330).selectExpr(
        "id",
        "CASE WHEN id < 132 THEN 'a' WHEN id < 625 THEN 'b' WHEN id < 1324 THEN 'c' END AS name",
    )
    sampled_df = df.filter(build_undersampling_mask(df, ["id"], "name"))
    assert dict(to_tuples(sampled_df.groupBy("name").count())) == {
        "a": 132,
        "b": 132,
        "c": 132,
    }


def test_assign_folds_handles_classes_smaller_than_fold_count(spark):
    df = spark.range(7).selectExpr("id", "int(id >= 3) AS label")
    folds_df = df.select("id", assign_folds(df, col("id"), 5, stratify="label"))
    assert [fold for _, fold in sorted(to_tuples(folds_df))] == [0, 1, 2, 0, 1, 3, 4]


def test_holdout_has_exact_size_and_is_uncorrelated_with_ids(spark, source):
    rows = brute_force.filter_complete_rows(
        read_input(source, "ship_passengers"), ["age", "fare"], "passenger_id"
    )
    result = collect_as_pandas(
        passengers.passenger_holdout_split(spark, source), "passenger_id"
    )
    assert result.passenger_id.tolist() == rows.passenger_id.tolist()
    assert (result.split == "test").sum() == -(-len(rows) // 5) and set(
        result.split
    ) == {"train", "test"}
    assert abs(result.passenger_id.corr(result.split == "test")) < 4 / len(rows) ** 0.5


def test_passenger_undersample_balances_and_reports_class_sizes(
    spark, source, tmp_path
):
    counts = read_input(source, "ship_passengers").survived.value_counts().sort_index()
    result = collect_as_pandas(
        passengers.passenger_undersample(spark, source, str(tmp_path))
    )
    assert (
        len(result) == counts.sum()
        and result.groupby("survived").kept.sum().tolist() == [counts.min()] * 2
    )
    report = read_output(tmp_path, "class_sizes.csv").sort_values("survived")
    assert report.n_before.tolist() == counts.tolist() and set(report.n_after) == {
        counts.min()
    }


def test_scatter_sample_draws_unique_rows_up_to_group_limit(spark, source):
    rows = brute_force.filter_complete_rows(
        read_input(source, "ship_passengers"),
        ["age", "fare", "survived"],
        "passenger_id",
    )
    sample = collect_as_pandas(
        passengers.passenger_scatter_sample(spark, source), "survived", "draw_no"
    )
    assert sample.passenger_id.is_unique and len(sample.merge(rows)) == len(sample)
    for survived, size in rows.survived.value_counts().items():
        group = sample[sample.survived == survived]
        assert group.draw_no.tolist() == list(range(1, min(200, size) + 1)) and set(
            group.group_rows
        ) == {size}


def test_panel_split_reports_label_prevalence(spark, tables, tmp_path):
    assert count_split_sizes(
        panel.panel_stratified_split(spark, tables, str(tmp_path))
    ) == (600, 200, 200)
    prevalence = read_output(tmp_path, "split_summary.csv").prevalence
    assert prevalence.tolist() == pytest.approx(
        [read_input(tables, "finance_panel").label.mean()] * 3, abs=0.005
    )


def test_weighting_and_sampling_handle_high_cardinality_labels(spark):
    df = spark.range(9000).selectExpr("id", "if(id < 3000, 0, id % 2000) AS label")
    weights = (
        collect_as_pandas(add_balanced_weights(df, ["id"], "label"))
        .groupby("label")
        .weight.sum()
    )
    assert weights.tolist() == pytest.approx([4.5] * 2000)
    sampled_df = sample_per_group(df, ["id"], "label", size=5)
    assert "Partial" in get_physical_plan(sampled_df)
    sizes_df = sampled_df.groupBy("label", "group_rows").agg(
        F.max("draw_no"), count_distinct("id")
    )
    assert_same_rows(
        sizes_df, [(0, 3003, 5, 5), *[(label, 3, 3, 3) for label in range(1, 2000)]]
    )
