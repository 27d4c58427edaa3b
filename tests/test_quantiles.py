"""Tests for exact and approximate quantiles against sort-based reference results."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tabwright.operators.quantiles import (
    compute_approximate_percentiles,
    exact_quantiles,
    median_filled_quartiles,
)
from tabwright.operators.selection import OrderStatistics
from tabwright.runtime import create_small_dataframe
from tests.support import to_tuples

MISSING_VALUES = (None, math.nan, math.inf, -math.inf)
value_strategy = st.one_of(
    st.sampled_from([*MISSING_VALUES, 0.0, -0.0, 1.0]), st.floats(-1e12, 1e12)
)


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(value_strategy, value_strategy, value_strategy), max_size=25))
def test_quantiles_match_numpy(spark, rows):
    df = create_small_dataframe(spark, rows, "a double, b double, c double")
    probabilities = (0, 0.1, 0.5, 0.75, 1)
    quantiles = exact_quantiles(df, df.columns, probabilities)
    imputed_quartiles = median_filled_quartiles(df, df.columns)
    for name, values in zip(df.columns, np.array(rows, float).reshape(-1, 3).T):
        finite_values = values[np.isfinite(values)]
        assert quantiles[name].n == len(finite_values)
        if len(finite_values):
            imputed_values = np.where(
                np.isfinite(values), values, np.median(finite_values)
            )
            assert list(quantiles[name].at.values()) == pytest.approx(
                np.quantile(finite_values, probabilities)
            )
            assert imputed_quartiles[name] == pytest.approx(
                np.quantile(imputed_values, (0.25, 0.5, 0.75))
            )
        else:
            assert set(quantiles[name].at.values()) == {None} and imputed_quartiles[
                name
            ] == (0, 0, 0)


@pytest.mark.parametrize(
    "value",
    ["1e9 + sqrt(id) / 1e3", "if(id % 3 = 0, 2500, id)", "9223372036854775807 - id"],
)
def test_multi_pass_selection_matches_sorted_values(spark, value):
    df = spark.range(5000).selectExpr(f"{value} AS value")
    sorted_values = sorted(row[0] for row in to_tuples(df))
    ranks = [0, 1, 1700, 2500, 4999]
    result = OrderStatistics(df, lit("all"), col("value"), bins_per_pass=4).select(
        {"all": ranks}
    )
    assert [result["all", rank] for rank in ranks] == [
        sorted_values[rank] for rank in ranks
    ]


def test_approximate_percentiles_are_within_rank_error_bound(spark):
    df = spark.range(200_000, numPartitions=7).selectExpr(
        "id * 7919 % 200000 AS rank", "double(NULL) AS empty"
    )
    for feature, pct, n, value in to_tuples(
        compute_approximate_percentiles(df, df.columns, [0.1, 0.5, 0.9])
    ):
        assert (n, value) == (
            (200_000, pytest.approx(2000 * pct, abs=200))
            if feature == "rank"
            else (0, None)
        )
