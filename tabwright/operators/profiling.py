"""Descriptive statistics. Each operator profiles all its columns together and skips missing values per column."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import IntegralType, NumericType

from tabwright.functions.numbers import finite
from tabwright.operators.quantiles import QUARTILES, Quantiles
from tabwright.operators.ranking import add_row_numbers, add_running_totals
from tabwright.operators.relational import infer_column_roles, unpivot_numeric_columns
from tabwright.runtime import create_small_dataframe

# 2^15 sketch registers give a standard error of 0.6%.
SKETCH_BITS = 15


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row and column counts."""
    return df.agg(count("*").alias("n_rows"), lit(len(df.columns)).alias("n_columns"))


def column_overview(df: DataFrame, target: str, ids: Collection[str] = ()) -> DataFrame:
    """Return each column's position, modelling role, and exact row, missing and distinct counts."""
    has_value = (
        coalesce(col("whole"), col("number")).isNotNull() | col("text").isNotNull()
    )
    counts_df = (
        _count_column_values(df, df.columns)
        .groupBy(col("feature").alias("column_name"))
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(when(~has_value, col("n"))).alias("n_missing"),
            count_if(has_value).alias("n_distinct"),
        )
    )
    roles = [
        (name, position, role)
        for position, (name, role) in enumerate(
            infer_column_roles(df, target, ids).items()
        )
    ]
    roles_df = create_small_dataframe(
        df.sparkSession, roles, "column_name string, position int, role string"
    )
    return roles_df.join(counts_df, "column_name", "left").fillna(0)


def summary_table(df: DataFrame, quartiles: Mapping[str, Quantiles]) -> DataFrame:
    """Return count, mean, quartiles, sample variance, standard deviation and range per column in ``quartiles``."""
    quartiles_df = create_small_dataframe(
        df.sparkSession,
        [
            (name, stats.n, *[stats.at[p] for p in QUARTILES])
            for name, stats in quartiles.items()
        ],
        "feature string, n bigint, q1 double, median double, q3 double",
    )
    moments_df = (
        unpivot_numeric_columns(df, list(quartiles))
        .groupBy("feature")
        .agg(*moment_aggregates())
    )
    return quartiles_df.join(moments_df, "feature", "left").select(
        "feature",
        "n",
        "mean",
        "median",
        "variance",
        sqrt("variance").alias("std"),
        "minimum",
        "q1",
        "q3",
        "maximum",
        (col("maximum") - col("minimum")).alias("value_range"),
    )


def moment_aggregates(value_col: str = "value") -> list[Column]:
    """Return mean, sample variance, min and max aggregates, which can be merged across partitions and micro-batches."""
    return [
        avg(value_col).alias("mean"),
        var_samp(value_col).alias("variance"),
        F.min(value_col).alias("minimum"),
        F.max(value_col).alias("maximum"),
    ]


def merge_moments(partials_df: DataFrame) -> DataFrame:
    """Merge a small table of (feature, n, n_missing) and :func:`moment_aggregates` into one row per feature."""
    n = col("n")
    mean = col("mean")
    feature_window = Window.partitionBy("feature")
    with_global_mean_df = partials_df.withColumn(
        "overall",
        try_divide(F.sum(n * mean).over(feature_window), F.sum(n).over(feature_window)),
    )
    sum_of_squares = zeroifnull((n - 1) * col("variance")) + n * F.pow(
        mean - col("overall"), 2
    )
    return with_global_mean_df.groupBy("feature").agg(
        F.sum(n).alias("n"),
        F.sum("n_missing").alias("n_missing"),
        first("overall").alias("mean"),
        try_divide(F.sum(sum_of_squares), F.sum(n) - 1).alias("variance"),
        F.min("minimum").alias("minimum"),
        F.max("maximum").alias("maximum"),
    )


def column_modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's modes, including ties, as ``number_value`` or ``text_value``."""
    counts_df = _count_column_values(df, columns).select(
        "feature",
        coalesce("number", "whole").alias("number_value"),
        col("text").alias("text_value"),
        "n",
    )
    counts_df = counts_df.dropna(how="all", subset=["number_value", "text_value"])
    max_counts_df = counts_df.groupBy("feature").agg(F.max("n").alias("n"))
    return counts_df.join(broadcast(max_counts_df), ["feature", "n"]).select(
        *counts_df.columns
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each string column's distinct values with their count, proportion and rank by descending frequency."""
    values_df = df.unpivot([], list(columns), "feature", "value").dropna()
    counts_df = values_df.groupBy("feature", "value").agg(count("*").alias("n"))
    ranked_df = add_running_totals(
        counts_df,
        ["feature"],
        [-col("n"), "value"],
        {"rows": col("n"), "values": lit(1)},
    )
    return ranked_df.select(
        "feature",
        "value",
        "n",
        (col("n") / col("rows_total")).alias("share"),
        col("values_running").alias("position"),
    )


def ordered_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct values with their count and ascending sort position. Columns must share a type."""
    values_df = df.unpivot([], list(columns), "feature", "value").filter(
        col("value").isNotNull()
    )
    counts_df = values_df.groupBy("feature", "value").agg(count("*").alias("n"))
    return add_row_numbers(counts_df, ["feature"], ["value"], "position")


def approximate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null count and a HyperLogLog estimate of its distinct count."""

    def estimate_cardinality(name: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        value_hash = when(col(name).isNotNull(), xxhash64(name))
        n_distinct = hll_sketch_estimate(hll_sketch_agg(value_hash, SKETCH_BITS))
        return struct(
            lit(name).alias("feature"),
            count(name).alias("n"),
            n_distinct.alias("n_distinct"),
        )

    return df.agg(array(*map(estimate_cardinality, columns)).alias("estimates")).select(
        inline("estimates")
    )


def group_profile(
    df: DataFrame,
    group_col: str,
    columns: Sequence[str],
    label: str | None = None,
    classes: Sequence[int] = (0, 1),
) -> DataFrame:
    """Return each group's row count, class proportions (if ``label`` is given) and column means."""
    class_proportions = (
        [(count_if(col(label) == c) / count("*")).alias(f"share_{c}") for c in classes]
        if label
        else []
    )
    means = [avg(finite(name)).alias(name) for name in columns]
    return df.groupBy(group_col).agg(count("*").alias("n"), *class_proportions, *means)


def split_summary(
    df: DataFrame, label: str | None = None, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the row count and percentage per ``split``, plus positives and prevalence for a 0/1 ``label``."""
    label_aggregates = (
        [F.sum(label).alias("positives"), avg(label).alias("prevalence")]
        if label
        else []
    )
    counts_df = df.groupBy(*group_cols, "split").agg(
        count("*").alias("n"), *label_aggregates
    )
    return counts_df.withColumn(
        "pct", 100.0 * col("n") / F.sum("n").over(Window.partitionBy(*group_cols))
    )


def _count_column_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return value counts as (feature, whole, number, text, n), with each value in the field matching its type."""
    field_types = {"whole": "bigint", "number": "double", "text": "string"}
    null_fields = {
        field: lit(None).cast(field_type) for field, field_type in field_types.items()
    }

    def to_value_struct(name: str) -> Column:
        data_type = df.schema[name].dataType
        if isinstance(data_type, IntegralType):
            fields = null_fields | {"whole": col(name).cast("bigint")}
        elif isinstance(data_type, NumericType):
            fields = null_fields | {"number": finite(name)}
        else:
            fields = null_fields | {"text": col(name).cast("string")}
        return struct(*[value.alias(field) for field, value in fields.items()]).alias(
            name
        )

    values_df = (
        df.select(*map(to_value_struct, columns))
        .unpivot([], None, "feature", "cell")
        .select("feature", "cell.*")
    )
    return values_df.groupBy(*values_df.columns).agg(count("*").alias("n"))
