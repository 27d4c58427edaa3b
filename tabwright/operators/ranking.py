"""Skew-resistant row numbers and running totals that spread large groups across tasks.

A window partitioned by group sorts each group in a single task. Here the rows are first range-partitioned by
(group, order) into slices of roughly equal size. The window runs within each slice, and the few groups that span
a slice boundary get the totals of their other slices from an offset table with at most two rows per slice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    lit,
    ntile,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from tabwright.functions.columns import as_column, prevent_inlining
from tabwright.functions.hashing import DEFAULT_SEED, random_fraction
from tabwright.operators.joins import null_safe_join
from tabwright.runtime import materialize_with_metrics, compute_task_count

MIN_ROWS_PER_SLICE = 60_000
MAX_ROWS_PER_SLICE = 4_000_000
SAMPLES_PER_SLICE = 32
MIN_SAMPLES = 2048


def add_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
) -> DataFrame:
    """Add column ``name`` with the 1-based row number within each group; see :func:`add_running_totals`."""
    numbered_df = add_running_totals(df, group_cols, order_by, {name: lit(1)})
    return numbered_df.withColumnRenamed(f"{name}_running", name).drop(f"{name}_total")


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
    min_rows_per_slice: int = MIN_ROWS_PER_SLICE,
    max_rows_per_slice: int = MAX_ROWS_PER_SLICE,
) -> DataFrame:
    """Add ``<name>_running`` (cumulative sum) and ``<name>_total`` (group total) for each measure.

    ``order_by`` is ascending; negate a numeric column to sort descending. It must be unique within each group.
    """
    materialized_df, row_count = materialize_with_metrics(df)
    num_slices = compute_task_count(
        df.sparkSession, row_count, min_rows_per_slice, max_rows_per_slice
    )
    if num_slices == 1:
        return _sum_within_slices(
            materialized_df.withColumn("_slice", lit(0)), group_cols, order_by, measures
        ).drop("_slice")

    group = struct(lit(0).alias("_all"), *group_cols)
    sort_key = struct(
        group.alias("group"),
        *[as_column(c).alias(f"order{i}") for i, c in enumerate(order_by)],
    )
    boundaries = _sample_slice_boundaries(
        materialized_df, sort_key, row_count, num_slices
    )
    sliced_df = _add_slice_id(materialized_df, sort_key, boundaries, num_slices)
    is_boundary_group = (group == get(boundaries, "_slice")["group"]) | (
        group == get(boundaries, col("_slice") - 1)["group"]
    )
    offsets_df = _compute_slice_offsets(
        sliced_df.filter(is_boundary_group), group_cols, measures
    )

    sum_cols = [
        f"{name}_{suffix}" for name in measures for suffix in ("running", "total")
    ]
    partial_sums_df = _sum_within_slices(
        sliced_df.repartitionById(num_slices, "_slice"), group_cols, order_by, measures
    )
    return null_safe_join(
        partial_sums_df, broadcast(offsets_df), [*group_cols, "_slice"], "left"
    ).select(
        *df.columns,
        *[
            (col(name) + coalesce(f"_other_{name}", lit(0))).alias(name)
            for name in sum_cols
        ],
    )


def _sample_slice_boundaries(
    df: DataFrame, sort_key: Column, row_count: int, num_slices: int
) -> Column:
    """Return a sorted constant array of up to ``num_slices - 1`` boundary keys, from a sample sized by slice count."""
    sample_size = max(MIN_SAMPLES, num_slices * SAMPLES_PER_SLICE)
    keys_df = df.select(sort_key.alias("key"))
    sample_df = keys_df.filter(
        random_fraction(["key"], DEFAULT_SEED, "slices") < sample_size / row_count
    )
    tiles_df = sample_df.withColumn(
        "tile", ntile(num_slices).over(Window.orderBy("key"))
    )
    lower_bounds_df = (
        tiles_df.filter(col("tile") > 1).groupBy("tile").agg(to_json(F.min("key")))
    )
    boundaries = [boundary for _, boundary in sorted(lower_bounds_df.collect())]
    return from_json(
        lit(f"[{','.join(boundaries)}]"), ArrayType(keys_df.schema["key"].dataType)
    )


def _add_slice_id(
    df: DataFrame, sort_key: Column, boundaries: Column, num_slices: int
) -> DataFrame:
    """Add ``_slice``, the number of boundaries at or below the row's sort key, using an unrolled binary search."""
    df = df.withColumns({"_key": sort_key, "_slice": lit(0)})
    for bit in reversed(range((num_slices - 1).bit_length())):
        probe = col("_slice") + 2**bit
        df = df.withColumn(
            "_slice",
            when(get(boundaries, probe - 1) <= col("_key"), probe).otherwise(
                col("_slice")
            ),
        )
    return df.withColumn("_slice", prevent_inlining(col("_slice"))).drop("_key")


def _sum_within_slices(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    window = Window.partitionBy(*group_cols, "_slice").orderBy(*order_by)
    frames = {
        "running": window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        "total": window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    return df.withColumns(
        {
            f"{name}_{suffix}": F.sum(measures[name]).over(frame)
            for name in measures
            for suffix, frame in frames.items()
        }
    )


def _compute_slice_offsets(
    df: DataFrame, group_cols: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """For each group and slice, compute the sums over the group's preceding slices and over all its other slices."""
    slice_totals_df = df.groupBy(*group_cols, "_slice").agg(
        *[F.sum(expr).alias(f"_{name}") for name, expr in measures.items()]
    )
    window = Window.partitionBy(*group_cols).orderBy("_slice")
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return slice_totals_df.select(
        *group_cols,
        "_slice",
        *[
            F.sum(f"_{name}").over(preceding_frame).alias(f"_other_{name}_running")
            for name in measures
        ],
        *[
            (F.sum(f"_{name}").over(full_frame) - col(f"_{name}")).alias(
                f"_other_{name}_total"
            )
            for name in measures
        ],
    )
