"""Pairwise correlations with missing values, computed from masked matrix products per batch of rows."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    get,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from tabwright.functions.literals import array_literal
from tabwright.operators.arrays import Arrays, map_arrays
from tabwright.runtime import create_small_dataframe

_SIDE_STAT_COLUMNS = [
    f"{name}_{side}" for side in "xy" for name in ("mean", "squares", "low", "high")
]
_PARTIALS_SCHEMA = ", ".join(
    [
        "i int, j int, n bigint",
        *(f"{name} double" for name in ["products", *_SIDE_STAT_COLUMNS]),
    ]
)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's r for every ordered pair of columns, using the rows where both are finite.

    ``r`` is null if either column is constant on those rows. Each task emits one row per pair regardless of input size.
    """
    values_df = df.select(
        array(
            *[coalesce(col(name).cast("double"), lit(np.nan)) for name in columns]
        ).alias("x")
    )
    i, j = np.triu_indices(len(columns))

    def aggregate_partition(batches: Iterator[Arrays]) -> Iterator[Arrays]:
        moments = (_PairMoments.of(batch["x"]) for batch in batches)
        if (first := next(moments, None)) is not None:
            yield reduce(_PairMoments.merge, moments, first).pairs(i, j)

    # Placeholder rows ensure every pair appears even for empty input, without affecting the statistics.
    placeholder_rows = [
        (*pair, 0, None, *[None] * len(_SIDE_STAT_COLUMNS))
        for pair in zip(i.tolist(), j.tolist())
    ]
    partials_df = map_arrays(values_df, aggregate_partition, _PARTIALS_SCHEMA).union(
        create_small_dataframe(df.sparkSession, placeholder_rows, _PARTIALS_SCHEMA)
    )

    n = col("n")
    pair_window = Window.partitionBy("i", "j")
    for side in "xy":
        global_mean = try_divide(
            F.sum(n * col(f"mean_{side}")).over(pair_window), F.sum(n).over(pair_window)
        )
        partials_df = partials_df.withColumn(side, col(f"mean_{side}") - global_mean)
    x_varies, y_varies = (F.min(f"low_{side}") < F.max(f"high_{side}") for side in "xy")
    x_norm, y_norm = (
        sqrt(F.sum(col(f"squares_{side}") + n * col(side) * col(side))) for side in "xy"
    )
    r = try_divide(F.sum(col("products") + n * col("x") * col("y")), x_norm * y_norm)
    upper_triangle_df = partials_df.groupBy("i", "j").agg(
        F.sum(n).alias("n"),
        when(x_varies & y_varies, greatest(lit(-1.0), least(lit(1.0), r))).alias("r"),
    )
    feature_names = array_literal(columns, "string")
    symmetric_pairs = [
        struct(
            get(feature_names, a).alias("feature_a"),
            get(feature_names, b).alias("feature_b"),
        )
        for a, b in ("ij", "ji")
    ]
    return upper_triangle_df.select(
        inline(array_distinct(array(*symmetric_pairs))), "n", "r"
    )


@dataclass(frozen=True)
class _PairMoments:
    """Pairwise moments. Entry [i, j] describes column i over rows where i and j are finite. Sums are mean-centred."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> "_PairMoments":
        """Compute a batch's moments, centring on medians to avoid cancellation from large offsets and outliers."""
        values = np.ascontiguousarray(rows.T)
        is_finite = np.isfinite(values)
        medians = np.array(
            [
                [np.median(column[valid]) if valid.any() else 0.0]
                for column, valid in zip(values, is_finite)
            ]
        )
        centred = np.where(is_finite, values - medians, 0.0)
        mask = is_finite.astype(float)
        n, sums = mask @ mask.T, centred @ mask.T
        offset = sums / np.maximum(n, 1)
        min_input = np.where(is_finite, values, np.inf)
        max_input = np.where(is_finite, values, -np.inf)
        return cls(
            n,
            medians + offset,
            centred**2 @ mask.T - sums * offset,
            centred @ centred.T - sums * offset.T,
            np.column_stack(
                [
                    min_input.min(axis=1, where=valid, initial=np.inf)
                    for valid in is_finite
                ]
            ),
            np.column_stack(
                [
                    max_input.max(axis=1, where=valid, initial=-np.inf)
                    for valid in is_finite
                ]
            ),
        )

    def merge(self, other: "_PairMoments") -> "_PairMoments":
        n = self.n + other.n
        delta = other.mean - self.mean
        weight = other.n / np.maximum(n, 1)
        return _PairMoments(
            n,
            self.mean + delta * weight,
            self.squares + other.squares + self.n * weight * delta**2,
            self.products + other.products + self.n * weight * delta * delta.T,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    def pairs(self, i: np.ndarray, j: np.ndarray) -> Arrays:
        """Return the partial aggregates for column pairs (i, j), matching ``_PARTIALS_SCHEMA``."""
        side_stats = [
            matrix[index]
            for index in ((i, j), (j, i))
            for matrix in (self.mean, self.squares, self.low, self.high)
        ]
        pair_stats = {
            "i": i,
            "j": j,
            "n": self.n[i, j].astype(np.int64),
            "products": self.products[i, j],
        }
        return pair_stats | dict(zip(_SIDE_STAT_COLUMNS, side_stats))
