"""Multi-column quantiles. Null and non-finite values are skipped per column."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from tabwright.functions.numbers import finite
from tabwright.operators.relational import unpivot_numeric_columns
from tabwright.operators.selection import OrderStatistics
from tabwright.runtime import create_small_dataframe

EXTREMES = (0, 1)
QUARTILES = (0.25, 0.5, 0.75)
REPORTED_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


@dataclass(frozen=True)
class Quantiles:
    """A column's value count and quantiles. ``at`` maps each probability to its quantile, or ``None`` if ``n`` is 0."""

    n: int
    at: dict[float, float | None]


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, Quantiles]:
    """Compute exact quantiles by linear interpolation at position p * (n - 1) of each column's sorted values."""
    order_stats = _compute_order_statistics(df, columns)
    counts = {name: n for name, n in order_stats.counts.items() if n}
    values = order_stats.select(
        {name: _get_bounding_ranks(probabilities, n) for name, n in counts.items()}
    )

    def get_quantiles(name: str) -> Quantiles:
        if name not in counts:
            return Quantiles(0, dict.fromkeys(probabilities))
        n = counts[name]
        return Quantiles(
            n,
            {
                p: _interpolate_quantile(p, n, lambda rank: values[name, rank])
                for p in probabilities
            },
        )

    return {name: get_quantiles(name) for name in columns}


def median_filled_quartiles(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float, float]]:
    """Return each column's quartiles after median imputation, or zeros if it has no values.

    Imputation inserts a run of equal values in the middle of the sorted column, so every rank in the imputed
    column either falls in that run or maps to a known original rank. This avoids a second selection pass.
    """
    order_stats = _compute_order_statistics(df, columns)
    counts = {name: n for name, n in order_stats.counts.items() if n}

    def get_original_rank(name: str, rank: int) -> int | None:
        midpoint = counts[name] // 2
        n_missing = order_stats.missing[name]
        if midpoint <= rank < midpoint + n_missing:
            return None
        return rank if rank < midpoint else rank - n_missing

    def get_required_ranks(name: str) -> set[int]:
        imputed_ranks = _get_bounding_ranks(
            QUARTILES, counts[name] + order_stats.missing[name]
        )
        return _get_bounding_ranks([0.5], counts[name]) | {
            get_original_rank(name, rank) for rank in imputed_ranks
        } - {None}

    values = order_stats.select({name: get_required_ranks(name) for name in counts})

    def get_quartiles(name: str) -> tuple[float, float, float]:
        if name not in counts:
            return 0.0, 0.0, 0.0
        median = _interpolate_quantile(
            0.5, counts[name], lambda rank: values[name, rank]
        )

        def get_imputed_value(rank: int) -> float:
            return values.get((name, get_original_rank(name, rank)), median)

        n_total = counts[name] + order_stats.missing[name]
        return (
            _interpolate_quantile(0.25, n_total, get_imputed_value),
            median,
            _interpolate_quantile(0.75, n_total, get_imputed_value),
        )

    return {name: get_quartiles(name) for name in columns}


def compute_percentiles(
    spark: SparkSession, quantiles: Mapping[str, Quantiles]
) -> DataFrame:
    """Return (feature, pct, n, value) for every column and probability."""
    rows = [
        (name, round(100 * p), stats.n, value)
        for name, stats in quantiles.items()
        for p, value in stats.at.items()
    ]
    return create_small_dataframe(
        spark, rows, "feature string, pct int, n bigint, value double"
    )


def compute_approximate_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate :func:`compute_percentiles` in a single pass, with a rank error of at most ``rank_error * n``."""
    sketches = [
        struct(
            lit(name).alias("feature"),
            count(name).alias("n"),
            percentile_approx(
                name, list(probabilities), math.ceil(2 / rank_error)
            ).alias("values"),
        )
        for name in columns
    ]
    finite_df = df.select(*[finite(name).alias(name) for name in columns])
    return (
        finite_df.agg(array(*sketches).alias("sketches"))
        .select(inline("sketches"))
        .select(
            "*",
            posexplode(lit([round(100 * p) for p in probabilities])).alias(
                "slot", "pct"
            ),
        )
        .select("feature", "pct", "n", get("values", "slot").alias("value"))
    )


def _compute_order_statistics(df: DataFrame, columns: Sequence[str]) -> OrderStatistics:
    return OrderStatistics(
        unpivot_numeric_columns(df, columns), col("feature"), col("value")
    )


def _get_bounding_ranks(probabilities: Sequence[float], n: int) -> set[int]:
    return {
        round_fn(p * (n - 1))
        for p in probabilities
        for round_fn in (math.floor, math.ceil)
    }


def _interpolate_quantile(
    probability: float, n: int, value_at: Callable[[int], float]
) -> float:
    position = probability * (n - 1)
    low = value_at(math.floor(position))
    high = value_at(math.ceil(position))
    return low + (high - low) * (position % 1)
