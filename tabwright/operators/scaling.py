"""Numeric imputation and scaling, fitted on one DataFrame and applied to any other.

MLlib's scalers use the sample standard deviation and approximate quantiles; these use the population standard
deviation and exact quantiles. Non-finite values are treated as missing throughout.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, lit, stddev_pop

from tabwright.functions.numbers import finite
from tabwright.operators.quantiles import exact_quantiles, median_filled_quartiles
from tabwright.operators.relational import unpivot_numeric_columns


@dataclass(frozen=True)
class ColumnScaling:
    """Scaling for one column: impute missing values with ``fill`` if set, then apply (value - centre) / scale."""

    centre: float = 0.0
    scale: float = 1.0
    fill: float | None = None

    def apply(self, value: Column | str) -> Column:
        cleaned_value = (
            finite(value)
            if self.fill is None
            else coalesce(finite(value), lit(self.fill))
        )
        return (cleaned_value - self.centre) / self.scale


@dataclass(frozen=True)
class Scaler:
    """Fitted scaling parameters for multiple columns, in feature order."""

    columns: dict[str, ColumnScaling]

    @property
    def outputs(self) -> list[str]:
        return [f"{name}_scaled" for name in self.columns]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<name>_scaled`` for every fitted column."""
        return df.withColumns(
            {
                f"{name}_scaled": scaling.apply(name)
                for name, scaling in self.columns.items()
            }
        )

    def scale_point(self, point: Sequence[float]) -> list[float]:
        """Convert a point from original units to scaled units."""
        return [
            (value - s.centre) / s.scale
            for value, s in zip(point, self.columns.values(), strict=True)
        ]

    def unscale_point(self, point: Sequence[float]) -> list[float]:
        """Convert a point from scaled units back to original units."""
        return [
            value * s.scale + s.centre
            for value, s in zip(point, self.columns.values(), strict=True)
        ]


def compute_column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Row]:
    """Return ``n``, ``mean``, ``deviation`` (population stddev), ``low`` and ``high`` for each column with values."""
    agg_fns = {
        "n": count,
        "mean": avg,
        "deviation": stddev_pop,
        "low": F.min,
        "high": F.max,
    }
    aggregates = [agg_fn("value").alias(name) for name, agg_fn in agg_fns.items()]
    moments_df = (
        unpivot_numeric_columns(df, columns)
        .dropna()
        .groupBy("feature")
        .agg(*aggregates)
    )
    return {row.feature: row for row in moments_df.collect()}


def fit_standard_scaler(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler to mean 0 and population stddev 1. Nulls stay null, and a constant column becomes exactly 0."""
    return build_standard_scaler(compute_column_moments(df, columns), columns)


def build_standard_scaler(moments: Mapping[str, Row], columns: Sequence[str]) -> Scaler:
    """Build the same scaler as :func:`fit_standard_scaler` from precomputed moments."""
    scalings = {
        name: (
            ColumnScaling(mean, stddev)
            if low < high and stddev > 0
            else ColumnScaling(low)
        )
        for name, _, mean, stddev, low, high in moments.values()
    }
    return Scaler({name: scalings.get(name, ColumnScaling()) for name in columns})


def fit_robust_scaler(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler that imputes the median, centres on it, and divides by the imputed column's interquartile range."""
    quartiles = median_filled_quartiles(df, columns)
    return Scaler(
        {
            name: ColumnScaling(median, (q3 - q1) or 1.0, median)
            for name, (q1, median, q3) in quartiles.items()
        }
    )


def fit_median_imputer(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit an imputer that fills missing values with the median (0 if all are missing), without scaling."""
    medians = exact_quantiles(df, columns, [0.5])
    return Scaler(
        {
            name: ColumnScaling(fill=quantiles.at[0.5] or 0.0)
            for name, quantiles in medians.items()
        }
    )
