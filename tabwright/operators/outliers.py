"""Outlier detection using Tukey's fences: values more than ``k`` interquartile ranges below Q1 or above Q3."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, count, lit

from tabwright.functions.numbers import finite
from tabwright.operators.quantiles import Quantiles, exact_quantiles
from tabwright.operators.relational import unpivot_numeric_columns
from tabwright.runtime import create_small_dataframe

TUKEY_FACTOR = 1.5


@dataclass(frozen=True)
class Fences:
    """A column's outlier bounds, fitted on ``n`` values. Unbounded if ``n`` is 0."""

    n: int
    lower: float | None
    upper: float | None

    @classmethod
    def around(cls, quartiles: Quantiles, k: float = TUKEY_FACTOR) -> "Fences":
        q1, q3 = quartiles.at[0.25], quartiles.at[0.75]
        return (
            cls(quartiles.n, q1 - k * (q3 - q1), q3 + k * (q3 - q1))
            if quartiles.n
            else cls(0, None, None)
        )

    def admit(self, column: str) -> Column:
        """Return a predicate that is true when the value is within the fences or missing."""
        return ~_is_outlier(finite(column), lit(self.lower), lit(self.upper))


def fit_fences(
    df: DataFrame, columns: Sequence[str], k: float = TUKEY_FACTOR
) -> dict[str, Fences]:
    """Compute each column's fences from its exact quartiles over the whole table."""
    return {
        name: Fences.around(quartiles, k)
        for name, quartiles in exact_quantiles(df, columns, (0.25, 0.75)).items()
    }


def outlier_cells(
    df: DataFrame, fences: dict[str, Fences], keys: Sequence[str] = ()
) -> DataFrame:
    """Return (feature, keys, value, lower_fence, upper_fence) for every value outside its column's fences."""
    values_df = unpivot_numeric_columns(df, list(fences), keys).join(
        broadcast(_fence_table(df, fences)), "feature"
    )
    is_outlier = _is_outlier(col("value"), col("lower_fence"), col("upper_fence"))
    return values_df.filter(is_outlier).select(
        "feature", *keys, "value", "lower_fence", "upper_fence"
    )


def outlier_counts(df: DataFrame, fences: dict[str, Fences]) -> DataFrame:
    """Return (feature, n, lower_fence, upper_fence, n_outliers) for every column in ``fences``."""
    counts_df = (
        outlier_cells(df, fences).groupBy("feature").agg(count("*").alias("n_outliers"))
    )
    return (
        _fence_table(df, fences)
        .join(counts_df, "feature", "left")
        .fillna({"n_outliers": 0})
    )


def remove_outliers(
    df: DataFrame, columns: Sequence[str], k: float = TUKEY_FACTOR
) -> DataFrame:
    """Drop outlier rows one column at a time, fitting fences on the remaining rows. Missing values are kept."""
    for name in columns:
        df = df.filter(fit_fences(df, [name], k)[name].admit(name))
    return df


def _is_outlier(value: Column, lower: Column, upper: Column) -> Column:
    return coalesce((value < lower) | (value > upper), lit(False))


def _fence_table(df: DataFrame, fences: dict[str, Fences]) -> DataFrame:
    rows = [(name, fence.n, fence.lower, fence.upper) for name, fence in fences.items()]
    return create_small_dataframe(
        df.sparkSession,
        rows,
        "feature string, n bigint, lower_fence double, upper_fence double",
    )
