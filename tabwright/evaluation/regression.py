"""Regression metrics for numeric ``actual`` and ``predicted`` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide, var_pop, when

from tabwright.operators.relational import filter_complete_rows


def regression_metrics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, R2 and MAE over rows where both values are finite. R2 is null if ``actual`` is constant."""
    residual = col("actual") - col("predicted")
    unexplained_variance_ratio = try_divide(avg(residual * residual), var_pop("actual"))
    return (
        filter_complete_rows(df, ["actual", "predicted"])
        .groupBy(*by)
        .agg(
            count("*").alias("n"),
            when(
                F.min("actual") < F.max("actual"), 1 - unexplained_variance_ratio
            ).alias("r2"),
            avg(F.abs(residual)).alias("mae"),
        )
    )
