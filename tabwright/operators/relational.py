"""Row and column selection helpers whose semantics differ from the Spark built-ins."""

import sys
from collections.abc import Collection, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import NumericType

from tabwright.functions.columns import quoted
from tabwright.functions.numbers import finite


def infer_column_roles(
    df: DataFrame, target_col: str, id_cols: Collection[str] = ()
) -> dict[str, str]:
    """Return each column's modelling role, in schema order: 'id', 'target', 'numeric' or 'categorical'."""
    roles = {
        f.name: "numeric" if isinstance(f.dataType, NumericType) else "categorical"
        for f in df.schema
    }
    return roles | dict.fromkeys(id_cols, "id") | {target_col: "target"}


def exclude_value(df: DataFrame, column: str, value: Any) -> DataFrame:
    """Drop rows where ``column`` equals a placeholder value. Unlike ``!=``, this keeps rows where it is null."""
    return df.filter(~col(column).eqNullSafe(value))


def filter_complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where all ``columns`` are non-null and finite, using range filters to allow predicate pushdown."""
    max_double = f"{sys.float_info.max}D"
    return df.filter(
        " AND ".join(
            f"{quoted(name)} BETWEEN -{max_double} AND {max_double}" for name in columns
        )
    )


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to long format: ``id_cols``, ``feature`` and a double ``value`` that is null unless finite.

    Long format lets one narrow aggregation summarise any number of columns in a single scan.
    """
    doubles_df = df.selectExpr(
        *map(quoted, id_cols),
        *[f"double({quoted(name)}) AS {quoted(name)}" for name in columns],
    )
    return doubles_df.unpivot(list(id_cols), None, "feature", "value").withColumn(
        "value", finite("value")
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, with nulls sorting first.

    Uses an aggregation rather than a window, so hot keys are reduced map-side before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_winner")
    )
    return latest_df.select(*keys, "_winner.*").select(*df.columns)
