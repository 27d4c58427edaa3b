"""Helpers for building small test inputs and comparing results."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tabwright.operators.preprocessing import Preprocessor
from tabwright.operators.scaling import Scaler, ColumnScaling
from tabwright.runtime import create_small_dataframe
from tabwright.sources.schemas import TABLE_SCHEMAS
from tabwright.spatial.points import Points

# Columns that identify, group or order rows; write_dirty_copy leaves them unchanged.
KEY_COLUMNS = {
    "show_id",
    "rating_id",
    "passenger_id",
    "record_id",
    "unit_id",
    "anio",
    "filing_id",
    "filed_at",
    "sample_id",
    "case_id",
    "model",
    "split",
    "scored_at",
    "label",
}
TABLES_KEPT_CLEAN = {
    "peer_profiles",
    "baseline_metrics",
    "csv_files",
    "finance_filings",
}


def write_dirty_copy(source: str, target: Path) -> None:
    rng = np.random.default_rng(7)
    for name in set(TABLE_SCHEMAS) - {"merged_catalog"}:
        table = pq.read_table(f"{source}/{name}.parquet")
        rows = table.to_pylist()
        if name not in TABLES_KEPT_CLEAN:
            non_key_fields = [
                field for field in table.schema if field.name not in KEY_COLUMNS
            ]
            _inject_dirty_values(
                rows,
                non_key_fields,
                np.random.default_rng(len(name)),
                nullable=name != "finance_indicators",
            )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )


def _inject_dirty_values(
    rows: list[dict], fields: list[pa.Field], rng: np.random.Generator, nullable: bool
) -> None:
    for i, row in enumerate(rows[1:]):
        for field in fields:
            if i % 3 == 0:
                row[field.name] = rows[0][field.name]
            elif rng.random() < 0.02:
                missing_values = [None] * nullable + [
                    math.nan,
                    math.inf,
                    -math.inf,
                ] * pa.types.is_floating(field.type)
                row[field.name] = missing_values[rng.integers(len(missing_values))]


def read_input(source: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{source}/{name}.parquet")


def read_output(output_dir: Path, name: str) -> pd.DataFrame:
    """Read the latest version of an output table without Spark."""
    latest_version_dir = max((output_dir / name).iterdir())
    if name.endswith(".csv"):
        return pd.concat(
            [pd.read_csv(part) for part in sorted(latest_version_dir.glob("*.csv"))],
            ignore_index=True,
        )
    return pd.read_parquet(latest_version_dir)


def run_sql(source: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def collect_as_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*arrow_table.to_pydict().values()))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: list[tuple] | DataFrame | pa.Table
) -> None:
    """Assert that the rows match in any order, counting duplicates and comparing doubles to nine significant digits."""
    actual_rows = sorted(to_tuples(actual), key=_sort_key)
    expected_rows = sorted(
        expected if isinstance(expected, list) else to_tuples(expected), key=_sort_key
    )
    assert len(actual_rows) == len(expected_rows)
    for a, b in zip(actual_rows, expected_rows):
        assert len(a) == len(b) and all(map(_values_equal, a, b)), f"{a} != {b}"


def assert_matches_sql(df: DataFrame, source: str, sql: str) -> None:
    expected = run_sql(source, sql)
    assert df.columns == expected.column_names
    assert_same_rows(df, expected)


def _sort_key(row: tuple) -> tuple:
    non_float_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return (
        non_float_values,
        [f"{value + 0.0:.6g}" for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b


def as_points(
    spark: SparkSession, matrix: np.ndarray, categories: np.ndarray | None = None
) -> Points:
    """Build unscaled Points from a matrix, using row indices as IDs."""
    categories = np.empty((len(matrix), 0), int) if categories is None else categories
    numeric_cols = [f"x{i}" for i in range(matrix.shape[1])]
    categorical_cols = [f"c{i}" for i in range(categories.shape[1])]
    schema = ", ".join(
        [
            "id bigint",
            *[f"{name} double" for name in numeric_cols],
            *[f"{name} int" for name in categorical_cols],
        ]
    )
    df = create_small_dataframe(
        spark,
        [
            (i, *x, *c)
            for i, (x, c) in enumerate(zip(matrix.tolist(), categories.tolist()))
        ],
        schema,
    )
    preprocessor = Preprocessor.fit(
        df,
        numeric_cols,
        categorical_cols,
        lambda _, names: Scaler(dict.fromkeys(names, ColumnScaling())),
    )
    return Points(preprocessor.transform(df, ["id"]), ["id"], preprocessor)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_metrics(df: DataFrame, metric: str) -> list[int]:
    """Return a Spark SQL metric for each shuffle, last shuffle first. The DataFrame must already have been collected."""
    metric_values = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            metric_values.append(node.metrics().apply(metric).value())
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]
    return metric_values
