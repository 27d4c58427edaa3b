"""Helpers for referencing columns and controlling how they are evaluated."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode_outer


def as_column(column: Column | str) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expression so that the optimizer cannot inline it into downstream filters and lambdas.

    Each inlined copy is evaluated separately, so an expensive expression would run many times per row.
    """
    return explode_outer(array(expr))
