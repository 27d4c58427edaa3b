"""Embed fitted values as literals in the query plan, so that applying a model needs no joins or Python UDFs."""

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    from_json,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from tabwright.functions.columns import quoted


def array_literal(values: Iterable[Any], element_type: str) -> Column:
    """Build an array literal that is sent to the JVM as a single value, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def map_lookup(key: Column, mapping: Mapping[Any, Any], value_type: str) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is missing."""
    if not mapping:
        return lit(None).cast(value_type)
    return try_element_at(
        map_from_arrays(
            lit(list(mapping)), array_literal(mapping.values(), value_type)
        ),
        key,
    )


def _double_literal(value: float) -> str:
    return f"double('{float(value)!r}')"


def weighted_sum(
    columns: Sequence[str], weights: Iterable[float], intercept: float = 0.0
) -> Column:
    """Return ``intercept`` plus the dot product of the columns and fixed weights."""
    products = [
        f"{quoted(name)} * {_double_literal(weight)}"
        for name, weight in zip(columns, weights, strict=True)
    ]
    return expr(" + ".join([_double_literal(intercept), *products]))


def squared_distance(columns: Sequence[str], point: Iterable[float]) -> Column:
    """Return the squared Euclidean distance between the columns and a fixed point."""
    diffs = [
        f"({quoted(name)} - {_double_literal(value)})"
        for name, value in zip(columns, point, strict=True)
    ]
    return expr(
        " + ".join([_double_literal(0.0), *(f"{diff} * {diff}" for diff in diffs)])
    )


def linspace_point(index: Column, low: float, high: float, n_points: int) -> Column:
    """Return the value at ``index`` among ``n_points`` evenly spaced values from ``low`` to exactly ``high``."""
    return when(index == n_points - 1, high).otherwise(
        index * ((high - low) / max(1, n_points - 1)) + low
    )
