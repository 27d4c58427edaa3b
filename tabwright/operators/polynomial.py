"""Polynomial feature expansion into named columns."""

from collections import Counter
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabwright.functions.columns import quoted


def monomials(columns: Sequence[str], degree: int) -> dict[str, tuple[str, ...]]:
    """Map the name of each monomial of degree 1 to ``degree`` to its factors, e.g. 'age2_fare' is age * age * fare.

    Terms are ordered by degree, so a lower-degree expansion is a prefix of a higher-degree one.
    """
    products = [
        factors
        for d in range(1, degree + 1)
        for factors in combinations_with_replacement(columns, d)
    ]
    return {
        "_".join(
            name if power == 1 else f"{name}{power}"
            for name, power in Counter(factors).items()
        ): factors
        for factors in products
    }


def polynomial_features(
    df: DataFrame, columns: Sequence[str], degree: int
) -> DataFrame:
    """Add a double column for each term returned by :func:`monomials`."""
    terms = monomials(columns, degree)
    return df.withColumns(
        {
            name: expr(
                " * ".join(f"double({quoted(factor)})" for factor in terms[name])
            )
            for name in terms
        }
    )
