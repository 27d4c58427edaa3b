"""Numeric parsing and arithmetic that return null instead of raising on invalid input."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    getbit,
    lit,
    log1p,
    nanvl,
    regexp_extract,
    try_divide,
    when,
)

from tabwright.functions.columns import as_column

# Spark's built-in casts are too lenient for validation: they parse '12d' as 12.0 and accept 'NaN' as a number.
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"


def finite(value: Column | str) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    number = as_column(value).cast("double")
    return when(F.abs(number) < math.inf, number)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, preserving infinite values."""
    return nanvl(value, lit(None))


def to_number(text: Column | str) -> Column:
    """Parse a decimal number, ignoring surrounding spaces. Return null for invalid input."""
    text = as_column(text)
    return when(text.rlike(DECIMAL_PATTERN), text).try_cast("double")


def to_integer(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer, ignoring surrounding spaces. Return null for invalid input or overflow."""
    text = as_column(text)
    return when(text.rlike(INTEGER_PATTERN), text).try_cast(data_type)


def extract_number(text: Column | str) -> Column:
    """Extract the first digit sequence as a double, e.g. 97.0 from '97 min'. Return null if there are no digits."""
    return regexp_extract(text, "[0-9]+", 0).try_cast("double")


def log_transform(value: Column | str) -> Column:
    """Return ln(1 + value) if the value is finite and greater than -1, otherwise null."""
    return log1p(finite(value))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning 0 when the result is undefined, as is conventional for precision, recall and F1."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def rounded_ratio(
    numerator: Column | str,
    denominator: Column | str,
    digits: int,
    percent: bool = False,
) -> Column:
    """Return a ratio or percentage rounded half-even for display, or null if the denominator is 0."""
    return bround(
        try_divide(as_column(numerator) * (100.0 if percent else 1.0), denominator),
        digits,
    )


def to_bits(code: Column | str, n_codes: int) -> Column:
    """Encode a code in [0, ``n_codes``) as a minimum-width bit array (at least 1 bit), most significant bit first."""
    width = max(1, (n_codes - 1).bit_length())
    return array(
        *[getbit(code, lit(bit)).cast("int") for bit in reversed(range(width))]
    )
