"""Tests for column expressions on edge-case strings."""

import pytest
from pyspark.sql.functions import col, lit

from tabwright.functions.numbers import (
    extract_number,
    log_transform,
    rounded_ratio,
    to_bits,
    to_number,
)
from tabwright.functions.text import normalize_text, primary_tag, split_tags
from tabwright.runtime import create_small_dataframe
from tests.support import to_tuples


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (normalize_text, {"\t ÉL  Río\N{IDEOGRAPHIC SPACE}\n": "él  río", None: ""}),
        (split_tags, {" A, b ,,a": ["a", "b", "", "a"], "": [""], None: None}),
        (lambda text: primary_tag(split_tags(text)), {"B, a": "b", None: "unknown"}),
        (
            to_number,
            {
                " 2019.0 ": 2019.0,
                "-.5e1": -5.0,
                "1d": None,
                "NaN": None,
                "1,5": None,
                "": None,
            },
        ),
        (
            extract_number,
            {"1 h 30 min": 1.0, "unknown": None, "99999999999999999999 min": 1e20},
        ),
        (log_transform, {"0": 0.0, "-1": None, "Infinity": None}),
        (
            lambda text: rounded_ratio(lit(21), to_number(text), 4),
            {"32": 0.6562, "0": None},
        ),
        (
            lambda text: to_bits(col(text).cast("int"), 5),
            {"4": [1, 0, 0], "1": [0, 0, 1]},
        ),
        (lambda text: to_bits(col(text).cast("int"), 1), {"0": [0]}),
    ],
)
def test_column_functions(spark, function, cases):
    df = create_small_dataframe(spark, [(text,) for text in cases], "text string")
    assert dict(to_tuples(df.select("text", function("text")))) == cases
