"""Encoders for categorical columns and tag lists. ``keys`` always names the columns that identify a row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    coalesce,
    col,
    explode,
    get,
    sort_array,
    transform,
    when,
)

from tabwright.functions.columns import prevent_inlining
from tabwright.functions.literals import array_literal
from tabwright.functions.numbers import to_bits
from tabwright.operators.joins import Lookup, join_lookup
from tabwright.operators.ranking import add_row_numbers
from tabwright.operators.vocabulary import Vocabulary, fit_vocabulary


def group_rare_categories(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    max_count: int = 1,
    replacement: str = "others",
) -> DataFrame:
    """Replace values that occur at most ``max_count`` times with ``replacement``. Nulls are preserved."""
    rare_df = (
        df.groupBy(column)
        .count()
        .filter(col(column).isNotNull() & (col("count") <= max_count))
    )
    flagged_df = fit_vocabulary(rare_df.select(column)).encode(
        df, keys, col(column), "_rare"
    )
    return flagged_df.withColumn(
        column, when(col("_rare").isNull(), col(column)).otherwise(replacement)
    ).drop("_rare")


def encode_by_first_occurrence(
    df: DataFrame, key: str, column: str
) -> tuple[DataFrame, DataFrame]:
    """Encode the k distinct values as 0 to k - 1, ordered by their minimum ``key``.

    Returns the rows with ``code`` and ``bits`` added, and the value-to-code mapping. ``bits`` is the binary
    encoding of the code, which represents k values in about log2(k) features.
    """
    ranked_df = add_row_numbers(
        df.groupBy(column).agg(F.min(key).alias(key)), [], [key], "_position"
    )
    code_lookup = Lookup.of(
        ranked_df.select(column, (col("_position") - 1).alias("code"))
    )
    return (
        join_lookup(df, code_lookup, [column], [key]).withColumn(
            "bits", to_bits("code", code_lookup.rows)
        ),
        code_lookup.table,
    )


def fit_tag_vocabulary(df: DataFrame, column: str, min_count: int = 1) -> Vocabulary:
    """Fit a vocabulary of tags that occur at least ``min_count`` times, counting duplicates within a list."""
    tags_df = df.select(explode(column).alias("tag"))
    if min_count > 1:
        tags_df = (
            tags_df.groupBy("tag")
            .count()
            .filter(col("count") >= min_count)
            .select("tag")
        )
    return fit_vocabulary(tags_df)


def encode_tags(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    vocabulary: Vocabulary,
    output_col: str,
) -> DataFrame:
    """Add a sparse multi-label encoding: the distinct codes of each row's known tags, in ascending order."""
    codes = sort_array(array_distinct(array_compact(output_col)))
    return vocabulary.encode_lists(df, keys, column, output_col).withColumn(
        output_col, coalesce(codes, array())
    )


def keep_known_tags(
    df: DataFrame, keys: Sequence[str], column: str, vocabulary: Vocabulary
) -> DataFrame:
    """Remove out-of-vocabulary tags, preserving order and duplicates, and add ``n_removed``."""
    known_tags = F.filter(column, lambda _, index: get("_codes", index).isNotNull())
    encoded_df = vocabulary.encode_lists(df, keys, column, "_codes")
    n_removed = array_size("_codes") - array_size(array_compact("_codes"))
    return encoded_df.withColumns({column: known_tags, "n_removed": n_removed}).drop(
        "_codes"
    )


def with_multi_hot(
    df: DataFrame, positions: Column, index_range: range, output_col: str
) -> DataFrame:
    """Add a dense multi-hot array: for each index in ``index_range``, 1 if it is in ``positions``, else 0."""
    flags = transform(
        array_literal(index_range, "int"),
        lambda index: array_contains("_set", index).cast("int"),
    )
    return (
        df.withColumn("_set", prevent_inlining(array_compact(positions)))
        .withColumn(output_col, flags)
        .drop("_set")
    )
