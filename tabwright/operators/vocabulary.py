"""Vocabularies: the distinct values of a string column, indexed from 0 in code-point order, null last.

A small vocabulary is inlined in the plan as a literal and encodes rows without a shuffle. A large one is kept as
a lookup table and encodes with a join. :func:`learn_vocabularies` chooses between them based on cardinality.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    collect_list,
    lit,
    nullif,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from tabwright.functions.literals import array_literal
from tabwright.operators.joins import Lookup, join_lookup
from tabwright.operators.ranking import add_row_numbers
from tabwright.runtime import create_small_dataframe

MAX_INLINE_VALUES = 512


@dataclass(frozen=True)
class InlineVocabulary:
    """A vocabulary small enough to inline as an array literal and search for each row."""

    values: tuple[str | None, ...]

    @property
    def size(self) -> int:
        return len(self.values)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary as a (code, value) DataFrame."""
        return create_small_dataframe(
            spark, enumerate(self.values), "code int, value string"
        )

    def encode(
        self, df: DataFrame, keys: Sequence[str], value: Column, output_col: str
    ) -> DataFrame:
        """Add ``output_col`` with the code of ``value``, or null if it is out of vocabulary."""
        return df.withColumn(output_col, self._code(value))

    def encode_lists(
        self, df: DataFrame, keys: Sequence[str], input_col: str, output_col: str
    ) -> DataFrame:
        """Encode an array column, preserving element order. Out-of-vocabulary elements get a null code."""
        return df.withColumn(output_col, transform(input_col, self._code))

    def _code(self, value: Column) -> Column:
        position = array_position(array_literal(self.values, "string"), value)
        null_code = self.size - 1 if None in self.values else None
        return (
            when(value.isNull(), null_code)
            .otherwise(nullif(position, lit(0)) - 1)
            .cast("int")
        )


@dataclass(frozen=True)
class TableVocabulary:
    """A table-backed vocabulary of any size, with the :class:`InlineVocabulary` interface. ``keys`` identify a row."""

    entries: Lookup

    @property
    def size(self) -> int:
        return self.entries.rows

    def table(self, spark: SparkSession) -> DataFrame:
        return self.entries.table

    def encode(
        self, df: DataFrame, keys: Sequence[str], value: Column, output_col: str
    ) -> DataFrame:
        lookup = self.entries.select(
            col("value").alias("_value"), col("code").alias(output_col)
        )
        return join_lookup(
            df.withColumn("_value", value), lookup, ["_value"], keys
        ).drop("_value")

    def encode_lists(
        self, df: DataFrame, keys: Sequence[str], input_col: str, output_col: str
    ) -> DataFrame:
        exploded_df = df.select(*keys, posexplode(input_col).alias("_slot", "_item"))
        encoded_df = self.encode(exploded_df, keys, col("_item"), "_code")
        ordered_codes = sort_array(collect_list(struct("_slot", "_code")))["_code"]
        joined_df = df.join(
            encoded_df.groupBy(*keys).agg(ordered_codes.alias(output_col)),
            list(keys),
            "left",
        )
        return joined_df.withColumn(
            output_col,
            when(array_size(input_col) == 0, array()).otherwise(col(output_col)),
        )


Vocabulary = InlineVocabulary | TableVocabulary


def learn_vocabularies(
    df: DataFrame, inline_limit: int = MAX_INLINE_VALUES
) -> dict[str, Vocabulary]:
    """Fit a vocabulary for every column of ``df``, in one scan if their combined size is within ``inline_limit``."""
    distinct_rows = (
        df.unpivot([], None, "column", "value")
        .distinct()
        .limit(inline_limit + 1)
        .collect()
    )
    if len(distinct_rows) <= inline_limit:
        sorted_rows = sorted(
            distinct_rows, key=lambda row: (row.value is None, row.value or "")
        )
        return {
            name: InlineVocabulary(
                tuple(v for column, v in sorted_rows if column == name)
            )
            for name in df.columns
        }
    if len(df.columns) > 1:
        return {
            name: fit_vocabulary(df.select(name), inline_limit) for name in df.columns
        }
    numbered_df = add_row_numbers(
        df.toDF("value").distinct(), [], [col("value").isNull(), "value"], "position"
    )
    entries_df = numbered_df.select(
        (col("position") - 1).cast("int").alias("code"), "value"
    )
    return {df.columns[0]: TableVocabulary(Lookup.of(entries_df))}


def fit_vocabulary(df: DataFrame, inline_limit: int = MAX_INLINE_VALUES) -> Vocabulary:
    """Fit a vocabulary on a single-column DataFrame."""
    (vocabulary,) = learn_vocabularies(df, inline_limit).values()
    return vocabulary
