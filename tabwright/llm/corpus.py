"""Read corpus tables and filter them by id, avoiding a shuffle of the text where possible."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    make_valid_utf8,
    shiftright,
)

from tabwright.functions.columns import quoted
from tabwright.operators.joins import BROADCAST_BYTES, Lookup
from tabwright.runtime import materialize_with_metrics
from tabwright.sources.storage import Location
from tabwright.sources.versions import get_current_paths

# Number of low-order id bits used as the bit index within a 64-bit bitmap word.
_BIT_INDEX_BITS = 6


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    paths = get_current_paths(Location(spark, folder) / f"{name}.parquet")
    if not paths:
        raise FileNotFoundError(f"{folder} has no {name}.parquet")
    return spark.read.parquet(*paths)


def column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots."""
    return col(quoted(name))


def sanitize_text(name: str) -> Column:
    """Return a text column that is safe to decode: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(column(name)), lit(""))


def identified(df: DataFrame, id_column: str) -> DataFrame:
    """Return the rows with a non-null id."""
    return df.filter(column(id_column).isNotNull())


def select_id_and_text(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Select (doc_id, text), dropping null ids and sanitizing the text."""
    doc_id = column(id_column).cast("long").alias("doc_id")
    return identified(docs, id_column).select(
        doc_id, sanitize_text(text_column).alias("text")
    )


def with_ids(docs: DataFrame, ids: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Return the rows of ``docs`` whose id is in the single-column DataFrame ``ids``."""
    return _join_id_bitmap(docs, ids, id_column, "left_semi")


def without_ids(
    docs: DataFrame, ids: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return the rows of ``docs`` whose id is non-null and not in the single-column DataFrame ``ids``."""
    return _join_id_bitmap(docs, ids, id_column, "left_anti")


def select_kept_documents(
    docs: DataFrame, keep_flags: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Return one row of ``docs`` per kept id. ``keep_flags`` has a (doc_id, kept) row for each input row."""
    flags_by_id = keep_flags.groupBy("doc_id").agg(
        bool_or("kept").alias("kept"), (count("*") > 1).alias("repeated")
    )
    dropped_or_repeated, n_repeated = materialize_with_metrics(
        flags_by_id.filter(~col("kept") | col("repeated")), count_if("kept")
    )
    unique_docs = without_ids(docs, dropped_or_repeated.select("doc_id"), id_column)
    if not n_repeated:
        return unique_docs
    repeated_docs = with_ids(
        docs, dropped_or_repeated.filter("kept").select("doc_id"), id_column
    )
    return unique_docs.union(repeated_docs.dropDuplicates([id_column]))


def _join_id_bitmap(
    docs: DataFrame, ids: DataFrame, id_column: str, how: str
) -> DataFrame:
    """Join ``docs`` to a sparse bitmap of ``ids`` that has one row per non-empty 64-bit word.

    The bitmap is broadcast if small enough. Otherwise both sides are shuffled by word index, which has no hot keys.
    """
    index_column, word_column = (
        max(docs.columns, key=len) + suffix for suffix in ("_run", "_word")
    )
    addresses = ids.toDF("id").dropna().select(*_bitmap_address(col("id")))
    words = addresses.groupBy("run").agg(
        bit_or(expr("shiftleft(1L, place)")).alias("word")
    )
    bitmap = Lookup.of(words)
    strategy = "broadcast" if bitmap.size <= BROADCAST_BYTES else "merge"
    word_index, bit_index = _bitmap_address(column(id_column))
    join_condition = (word_index == column(index_column)) & (
        bit_get(column(word_column), bit_index) == 1
    )
    return identified(docs, id_column).join(
        bitmap.table.toDF(index_column, word_column).hint(strategy), join_condition, how
    )


def _bitmap_address(doc_id: Column) -> tuple[Column, Column]:
    numeric_id = doc_id.cast("long")
    bit_index = numeric_id.bitwiseAND(2**_BIT_INDEX_BITS - 1).cast("int")
    return shiftright(numeric_id, _BIT_INDEX_BITS).alias("run"), bit_index.alias(
        "place"
    )
