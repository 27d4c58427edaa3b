"""Null-safe equi-joins that handle skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sqrt,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BooleanType, NumericType, StringType

from tabwright.functions.numbers import nan_to_null, to_number
from tabwright.functions.text import normalize_text
from tabwright.operators.relational import union_all
from tabwright.runtime import materialize_with_metrics

BROADCAST_BYTES = 16 * 2**20
MIN_ROWS_PER_SALT = 20_000
MAX_ROWS_PER_SALT = 4_000_000
NORMALIZED_KEYS = ("_name", "_number")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_ids: Sequence[str],
    right_ids: Sequence[str] = (),
    how: str = "inner",
    min_rows_per_salt: int = MIN_ROWS_PER_SALT,
    max_rows_per_salt: int = MAX_ROWS_PER_SALT,
) -> DataFrame:
    """Perform an inner or left join, salting skewed keys to spread their rows across tasks.

    A first pass counts rows per key hash. Rows with a skewed key are assigned to salt buckets by a hash of their
    ids, and the other side's rows are replicated once per bucket. The right side is also salted if ``right_ids``
    is given (inner joins only). Each bucket reads or produces at most roughly ``max_rows_per_salt`` rows.
    """
    if how not in ("inner", "left") or (right_ids and how != "inner"):
        raise ValueError("Use an inner join, or a left join without right_ids.")
    key_hash = xxhash64(*[col(name).cast(left.schema[name].dataType) for name in on])
    sides = [side.withColumn("_key_hash", key_hash) for side in (left, right)]
    salt_counts_df = _shares(
        sides if right_ids else sides[:1], min_rows_per_salt, max_rows_per_salt
    )
    if salt_counts_df is None:
        return null_safe_join(left, right, on, how)

    sides, salt_cols = [
        side.join(broadcast(salt_counts_df), "_key_hash", "left") for side in sides
    ], []
    for side_index, ids in enumerate(
        [left_ids, right_ids] if right_ids else [left_ids]
    ):
        salt_col = f"_salt{side_index}"
        n_salts = coalesce(f"_shares{side_index}", lit(1))
        sides[side_index] = sides[side_index].withColumn(
            salt_col, pmod(xxhash64(*ids), n_salts)
        )
        sides[1 - side_index] = sides[1 - side_index].withColumn(
            salt_col, explode(sequence(lit(0), n_salts - 1))
        )
        salt_cols.append(salt_col)
    return null_safe_join(
        *[side.drop(*salt_counts_df.columns) for side in sides], [*on, *salt_cols], how
    ).drop(*salt_cols)


def _shares(
    sides: Sequence[DataFrame], min_rows: int, max_rows: int
) -> DataFrame | None:
    """Return the number of salt buckets per side for each skewed key, or ``None`` if no key is skewed.

    A key is skewed if its estimated output exceeds the target rows per task, so there are at most four skewed keys
    per shuffle partition, or one per ``max_rows`` output rows.
    """
    tagged_df = union_all(
        *[
            side.select("_key_hash", lit(side_index).alias("side"))
            for side_index, side in enumerate(sides)
        ]
    )
    row_counts = [
        greatest(count_if(col("side") == side), lit(1.0)).alias(f"rows{side}")
        for side in (0, 1)
    ]
    output_rows = col("rows0") * col("rows1")
    large_keys_df, total_rows, largest_key_rows = materialize_with_metrics(
        tagged_df.groupBy("_key_hash").agg(*row_counts).filter(output_rows > min_rows),
        F.sum(output_rows),
        F.max(output_rows),
    )
    target_tasks = 4 * int(
        sides[0].sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_task = min(max_rows, max(min_rows, total_rows / target_tasks))
    if largest_key_rows <= rows_per_task:
        return None
    # Using equally sized buckets on both sides minimizes row replication.
    n_tasks = ceil(output_rows / rows_per_task)
    n_right_salts = least(
        greatest(floor(sqrt(n_tasks * col("rows1") / col("rows0"))), lit(1)), n_tasks
    )
    return large_keys_df.filter(n_tasks > 1).select(
        "_key_hash",
        ceil(n_tasks / n_right_salts).alias("_shares0"),
        n_right_salts.alias("_shares1"),
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left side's join keys."""
    right_aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


@dataclass(frozen=True)
class Lookup:
    """A materialized table with one row per key, plus size statistics for choosing a safe join strategy."""

    table: DataFrame
    rows: int
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        return cls(
            *materialize_with_metrics(df, count("*"), F.sum(_estimate_row_bytes(df)))
        )

    def select(self, *columns: Column | str) -> "Lookup":
        """Select or rename columns, keeping the original size estimate as an upper bound."""
        return replace(self, table=self.table.select(*columns))


def join_lookup(
    df: DataFrame,
    lookup: Lookup | DataFrame,
    on: Sequence[str],
    ids: Sequence[str],
    how: str = "left",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Enrich ``df`` with the columns of ``lookup``, which must have one row per key.

    A lookup that fits in ``broadcast_bytes`` is broadcast to avoid shuffling ``df``. Otherwise the join is salted
    by ``ids``, which distinguish rows of ``df`` with the same join key.
    """
    materialized = lookup if isinstance(lookup, Lookup) else Lookup.of(lookup)
    if materialized.size <= broadcast_bytes:
        return null_safe_join(df, broadcast(materialized.table), on, how)
    return salted_join(df, materialized.table.hint("merge"), on, ids, how=how)


def join_batch(
    df: DataFrame,
    batch_df: DataFrame,
    on: Sequence[str],
    ids: Sequence[str],
    batch_ids: Sequence[str],
) -> DataFrame:
    """Inner join ``df`` to an incoming batch, broadcasting small batches to avoid shuffling ``df``."""
    materialized = Lookup.of(batch_df)
    if materialized.size <= BROADCAST_BYTES:
        return null_safe_join(df, broadcast(materialized.table), on)
    return salted_join(df, materialized.table, on, ids, batch_ids)


def _estimate_row_bytes(df: DataFrame) -> Column:
    row_bytes = lit(8 * (1 + len(df.columns)))
    for field in df.schema:
        if isinstance(field.dataType, NumericType | BooleanType):
            continue
        if isinstance(field.dataType, StringType):
            variable_bytes = octet_length(field.name)
        elif isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, NumericType
        ):
            variable_bytes = 8 * array_size(field.name) + 16
        else:
            variable_bytes = octet_length(to_json(struct(field.name)))
        row_bytes += coalesce(variable_bytes, lit(0))
    return row_bytes


def with_normalized_keys(df: DataFrame, text_key: str, numeric_key: str) -> DataFrame:
    """Add the ``NORMALIZED_KEYS`` columns, which :func:`merge_normalized` uses as join keys."""
    is_string = isinstance(df.schema[numeric_key].dataType, StringType)
    numeric_value = (
        to_number(numeric_key)
        if is_string
        else nan_to_null(col(numeric_key).cast("double"))
    )
    return df.withColumns(
        dict(zip(NORMALIZED_KEYS, (normalize_text(text_key), numeric_value)))
    )


def merge_normalized(
    left: DataFrame,
    right: DataFrame,
    text_key: str,
    numeric_key: str,
    ids: tuple[str, str],
    suffixes: tuple[str, str],
) -> DataFrame:
    """Join two sources that have no common id on normalized text and numeric keys.

    Text keys match ignoring case and surrounding whitespace; numeric keys stored as strings are parsed as decimals.
    Both comparisons are null-safe. The left side's numeric key is kept, and other columns present on
    both sides get their side's suffix.
    """
    overlapping_cols = (set(left.columns) & set(right.columns)) - {numeric_key}

    def prepare_side(side: DataFrame, suffix: str) -> DataFrame:
        keyed_df = with_normalized_keys(side, text_key, numeric_key)
        return keyed_df.withColumnsRenamed(
            {name: name + suffix for name in overlapping_cols}
        )

    left_keyed_df = prepare_side(left, suffixes[0])
    right_keyed_df = prepare_side(right, suffixes[1]).drop(numeric_key)
    return salted_join(
        left_keyed_df, right_keyed_df, NORMALIZED_KEYS, ids[:1], ids[1:]
    ).drop(*NORMALIZED_KEYS)
