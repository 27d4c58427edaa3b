"""Upsert into a partitioned Parquet table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from tabwright.functions.columns import as_column
from tabwright.operators.joins import BROADCAST_BYTES, Lookup, null_safe_join
from tabwright.operators.relational import get_latest_per_key
from tabwright.runtime import collect_bounded
from tabwright.sources.storage import Location
from tabwright.sources.tables import load, overwrite_partitions

MAX_PARTITIONS = 1_000_000


def upsert(
    table: Location,
    updates_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    partition_expr: Column | str,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> None:
    """Merge ``updates_df`` into the table, keeping the latest row per key according to ``order_by``.

    Only affected partitions are read and rewritten. ``partition_expr`` must derive the partition value from the
    keys, using only letters, digits, '-' and '_'. The ordering columns are stored with each row, so replayed or
    out-of-order batches produce the same table. For small batches, the keys are broadcast to avoid shuffling
    unmatched rows.
    """
    batch = Lookup.of(get_latest_per_key(updates_df, keys, order_by))
    partition_col = as_column(partition_expr).cast("string")
    affected_partitions = {
        row[0]
        for row in collect_bounded(
            batch.table.select(partition_col).distinct(), MAX_PARTITIONS, "parts"
        )
    }
    existing_df = load(
        table, updates_df.schema, lambda partition: partition in affected_partitions
    )
    if batch.size <= broadcast_bytes:
        keys_df = broadcast(batch.table.select(*keys))
        matched_df, unmatched_df = (
            null_safe_join(existing_df, keys_df, keys, how)
            for how in ("left_semi", "left_anti")
        )
        merged_df = get_latest_per_key(
            matched_df.union(batch.table), keys, order_by
        ).union(unmatched_df)
    else:
        merged_df = get_latest_per_key(
            existing_df.union(batch.table), keys, order_by
        ).repartition(partition_col)
    overwrite_partitions(merged_df, table, partition_col)
