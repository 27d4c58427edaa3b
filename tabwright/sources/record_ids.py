"""Stable surrogate keys for records delivered without IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tabwright.operators.ranking import add_row_numbers
from tabwright.sources.storage import Location
from tabwright.sources.tables import load, overwrite_partitions


def append_with_ids(
    table: Location, records_df: DataFrame, id_column: str
) -> DataFrame:
    """Append records from files not yet loaded into ``table`` and return the full table.

    IDs are assigned in ``file_id``, ``record_no`` order, continuing from the maximum existing ID. Each load commits
    one new partition atomically, so existing rows are never rewritten and loads are idempotent.
    """
    schema = records_df.select(
        lit(0).cast("bigint").alias(id_column), "*"
    ).schema.toNullable()
    existing_df = load(table, schema)
    max_id = existing_df.agg(F.max(id_column)).first()[0] or 0
    new_df = records_df.join(
        existing_df.select("file_id").distinct(), "file_id", "left_anti"
    )
    numbered_df = add_row_numbers(new_df, [], ["file_id", "record_no"], id_column)
    overwrite_partitions(
        numbered_df.withColumn(id_column, col(id_column) + max_id).to(schema),
        table,
        lit(max_id + 1),
    )
    return load(table, schema)
