"""Read and write tables stored as ``<name>.parquet`` or ``<name>.csv``: a file, directory or versioned directory.

Reads and writes use the same layout, so one job's output directory can be the next job's input.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabwright.runtime import run_in_parallel, new_scratch_dir, create_small_dataframe
from tabwright.sources.csv_tables import MISSING_MARKERS, read_csv, write_csv
from tabwright.sources.schemas import VERBATIM_TABLES, get_table_schema
from tabwright.sources.storage import Location
from tabwright.sources.versions import PARTITION_COLUMN, get_current_paths, new_version


def find_table(spark: SparkSession, folder: str, name: str) -> Location | None:
    """Locate the named table in ``folder``, preferring Parquet. Return ``None`` if no complete copy exists."""
    candidates = (
        Location(spark, folder) / f"{name}.{extension}"
        for extension in ("parquet", "csv")
    )
    return next((table for table in candidates if get_current_paths(table)), None)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. CSV files must include the schema's first column, the row key."""
    table = find_table(spark, folder, name)
    schema = get_table_schema(name)
    if table is None:
        raise FileNotFoundError(f"{folder} has neither {name}.parquet nor {name}.csv")
    if table.path.endswith(".csv"):
        markers = () if name in VERBATIM_TABLES else MISSING_MARKERS
        return read_csv(
            spark, get_current_paths(table), schema, markers, required=schema.names[:1]
        )
    return load(table, schema)


def load(
    table: Location,
    schema: StructType,
    partition_filter: Callable[[str], bool] | None = None,
) -> DataFrame:
    """Load a stored table's current rows, optionally pruning partitions; empty if the table was never written."""
    paths = get_current_paths(table, partition_filter)
    if not paths:
        return create_small_dataframe(table.spark, [], schema)
    if table.path.endswith(".csv"):
        return read_csv(table.spark, paths, schema, missing_markers=())
    return table.spark.read.schema(schema).parquet(*paths)


def write_table(df: DataFrame, table: Location) -> None:
    """Write ``df`` as a new version of the table, choosing the format from the path's extension."""
    with new_version(table) as version:
        if table.path.endswith(".csv"):
            write_csv(df, version.path)
        else:
            df.write.parquet(version.path)


def overwrite_partitions(
    df: DataFrame, table: Location, partition_expr: Column
) -> None:
    """Atomically overwrite the partitions of a Parquet table that have rows in ``df``."""
    with new_version(table, in_parts=True) as version:
        df.withColumn(PARTITION_COLUMN, partition_expr).write.partitionBy(
            PARTITION_COLUMN
        ).parquet(version.path)


def write_outputs(
    spark: SparkSession,
    output_dir: str | None,
    tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
) -> Location:
    """Write a job's tables, keyed by file name, in parallel and return the output directory.

    If building a DataFrame triggers Spark actions, pass a callable so that those also run in parallel.
    """
    folder = resolve_output_location(spark, output_dir)

    def write_output(name: str) -> None:
        table = tables[name]
        write_table(table if isinstance(table, DataFrame) else table(), folder / name)

    run_in_parallel(spark, *[partial(write_output, name) for name in tables])
    return folder


def resolve_output_location(spark: SparkSession, output_dir: str | None) -> Location:
    """Return the location of ``output_dir``, defaulting to a new path under the shared checkpoint directory."""
    return Location(spark, output_dir or new_scratch_dir(spark))
