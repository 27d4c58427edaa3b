"""Helpers for reading tables as streams and running streaming queries over all available input."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabwright.sources.deliveries import (
    DELIVERY_FOLDER,
    cell_lines,
    get_feed_name,
    read_file_lines,
)
from tabwright.sources.schemas import get_table_schema
from tabwright.sources.storage import Location
from tabwright.sources.tables import load, write_table
from tabwright.sources.versions import list_complete_versions

FILES_PER_BATCH = 1000
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_table_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files in ``<folder>/<name>.parquet`` using the table's declared schema.

    A versioned table is supported only if it has exactly one complete version: a new version repeats the
    old rows, which the stream would count twice.
    """
    table = Location(spark, folder) / f"{name}.parquet"
    if not table.exists():
        raise FileNotFoundError(f"A stream needs the Parquet table {table.path}")
    if (versions := list_complete_versions(table)) is not None:
        if len(versions) != 1:
            raise ValueError(
                f"{table.path} has {len(versions)} complete versions; a stream can follow only one."
            )
        input_location = versions[0]
    else:
        # The file source rejects a path to a single file, but accepts a glob that matches only that file.
        input_location = (
            table
            if table.is_folder()
            else Location(spark, folder) / f"{name}.{{parquet}}"
        )
    reader = spark.readStream.schema(get_table_schema(name)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(input_location.path, recursiveFileLookup=versions is not None)


def read_delivery_stream(
    spark: SparkSession, source: str, feed: str, files_per_batch: int = FILES_PER_BATCH
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return a stream of CSV files and a function that reads the feed's lines from a micro-batch of them.

    If ``source`` has a delivery folder, only paths are streamed, so that each file is parsed with its own header.
    """
    folder = Location(spark, source) / DELIVERY_FOLDER
    if not folder.is_folder():
        return (
            read_table_stream(spark, source, "csv_files", files_per_batch).filter(
                col("feed") == feed
            ),
            cell_lines,
        )

    def read_lines(batch: DataFrame) -> DataFrame:
        return read_file_lines(
            spark, [path for (path,) in batch.collect() if get_feed_name(path) == feed]
        )

    options = {
        "maxFilesPerTrigger": files_per_batch,
        "recursiveFileLookup": True,
        "pathGlobFilter": "*.csv",
    }
    return (
        spark.readStream.load(
            folder.path, "binaryFile", _BINARY_FILE_SCHEMA, **options
        ).select("path"),
        read_lines,
    )


def catch_up(
    stream: DataFrame,
    table: Location,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Process all input that has arrived since the last checkpoint for ``table``, then stop.

    An interrupted micro-batch is replayed with the same batch id, so ``write_batch``
    must be idempotent.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=f"{table.path}.progress")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def maintain_summary(
    build_aggregate: Callable[[SparkSession], DataFrame], table: Location
) -> DataFrame:
    """Keep ``table`` in sync with a low-cardinality streaming aggregate, and return its rows.

    A stream has one state store per shuffle partition and commits each in every batch. The aggregate is therefore
    built in a separate session, with shuffle partitions capped at the number of cores.
    """
    session = table.spark.newSession()
    cores = table.spark.sparkContext.defaultParallelism
    for key, value in table.spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set(
        SHUFFLE_PARTITIONS_KEY,
        min(int(session.conf.get(SHUFFLE_PARTITIONS_KEY)), cores),
    )
    aggregate = build_aggregate(session)
    catch_up(
        aggregate,
        table,
        lambda batch, _: write_table(batch.repartition(1), table),
        "complete",
    )
    return load(table, aggregate.schema)
