"""Ingestion and schema inference for the CSV feeds.

Files are read from ``<source>/deliveries/<feed>/*.csv`` if that directory exists, and otherwise from the
``csv_files`` table, which holds one whole file per row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, posexplode, when

from tabwright.operators.joins import join_lookup
from tabwright.runtime import materialize
from tabwright.sources.csv_tables import infer_types
from tabwright.sources.deliveries import is_record, read_deliveries, parse_records
from tabwright.sources.record_ids import append_with_ids
from tabwright.sources.schemas import FEED_TABLES, get_feed_schema, get_table_schema
from tabwright.sources.tables import (
    write_outputs,
    load,
    resolve_output_location,
    write_table,
)

TARGET_COLUMNS = ("label", "survived")


def catalog_csv_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest the catalog feed into a typed table, leaving text unchanged and quarantining overlong records."""
    return _ingest_feed(spark, source, output, "catalog", strict=False)


def finance_csv_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest the finance feed into a typed table, quarantining records that are overlong or have invalid numbers."""
    return _ingest_feed(spark, source, output, "finance", strict=True)


def passenger_csv_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest the passenger feed into a typed table, nulling unparseable numbers and quarantining overlong records."""
    return _ingest_feed(spark, source, output, "passengers", strict=False)


def finance_csv_assign_ids(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Assign stable surrogate keys to valid finance records and write ``finance_panel`` for downstream jobs.

    Subsequent runs with the same output append records from new files and preserve existing keys.
    """
    return _assign_ids(spark, source, output, "finance", strict=True)


def passenger_csv_assign_ids(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Assign stable surrogate keys to valid passenger records and write ``ship_passengers`` for downstream jobs."""
    return _assign_ids(spark, source, output, "passengers", strict=False)


def catalog_csv_assign_ids(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Assign stable surrogate keys to valid catalog records and write ``catalog_titles`` for downstream jobs."""
    return _assign_ids(spark, source, output, "catalog", strict=False)


def csv_schema_inference(spark: SparkSession, source: str) -> DataFrame:
    """Infer each feed's column types and modelling roles from all its records, without sampling."""
    column_name = col("column_name")
    cells = (
        read_deliveries(spark, source)
        .filter(~col("overlong"))
        .select("*", posexplode("header").alias("slot", "column_name"))
        .filter(
            (column_name != "")
            & (array_position("header", column_name) == col("slot") + 1)
        )
        .withColumn("value", when(is_record(), get("fields", "slot")))
    )
    role = (
        when(column_name.isin(*TARGET_COLUMNS), "target")
        .when(col("inferred_type") == "string", "categorical")
        .otherwise("numeric")
    )
    return infer_types(cells, ["feed", "column_name"], is_record()).withColumn(
        "role", role
    )


def _ingest_feed(
    spark: SparkSession, source: str, output: str | None, feed: str, strict: bool
) -> DataFrame:
    records = _read_validated_records(spark, source, feed, strict)
    valid_df = records.filter(col("reason").isNull()).select(
        "file_id", *get_feed_schema(feed).names
    )
    tables = {
        f"{feed}_records.parquet": valid_df,
        f"{feed}_rejects.parquet": lambda: _get_rejected_records(
            _add_record_numbers(records)
        ),
    }
    return load(
        write_outputs(spark, output, tables) / f"{feed}_records.parquet",
        valid_df.schema,
    )


def _assign_ids(
    spark: SparkSession, source: str, output: str | None, feed: str, strict: bool
) -> DataFrame:
    output_dir, (id_column, *columns) = (
        resolve_output_location(spark, output),
        get_table_schema(FEED_TABLES[feed]).names,
    )
    records = _add_record_numbers(_read_validated_records(spark, source, feed, strict))
    rejected_df = _get_rejected_records(records)
    rejects_path = output_dir / f"{feed}_rejects.parquet"
    write_table(
        load(rejects_path, rejected_df.schema).union(rejected_df).distinct(),
        rejects_path,
    )
    valid_df = records.filter(col("reason").isNull()).select(
        "file_id", "record_no", *columns
    )
    return append_with_ids(
        output_dir / f"{FEED_TABLES[feed]}.parquet", valid_df, id_column
    )


def _read_validated_records(
    spark: SparkSession, source: str, feed: str, strict: bool
) -> DataFrame:
    """Parse the feed once and materialise the typed records, retaining raw text only for rejected ones."""
    parsed_df = parse_records(
        read_deliveries(spark, source, feed), get_feed_schema(feed), strict
    )
    return materialize(
        parsed_df.withColumn("record", when(col("reason").isNotNull(), col("record")))
    )


def _add_record_numbers(records: DataFrame) -> DataFrame:
    """Add ``record_no``, the 1-based position of each record within its file."""
    first_lines = records.groupBy("file_id").agg(F.min("line").alias("first_line"))
    joined_df = join_lookup(records, first_lines, ["file_id"], ["line"])
    return joined_df.withColumn("record_no", col("line") - col("first_line") + 1)


def _get_rejected_records(records: DataFrame) -> DataFrame:
    return records.filter(col("reason").isNotNull()).select(
        "file_id", "record_no", "record", "reason"
    )


JOBS = (
    catalog_csv_ingest,
    finance_csv_ingest,
    passenger_csv_ingest,
    catalog_csv_assign_ids,
    finance_csv_assign_ids,
    passenger_csv_assign_ids,
    csv_schema_inference,
)
