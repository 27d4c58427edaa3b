"""Streaming jobs. Each processes all available input, stops, and returns its output table.

When rerun with the same ``output``, a job resumes from its checkpoint without losing or duplicating input.
"""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    lit,
    unix_seconds,
)
from pyspark.sql.types import StructType

from tabwright.evaluation.binary import (
    CONFUSION_COUNTS,
    threshold_metrics,
    filter_valid_scores,
)
from tabwright.functions.numbers import to_number
from tabwright.operators.joins import NORMALIZED_KEYS, join_batch, with_normalized_keys
from tabwright.operators.profiling import merge_moments, moment_aggregates
from tabwright.operators.relational import unpivot_numeric_columns
from tabwright.plans.catalog import without_nan
from tabwright.plans.passengers import NUMERIC_COLUMNS as PASSENGER_NUMBERS
from tabwright.plans.risk import FILING_KEYS, load_or_train_risk_model
from tabwright.runtime import (
    materialize,
    materialize_with_metrics,
    create_small_dataframe,
)
from tabwright.sources.deliveries import is_record, named_field
from tabwright.sources.tables import (
    load,
    resolve_output_location,
    read_table,
    write_table,
    overwrite_partitions,
)
from tabwright.streaming.runner import (
    FILES_PER_BATCH,
    catch_up,
    maintain_summary,
    read_delivery_stream,
    read_table_stream,
)

SECONDS_PER_DAY = 86_400
MATCH_SCHEMA = "show_id bigint, rating_id bigint, title_base string, release_year int, imdb_score double, imdb_votes double"
PROFILE_SCHEMA = "feature string, n bigint, n_missing bigint, mean double, variance double, minimum double, maximum double"
SCORE_SCHEMA = "filing_id bigint, unit_id bigint, anio int, prob double, predicted int"


def stream_catalog_match(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Join incoming ratings to the title catalog and append the matches to the output table.

    The catalog's join keys are normalised once per run. Each batch writes its own partition, which a retry overwrites.
    """
    table = resolve_output_location(spark, output) / "catalog_matches.parquet"
    schema = StructType.fromDDL(MATCH_SCHEMA)

    @cache
    def load_catalog() -> DataFrame:
        titles = with_normalized_keys(
            read_table(spark, source, "catalog_titles"), "title", "release_year"
        )
        return materialize(
            titles.select(
                *NORMALIZED_KEYS,
                "show_id",
                titles.title.alias("title_base"),
                "release_year",
            )
        )

    def write_batch(ratings: DataFrame, batch_id: int) -> None:
        matched = join_batch(
            load_catalog(), ratings, NORMALIZED_KEYS, ["show_id"], ["rating_id"]
        )
        overwrite_partitions(matched.select(*schema.names), table, lit(batch_id))

    ratings_stream = without_nan(
        read_table_stream(spark, source, "title_ratings", files_per_batch)
    )
    keyed_ratings = with_normalized_keys(ratings_stream, "title", "release_year")
    catch_up(
        keyed_ratings.select(*NORMALIZED_KEYS, "rating_id", "imdb_score", "imdb_votes"),
        table,
        write_batch,
    )
    return load(table, schema)


def stream_daily_score_metrics(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update evaluation metrics per risk model and UTC day as scores arrive.

    There is no watermark, so late scores always count towards their event date. The state is one small row per
    model and day.
    """

    def build_daily_metrics(session: SparkSession) -> DataFrame:
        scores = filter_valid_scores(
            read_table_stream(session, source, "risk_scores", files_per_batch)
        )
        utc_day = date_from_unix_date(
            floor(unix_seconds("scored_at") / SECONDS_PER_DAY).cast("int")
        )
        return threshold_metrics(scores, ["model", utc_day.alias("score_day")]).select(
            "model",
            "score_day",
            "n",
            *CONFUSION_COUNTS,
            "accuracy",
            "f1",
            "brier",
            "log_loss",
        )

    return maintain_summary(
        build_daily_metrics,
        resolve_output_location(spark, output) / "daily_score_metrics.parquet",
    )


def stream_passenger_csv_profile(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update descriptive statistics of the passenger feed as CSV files arrive.

    Each batch's moments are merged into the stored profile, which records the batch id so replayed batches are skipped.
    """
    table = resolve_output_location(spark, output) / "passenger_profile.parquet"
    schema = StructType.fromDDL(f"{PROFILE_SCHEMA}, batch_no bigint")
    files, read_lines = read_delivery_stream(
        spark, source, "passengers", files_per_batch
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        existing_stats = load(table, schema)
        if not existing_stats.filter(col("batch_no") == batch_id).isEmpty():
            return
        records = read_lines(batch).filter(is_record() & ~col("overlong"))
        numeric_df = records.select(
            *[to_number(named_field(name)).alias(name) for name in PASSENGER_NUMBERS]
        )
        batch_stats = (
            unpivot_numeric_columns(numeric_df, PASSENGER_NUMBERS)
            .groupBy("feature")
            .agg(
                count("value").alias("n"),
                count_if(col("value").isNull()).alias("n_missing"),
                *moment_aggregates(),
            )
        )
        merged = merge_moments(batch_stats.union(existing_stats.drop("batch_no")))
        write_table(merged.withColumn("batch_no", lit(batch_id).cast("bigint")), table)

    catch_up(files, table, merge_batch)
    profile = load(table, schema).drop("batch_no")
    features = create_small_dataframe(
        spark, [(name,) for name in PASSENGER_NUMBERS], "feature string"
    )
    return features.join(profile, "feature", "left").fillna(0, ["n", "n_missing"])


def stream_filing_risk_scores(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    rounds: int = 100,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score each incoming filing once, using a risk model that is saved before the stream starts.

    A filing may be redelivered at any time. Ids are deduplicated against the output table, which avoids unbounded
    streaming state. Each partition's name includes its id range, so a batch reads only the partitions that
    overlap its own range.
    """
    folder = resolve_output_location(spark, output)
    table = folder / "filing_scores.parquet"
    schema = StructType.fromDDL(SCORE_SCHEMA)
    model = load_or_train_risk_model(spark, source, folder, rounds)

    def write_batch(filings: DataFrame, batch_id: int) -> None:
        distinct_filings, min_id, max_id = materialize_with_metrics(
            filings.distinct(), F.min("filing_id"), F.max("filing_id")
        )

        def overlaps_batch(partition: str) -> bool:
            partition_min, partition_max = map(int, partition.split("_")[1:])
            return partition_min <= max_id and min_id <= partition_max

        existing_scores = load(table, schema, overlaps_batch).filter(
            col("filing_id").between(min_id, max_id)
        )
        scored = model.score(
            distinct_filings.join(existing_scores, "filing_id", "left_anti"),
            FILING_KEYS,
        ).select(*schema.names)
        new_scores, first_id, last_id = materialize_with_metrics(
            scored, F.min("filing_id"), F.max("filing_id")
        )
        overwrite_partitions(new_scores, table, lit(f"{batch_id}_{first_id}_{last_id}"))

    catch_up(
        read_table_stream(spark, source, "finance_filings", files_per_batch),
        table,
        write_batch,
    )
    return load(table, schema)


JOBS = (
    stream_catalog_match,
    stream_daily_score_metrics,
    stream_passenger_csv_profile,
    stream_filing_risk_scores,
)
