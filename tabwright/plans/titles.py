"""Profiling and encoding jobs that process the title catalog and the audience ratings separately."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, size

from tabwright.functions.columns import prevent_inlining
from tabwright.functions.text import primary_tag, split_tags
from tabwright.operators.distributions import density_curves, histograms
from tabwright.operators.encoding import (
    encode_by_first_occurrence,
    encode_tags,
    keep_known_tags,
    fit_tag_vocabulary,
)
from tabwright.operators.profiling import approximate_distinct_counts, value_counts
from tabwright.operators.quantiles import EXTREMES, QUARTILES, exact_quantiles
from tabwright.sources.tables import write_outputs, read_table

KEYS = ("show_id",)
RATING_MEASURES = ("imdb_score", "imdb_votes")


def _read_titles(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "catalog_titles")


def catalog_value_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return value counts for the catalog's categorical columns, ranked by frequency."""
    return value_counts(
        _read_titles(spark, source), ["type", "director", "country", "rating"]
    )


def catalog_distinct_counts_approx(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the cardinality of each string column, to size an encoder before fitting it."""
    titles = _read_titles(spark, source)
    return approximate_distinct_counts(
        titles, [name for name, dtype in titles.dtypes if dtype == "string"]
    )


def catalog_genre_matrix(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return each title's main genre and sparse multi-label genre encoding. Writes the indexed vocabulary."""
    titles = _read_titles(spark, source).select(
        *KEYS, split_tags("listed_in").alias("genres")
    )
    vocabulary = fit_tag_vocabulary(titles, "genres")
    write_outputs(
        spark,
        output,
        {"genre_vocabulary.parquet": vocabulary.table(spark).toDF("genre_id", "genre")},
    )
    return encode_tags(titles, KEYS, "genres", vocabulary, "genre_ids").select(
        *KEYS,
        primary_tag("genres").alias("main_genre"),
        "genre_ids",
        lit(vocabulary.size).alias("n_genres")
    )


def catalog_filter_rare_genres(
    spark: SparkSession, source: str, output: str | None = None, *, min_count: int = 30
) -> DataFrame:
    """Remove genres that occur fewer than ``min_count`` times and drop titles with no remaining genres.

    Writes the retained genres and the number of dropped titles.
    """
    tagged_titles = _read_titles(spark, source).filter(col("listed_in").isNotNull())
    titles = tagged_titles.select(
        *KEYS, prevent_inlining(split_tags("listed_in")).alias("genres")
    )
    vocabulary = fit_tag_vocabulary(titles, "genres", min_count)
    filtered_df = keep_known_tags(titles, KEYS, "genres", vocabulary)
    has_genres = size("genres") > 0
    drop_stats = filtered_df.agg(
        count("*").alias("n_titles"), count_if(~has_genres).alias("n_titles_lost")
    )
    retained_genres = vocabulary.table(spark).toDF("genre_id", "genre")
    write_outputs(
        spark,
        output,
        {"kept_genres.parquet": retained_genres, "titles_lost.csv": drop_stats},
    )
    return filtered_df.filter(has_genres)


def director_binary_codes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Binary-encode directors, assigning codes in order of first occurrence. Writes the mapping."""
    titles = (
        _read_titles(spark, source)
        .select(*KEYS, "director")
        .fillna({"director": "Missing"})
    )
    encoded_df, mapping = encode_by_first_occurrence(titles, "show_id", "director")
    write_outputs(spark, output, {"director_codes.parquet": mapping})
    return encoded_df


def rating_auto_histograms(spark: SparkSession, source: str) -> DataFrame:
    """Compute histograms of rating scores and votes, choosing the number of bins from the data."""
    ratings = read_table(spark, source, "title_ratings")
    return histograms(
        ratings, exact_quantiles(ratings, RATING_MEASURES, EXTREMES + QUARTILES)
    )


def rating_density_curves(spark: SparkSession, source: str) -> DataFrame:
    """Compute kernel density estimates of rating scores and votes."""
    return density_curves(read_table(spark, source, "title_ratings"), RATING_MEASURES)


JOBS = (
    catalog_value_counts,
    catalog_distinct_counts_approx,
    catalog_genre_matrix,
    catalog_filter_rare_genres,
    director_binary_codes,
    rating_auto_histograms,
    rating_density_curves,
)
