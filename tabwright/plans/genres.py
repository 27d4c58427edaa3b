"""Multi-label genre classification from a title's year, duration, ratings and origin."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, count, count_if, size

from tabwright.evaluation.multiclass import multilabel_report
from tabwright.functions.hashing import DEFAULT_SEED
from tabwright.models.multilabel import TagClassifier
from tabwright.operators.encoding import encode_tags, fit_tag_vocabulary
from tabwright.operators.joins import join_lookup
from tabwright.operators.preprocessing import Preprocessor
from tabwright.operators.relational import filter_complete_rows
from tabwright.operators.sampling import three_way_split
from tabwright.plans.catalog import (
    CATEGORICAL,
    KEYS,
    NUMERIC,
    clean_catalog,
    read_merged,
)
from tabwright.runtime import materialize
from tabwright.sources.tables import write_outputs


def catalog_genre_classify(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    min_count: int = 30,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Predict each title's probability for every frequent genre using one-vs-rest logistic regression.

    Titles without a frequent genre are dropped. Feature scaling, feature encoding and the models are fitted on the
    training split only. Writes the genre vocabulary, the dropped title count, and precision, recall and F1 per genre
    and split with their averages.
    """
    titles = filter_complete_rows(
        three_way_split(clean_catalog(read_merged(spark, source)), KEYS, seed=seed),
        NUMERIC,
    )
    vocabulary = fit_tag_vocabulary(titles, "genres", min_count)
    encoded_df = materialize(encode_tags(titles, KEYS, "genres", vocabulary, "tags"))
    has_target = size("tags") > 0
    train_df = encoded_df.filter(has_target & (col("split") == "train"))
    model = TagClassifier.fit(
        train_df,
        KEYS,
        Preprocessor.fit(train_df, NUMERIC, CATEGORICAL),
        "tags",
        vocabulary.size,
    )

    genre_lookup = vocabulary.table(spark).toDF("tag", "genre")
    actual = array_contains("tags", col("tag")).cast("int").alias("actual")
    predictions = join_lookup(
        model.predict(encoded_df.filter(has_target), KEYS), genre_lookup, ["tag"], KEYS
    )
    result = predictions.select(*KEYS, "genre", "split", actual, "prob", "predicted")
    title_counts = encoded_df.agg(
        count("*").alias("n_titles"), count_if(~has_target).alias("n_titles_lost")
    )
    write_outputs(
        spark,
        output,
        {
            "kept_genres.parquet": genre_lookup.toDF("genre_id", "genre"),
            "titles_lost.csv": title_counts,
            "genre_metrics.parquet": multilabel_report(result, ["split"], "genre"),
        },
    )
    return result


JOBS = (catalog_genre_classify,)
