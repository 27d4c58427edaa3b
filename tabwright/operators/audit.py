"""Audit labels by comparing each row's label with the majority label of its unsupervised group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when

from tabwright.operators.joins import join_lookup
from tabwright.operators.ranking import add_row_numbers


def label_votes(df: DataFrame, group_col: str, label_col: str) -> DataFrame:
    """Compute ``n`` and ``share`` per group and label, plus each group's ``majority_label`` and ``majority_share``.

    The majority label is the most frequent one, with ties broken in favour of the larger label.
    """
    group_window = Window.partitionBy(group_col)
    counts_df = df.groupBy(group_col, label_col).agg(count("*").alias("n"))
    group_size = F.sum("n").over(group_window)
    return counts_df.withColumns(
        {
            "share": col("n") / group_size,
            "majority_label": max_by(label_col, struct("n", label_col)).over(
                group_window
            ),
            "majority_share": F.max("n").over(group_window) / group_size,
        }
    )


def flag_suspect_labels(
    df: DataFrame,
    keys: Sequence[str],
    votes_df: DataFrame,
    group_col: str,
    label_col: str,
) -> DataFrame:
    """Add ``majority_label``, ``majority_share`` and a ``suspect`` flag for labels that differ from the majority."""
    majority_df = votes_df.filter(col(label_col) == col("majority_label")).select(
        group_col, "majority_label", "majority_share"
    )
    return join_lookup(df, majority_df, [group_col], keys).withColumn(
        "suspect", col(label_col) != col("majority_label")
    )


def label_agreement(votes_df: DataFrame, label_col: str) -> DataFrame:
    """Return each label's row count and the count and percentage of its rows that match their group's majority."""
    agreement_count = when(col(label_col) == col("majority_label"), col("n")).otherwise(
        0
    )
    totals_df = votes_df.groupBy(label_col).agg(
        F.sum("n").alias("n"), F.sum(agreement_count).alias("n_agree")
    )
    return totals_df.withColumn("pct", 100.0 * col("n_agree") / col("n"))


def false_negative_counts(
    df: DataFrame, label_col: str, prediction_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Count false negatives per group as ``n``, omitting groups with a null key or no false negatives."""
    false_negatives_df = df.filter(
        (col(label_col) == 1) & (col(prediction_col) == 0)
    ).dropna(subset=list(group_cols))
    return false_negatives_df.groupBy(*group_cols).agg(count("*").alias("n"))


def rank_by_count(
    counts_df: DataFrame, tiebreak_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position`` that ranks rows by descending ``n``, breaking ties by ``tiebreak_col``."""
    ranked_df = add_row_numbers(
        counts_df, group_cols, [-col("n"), tiebreak_col], "position"
    )
    return ranked_df.withColumn("position", col("position").cast("int"))
