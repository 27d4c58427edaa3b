"""Multiclass metrics for ``actual`` and ``predicted`` class names. A group's classes are those in either column.

Rows are aggregated into counts per (actual, predicted) pair in one pass, and all metrics derive from those counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    explode,
    lit,
    when,
)

from tabwright.functions.numbers import safe_divide
from tabwright.operators.joins import null_safe_join
from tabwright.operators.relational import union_all

CLASS_METRICS = ("precision", "recall", "f1")
AVERAGES = ("macro", "weighted")
SUMMARY_METRICS = (
    "accuracy",
    *(f"{metric}_{average}" for average in AVERAGES for metric in CLASS_METRICS),
)


def confusion_matrix(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the count ``n`` for every cell of each group's square confusion matrix, including zero counts."""
    counts_df = _count_confusion_cells(df, by)
    classes_df = counts_df.select(
        *by, explode(array("actual", "predicted")).alias("actual")
    ).distinct()
    class_pairs_df = null_safe_join(
        classes_df, classes_df.withColumnRenamed("actual", "predicted"), by
    )
    zero_filled_df = union_all(counts_df, class_pairs_df.withColumn("n", lit(0)))
    return zero_filled_df.groupBy(*by, "actual", "predicted").agg(F.sum("n").alias("n"))


def multiclass_metrics(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n``, accuracy, and macro and support-weighted precision, recall and F1 for each group."""
    return (
        _per_class_metrics(df, by)
        .groupBy(*by)
        .agg(
            F.sum("support").alias("n"),
            (F.sum("correct") / F.sum("support")).alias("accuracy"),
            *[
                _average(metric, average).alias(f"{metric}_{average}")
                for average in AVERAGES
                for metric in CLASS_METRICS
            ],
        )
    )


def classification_report(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return precision, recall, F1 and support in rows whose ``kind`` is 'class', 'macro' or 'weighted'."""
    return _with_averages(_per_class_metrics(df, by), by)


def multilabel_report(df: DataFrame, by: Sequence[str], tag_column: str) -> DataFrame:
    """Build a classification report from rows with one tag each and 0/1 ``actual`` and ``predicted`` indicators."""
    counts_df = df.groupBy(*by, col(tag_column).alias("class_name")).agg(
        F.sum("actual").alias("support"),
        F.sum("predicted").alias("claimed"),
        F.sum(col("actual") * col("predicted")).alias("correct"),
    )
    return _with_averages(_with_rates(counts_df), by).withColumnRenamed(
        "class_name", tag_column
    )


def _with_averages(per_class_df: DataFrame, by: Sequence[str]) -> DataFrame:
    kind = col("kind")
    exploded_df = per_class_df.withColumn("kind", explode(lit(["class", *AVERAGES])))
    return exploded_df.groupBy(
        *by, "kind", when(kind == "class", col("class_name")).alias("class_name")
    ).agg(
        *[
            when(kind == "weighted", _average(metric, "weighted"))
            .otherwise(_average(metric, "macro"))
            .alias(metric)
            for metric in CLASS_METRICS
        ],
        F.sum("support").alias("support"),
    )


def _count_confusion_cells(df: DataFrame, by: Sequence[str]) -> DataFrame:
    non_null_df = df.filter(col("actual").isNotNull() & col("predicted").isNotNull())
    return non_null_df.groupBy(*by, "actual", "predicted").agg(count("*").alias("n"))


def _per_class_metrics(df: DataFrame, by: Sequence[str]) -> DataFrame:
    class_name = explode(array_distinct(array("actual", "predicted")))
    is_actual = col("class_name") == col("actual")
    is_predicted = col("class_name") == col("predicted")
    conditions = {
        "support": is_actual,
        "claimed": is_predicted,
        "correct": is_actual & is_predicted,
    }
    counts_df = (
        _count_confusion_cells(df, by)
        .withColumn("class_name", class_name)
        .groupBy(*by, "class_name")
        .agg(
            *[
                F.sum(when(condition, col("n")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
    return _with_rates(counts_df)


def _with_rates(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumns(
        {
            "precision": safe_divide("correct", "claimed"),
            "recall": safe_divide("correct", "support"),
            "f1": safe_divide(2 * col("correct"), col("claimed") + col("support")),
        }
    )


def _average(metric: str, average: str) -> Column:
    return (
        avg(metric)
        if average == "macro"
        else safe_divide(F.sum(col(metric) * col("support")), F.sum("support"))
    )
