"""Evaluation reports for external models, based on logged risk scores, segment predictions and fare estimates.

Log rows are not deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tabwright.evaluation.binary import (
    ScoreLevels,
    approximate_ranking_metrics,
    predicted_class,
    round_report,
    filter_valid_scores,
)
from tabwright.evaluation.comparison import (
    compare_models,
    compare_to_baseline,
    rank_models,
)
from tabwright.evaluation.multiclass import (
    SUMMARY_METRICS,
    classification_report,
    confusion_matrix,
    multiclass_metrics,
)
from tabwright.evaluation.regression import regression_metrics
from tabwright.operators.audit import false_negative_counts, rank_by_count
from tabwright.operators.profiling import split_summary
from tabwright.operators.relational import get_latest_per_key
from tabwright.runtime import materialize
from tabwright.sources.tables import write_outputs, read_table

MODEL_SPLIT_KEYS = ("model", "split")


def _read_risk_scores(spark: SparkSession, source: str) -> DataFrame:
    return filter_valid_scores(read_table(spark, source, "risk_scores"))


def binary_model_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute ranking, calibration and threshold metrics for each risk model and split.

    Writes a rounded report for publication and returns the unrounded one.
    """
    report = materialize(
        ScoreLevels.of(_read_risk_scores(spark, source), MODEL_SPLIT_KEYS).report()
    )
    write_outputs(spark, output, {"model_report.csv": round_report(report)})
    return report


def score_roc_curve(spark: SparkSession, source: str) -> DataFrame:
    """Compute the full ROC curve for each risk model and split, with one point per distinct score."""
    return ScoreLevels.of(
        _read_risk_scores(spark, source), MODEL_SPLIT_KEYS
    ).roc_curve()


def score_pr_curve(spark: SparkSession, source: str) -> DataFrame:
    """Compute the full precision-recall curve and its chance level for each risk model and split."""
    return ScoreLevels.of(_read_risk_scores(spark, source), MODEL_SPLIT_KEYS).pr_curve()


def unit_ranking_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact ROC AUC and average precision per risk model, split and unit, regardless of unit size."""
    scores = _read_risk_scores(spark, source).filter(col("unit_id").isNotNull())
    return ScoreLevels.of(scores, [*MODEL_SPLIT_KEYS, "unit_id"]).ranking_metrics()


def score_auc_approx(spark: SparkSession, source: str) -> DataFrame:
    """Approximate ROC AUC to within 0.002 and average precision to within 0.005, without sorting the scores."""
    return approximate_ranking_metrics(
        _read_risk_scores(spark, source), MODEL_SPLIT_KEYS
    )


def baseline_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Label each risk model's metrics as better than, equal to or worse than the retired baseline model's."""
    report = ScoreLevels.of(_read_risk_scores(spark, source), MODEL_SPLIT_KEYS).report()
    return compare_to_baseline(report, read_table(spark, source, "baseline_metrics"))


def best_model_selection(
    spark: SparkSession, source: str, *, split: str = "test"
) -> DataFrame:
    """Rank the risk models by ROC AUC on the given split and flag the best one."""
    scores = _read_risk_scores(spark, source).filter(col("split") == split)
    return rank_models(
        ScoreLevels.of(scores, ["model"])
        .ranking_metrics()
        .select("model", "n", "roc_auc")
    )


def false_negatives_by_unit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count false negatives per model and unit name, ranked by descending count.

    Uses each unit's latest name in the finance panel. Counts are aggregated per unit before joining to the
    names, so a unit with a large share of the log does not skew the join.
    """
    scores = _read_risk_scores(spark, source).withColumn("predicted", predicted_class())
    unit_counts = false_negative_counts(
        scores, "label", "predicted", ["model", "unit_id"]
    )
    name_history = (
        read_table(spark, source, "finance_panel")
        .select("unit_id", "anio", "record_id", "unidad")
        .dropna()
    )
    latest_names = get_latest_per_key(name_history, ["unit_id"], ["anio", "record_id"])
    counts_by_name = (
        unit_counts.join(latest_names, "unit_id")
        .groupBy("model", "unidad")
        .agg(F.sum("n").alias("n"))
    )
    ranked_df = rank_by_count(counts_by_name, "unidad", ["model"])
    write_outputs(
        spark, output, {"false_negatives.csv": ranked_df.orderBy("model", "position")}
    )
    return ranked_df


def score_split_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the size and class balance of each risk model's train, validation and test sets."""
    labelled_df = read_table(spark, source, "risk_scores").filter(
        col("label").isin(0, 1)
    )
    return split_summary(labelled_df, "label", ["model"])


def fare_regression_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute R2 and mean absolute error for each fare model and split."""
    return regression_metrics(
        read_table(spark, source, "fare_estimates"), MODEL_SPLIT_KEYS
    )


def segment_confusion_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Build the segment confusion matrix for each classifier and split, including zero-count cells."""
    return confusion_matrix(
        read_table(spark, source, "segment_predictions"), MODEL_SPLIT_KEYS
    )


def segment_multiclass_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute accuracy plus macro and weighted precision, recall and F1 for each classifier and split."""
    return multiclass_metrics(
        read_table(spark, source, "segment_predictions"), MODEL_SPLIT_KEYS
    )


def segment_classification_report(spark: SparkSession, source: str) -> DataFrame:
    """Report per-segment precision, recall, F1 and support, with averages, for each classifier and split."""
    return classification_report(
        read_table(spark, source, "segment_predictions"), MODEL_SPLIT_KEYS
    )


def segment_model_comparison(spark: SparkSession, source: str) -> DataFrame:
    """Compare train and validation metrics to show overfitting, and rank the classifiers on each metric."""
    return compare_models(segment_multiclass_metrics(spark, source), SUMMARY_METRICS)


JOBS = (
    binary_model_report,
    score_roc_curve,
    score_pr_curve,
    unit_ranking_metrics,
    score_auc_approx,
    baseline_comparison,
    best_model_selection,
    false_negatives_by_unit,
    score_split_summary,
    fare_regression_metrics,
    segment_confusion_matrix,
    segment_multiclass_metrics,
    segment_classification_report,
    segment_model_comparison,
)
