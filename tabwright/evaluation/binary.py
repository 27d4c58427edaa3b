"""Exact binary classification metrics and curves for a 0/1 ``label`` and its predicted probability ``prob``."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

from tabwright.functions.numbers import safe_divide
from tabwright.operators.joins import join_lookup
from tabwright.operators.ranking import add_running_totals
from tabwright.runtime import materialize_with_metrics

DECISION_THRESHOLD = 0.5
PROBABILITY_CLIP = 2.0**-52
BINS_PER_LOGIT = 512

METRICS = (
    "roc_auc",
    "pr_auc",
    "brier",
    "log_loss",
    "accuracy",
    "precision",
    "recall",
    "f1",
)
CONFUSION_COUNTS = ("tn", "fp", "fn", "tp")


def filter_valid_scores(df: DataFrame) -> DataFrame:
    """Keep rows where ``label`` is 0 or 1 and ``prob`` is in [0, 1]."""
    return df.filter(col("label").isin(0, 1) & col("prob").between(0, 1))


def predicted_class(
    prob: str = "prob", threshold: float = DECISION_THRESHOLD
) -> Column:
    """Return 1 if the probability exceeds the threshold, otherwise 0."""
    return (col(prob) > threshold).cast("int")


def threshold_metrics(
    df: DataFrame,
    by: Sequence[Column | str] = (),
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute the metrics that do not require sorting. This is a plain aggregation, so it supports streaming."""
    label = col("label")
    return _with_rates(
        df.groupBy(*by).agg(*_additive_aggregates(label, 1 - label, threshold))
    )


@dataclass(frozen=True)
class ScoreLevels:
    """Positive and negative counts, with running totals, for each group and distinct score.

    All ranking metrics and curves are derived from this table. Tied scores are aggregated before the shuffle and
    large groups are split up for ranking, so neither ties nor a skewed group can overload a single task.
    """

    levels: DataFrame
    by: Sequence[str]

    @classmethod
    def of(cls, scores_df: DataFrame, by: Sequence[str] = ()) -> "ScoreLevels":
        """Build score levels from rows that already satisfy :func:`filter_valid_scores`."""
        return cls.from_counts(
            scores_df.groupBy(*by, "prob").agg(*_class_count_aggregates()), by
        )

    @classmethod
    def from_counts(cls, counts_df: DataFrame, by: Sequence[str]) -> "ScoreLevels":
        """Build score levels from ``pos`` and ``neg`` counts pre-aggregated by group and ``prob``."""
        increments = {"pos": col("pos"), "neg": col("neg"), "point": lit(1)}
        return cls(add_running_totals(counts_df, by, [-col("prob")], increments), by)

    def ranking_metrics(self) -> DataFrame:
        """Compute ``n``, ``positives``, ROC AUC (ties count as 0.5; null for a single class) and average precision."""
        return self.levels.groupBy(*self.by).agg(
            *_size_aggregates(), *_ranking_aggregates()
        )

    def report(self, threshold: float = DECISION_THRESHOLD) -> DataFrame:
        """Compute the row count, prevalence, and ranking, calibration and threshold metrics for each group."""
        aggregated_df = self.levels.groupBy(*self.by).agg(
            *_ranking_aggregates(),
            *_additive_aggregates(col("pos"), col("neg"), threshold),
        )
        return _with_rates(aggregated_df).select(
            *self.by, "n", "prevalencia", *METRICS, *CONFUSION_COUNTS
        )

    def roc_curve(self) -> DataFrame:
        """Return FPR and TPR at each threshold, starting at (0, 0). A rate is null if its class is absent."""
        return self._curve(
            try_divide("neg_running", "neg_total").alias("fpr"),
            try_divide("pos_running", "pos_total").alias("tpr"),
        )

    def pr_curve(self) -> DataFrame:
        """Return precision and recall at each threshold, from recall 0, with prevalence as the chance baseline."""
        return self._curve(
            coalesce(_precision(), lit(1.0)).alias("precision"),
            safe_divide("pos_running", "pos_total").alias("recall"),
            (col("pos_total") / (col("pos_total") + col("neg_total"))).alias(
                "prevalence"
            ),
        )

    def _curve(self, *metric_columns: Column) -> DataFrame:
        """Evaluate the metrics at each score level, prepending point 0, where nothing is predicted positive."""
        point = col("point_running")
        point_indices = when(point == 1, array(point - 1, point)).otherwise(
            array(point)
        )
        has_threshold = col("point_no") > 0
        return (
            self.levels.withColumn("point_no", explode(point_indices))
            .withColumns(
                {
                    name: when(has_threshold, col(name)).otherwise(0)
                    for name in ("pos_running", "neg_running")
                }
            )
            .select(
                *self.by,
                "point_no",
                when(has_threshold, col("prob")).alias("threshold"),
                *metric_columns,
            )
        )


def approximate_ranking_metrics(
    scores_df: DataFrame,
    by: Sequence[str],
    roc_error: float = 0.002,
    pr_error: float = 0.005,
) -> DataFrame:
    """Approximate :meth:`ScoreLevels.ranking_metrics` from a score histogram, within the given absolute errors.

    Only a fixed number of bins per group is shuffled, and scores in the same bin are treated as tied. Each bin's
    counts give an upper bound on the error it introduces. If the bounds sum to more than the error budget, the
    worst bins are recomputed from their exact scores, so the tolerances are guaranteed.
    """
    prob = _clip_probability(col("prob"))
    binned_df = scores_df.withColumn(
        "bin", floor(log(prob / (1 - prob)) * BINS_PER_LOGIT)
    )
    bins_df = binned_df.groupBy(*by, "bin").agg(
        *_class_count_aggregates(),
        (F.min("prob") < F.max("prob")).alias("mixed"),
        F.min("prob").alias("prob"),
    )
    levels_df, n_coarse = materialize_with_metrics(
        _mark_coarse_bins(bins_df, by, roc_error, pr_error), count_if("coarse")
    )
    if not n_coarse:
        return ScoreLevels(levels_df, by).ranking_metrics()
    coarse_df = join_lookup(
        binned_df,
        levels_df.filter("coarse").select(*by, "bin"),
        [*by, "bin"],
        ["prob"],
        "inner",
    )
    exact_counts_df = coarse_df.groupBy(*by, "prob").agg(*_class_count_aggregates())
    bin_counts_df = levels_df.filter(~col("coarse")).select(*exact_counts_df.columns)
    return ScoreLevels.from_counts(
        exact_counts_df.union(bin_counts_df), by
    ).ranking_metrics()


def _mark_coarse_bins(
    bins_df: DataFrame, by: Sequence[str], roc_error: float, pr_error: float
) -> DataFrame:
    """Add running totals and flag bins as ``coarse`` once their error bounds, summed ascending, exceed the budget."""
    window = Window.partitionBy(*by)
    levels_df = bins_df.withColumns(
        {
            f"{name}_running": F.sum(name).over(window.orderBy(desc("bin")))
            for name in ("pos", "neg")
        }
        | {f"{name}_total": F.sum(name).over(window) for name in ("pos", "neg")}
    )
    pos, neg, tp, fp = map(col, ("pos", "neg", "pos_running", "neg_running"))
    max_precision = safe_divide(tp, tp + fp - neg)
    min_precision = (tp - pos + 1) / (tp - pos + 1 + fp)
    pr_bound = greatest(max_precision - _precision(), _precision() - min_precision)
    roc_bound = safe_divide(neg, "neg_total") / 2
    budget_fraction = safe_divide(pos, "pos_total") * greatest(
        roc_bound / roc_error, pr_bound / pr_error
    )
    error_bound = when(col("mixed"), budget_fraction).otherwise(0.0)
    return levels_df.withColumn("doubt", error_bound).withColumn(
        "coarse", F.sum("doubt").over(window.orderBy("doubt")) > 1
    )


def round_report(report_df: DataFrame) -> DataFrame:
    """Round prevalence to 3 decimal places and metrics to 4 for publication, using half-even rounding."""
    digits = {"prevalencia": 3, **dict.fromkeys(METRICS, 4)}
    return report_df.withColumns(
        {name: bround(name, d).cast(DecimalType(10, d)) for name, d in digits.items()}
    )


def _class_count_aggregates() -> list[Column]:
    return [F.sum("label").alias("pos"), F.sum(1 - col("label")).alias("neg")]


def _size_aggregates() -> list[Column]:
    return [(F.sum("pos") + F.sum("neg")).alias("n"), F.sum("pos").alias("positives")]


def _pair_count() -> Column:
    return F.sum("pos").cast("double") * F.sum("neg")


def _precision() -> Column:
    return try_divide("pos_running", col("pos_running") + col("neg_running"))


def _ranking_aggregates() -> list[Column]:
    concordant_pairs = F.sum(col("neg") * (col("pos_running") - col("pos") / 2))
    return [
        try_divide(concordant_pairs, _pair_count()).alias("roc_auc"),
        safe_divide(F.sum(col("pos") * _precision()), F.sum("pos")).alias("pr_auc"),
    ]


def _clip_probability(prob: Column) -> Column:
    return least(greatest(prob, lit(PROBABILITY_CLIP)), lit(1 - PROBABILITY_CLIP))


def _additive_aggregates(pos: Column, neg: Column, threshold: float) -> list[Column]:
    """Build count and mean loss aggregates, where each row represents ``pos`` positives and ``neg`` negatives."""
    prob = col("prob")
    y_pred = predicted_class("prob", threshold)
    n = F.sum(pos + neg)
    counts = {
        "tn": neg * (1 - y_pred),
        "fp": neg * y_pred,
        "fn": pos * (1 - y_pred),
        "tp": pos * y_pred,
    }
    return [
        n.alias("n"),
        *[F.sum(count).alias(name) for name, count in counts.items()],
        (F.sum(pos * (1 - prob) * (1 - prob) + neg * prob * prob) / n).alias("brier"),
        (
            -F.sum(
                pos * log(_clip_probability(prob))
                + neg * log(_clip_probability(1 - prob))
            )
            / n
        ).alias("log_loss"),
    ]


def _with_rates(counts_df: DataFrame) -> DataFrame:
    n, tn, fp, fn, tp = map(col, ("n", *CONFUSION_COUNTS))
    return counts_df.withColumns(
        {
            "prevalencia": safe_divide(tp + fn, n),
            "accuracy": safe_divide(tp + tn, n),
            "precision": safe_divide(tp, tp + fp),
            "recall": safe_divide(tp, tp + fn),
            "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
        }
    )
