"""Model comparisons based on metric reports with one row per ``model`` and ``split``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, count, expr, lit, row_number, when

from tabwright.functions.numbers import finite

BASELINE_METRICS = (
    "roc_auc",
    "pr_auc",
    "brier",
    "log_loss",
    "precision",
    "recall",
    "f1",
)
LOWER_IS_BETTER = ("brier", "log_loss")
# Published verdict labels for a metric that is better than, equal to or worse than its baseline.
BETTER, EQUAL, WORSE = "mejor", "igual", "peor"
PUBLISHED_DIGITS = 4
RANK_TOLERANCE = 1e-12


def compare_to_baseline(
    report_df: DataFrame, baseline_df: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Return a verdict for each model, split and metric that has a value in ``baseline_df``.

    Metrics are compared at their published precision of four decimal places. Any improvement counts as better, and
    a regression smaller than ``tolerance`` counts as equal. The difference uses decimal arithmetic so that a
    regression of exactly ``tolerance`` counts as worse.
    """
    metrics_df = report_df.unpivot(
        ["model", "split"], list(BASELINE_METRICS), "metric", "value"
    )
    value = bround("value", PUBLISHED_DIGITS)
    baseline = finite("baseline")
    decimal_type = "decimal(37, 20)"
    is_better = when(col("metric").isin(*LOWER_IS_BETTER), value < baseline).otherwise(
        value > baseline
    )
    is_close = F.abs(
        value.try_cast(decimal_type) - baseline.try_cast(decimal_type)
    ) < lit(tolerance).cast(decimal_type)
    verdict = when(is_better, BETTER).when(is_close, EQUAL).when(~is_better, WORSE)
    return metrics_df.join(baseline_df, ["metric", "split"]).select(
        "model", "split", "metric", "value", "baseline", verdict.alias("verdict")
    )


def rank_models(
    report_df: DataFrame, metric: str = "roc_auc", digits: int | None = PUBLISHED_DIGITS
) -> DataFrame:
    """Add ``position`` and ``is_best`` to a report with one row per model.

    Models are ranked by ``metric`` descending, rounded to ``digits`` if given. Ties are broken by model name.
    """
    score = col(metric) if digits is None else bround(metric, digits)
    window = Window.orderBy(score.desc_nulls_last(), "model")
    ranked_df = report_df.withColumn("position", row_number().over(window))
    return ranked_df.withColumn(
        "is_best", (col("position") == 1) & col(metric).isNotNull()
    )


def compare_models(report_df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return the train and validation values, their gap, and the validation rank for each model and metric.

    Values that differ only by floating-point noise share a rank.
    """
    metrics_df = report_df.filter(col("split").isin("train", "valid")).unpivot(
        ["model", "split"], list(metrics), "metric", "value"
    )
    pivoted_df = metrics_df.groupBy("model", "metric").agg(
        *[
            F.max(when(col("split") == split, col("value"))).alias(f"{split}_value")
            for split in ("train", "valid")
        ]
    )
    n_models = count("valid_value").over(Window.partitionBy("metric"))
    n_at_or_below = expr(
        "count(valid_value) OVER (PARTITION BY metric ORDER BY valid_value "
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND {RANK_TOLERANCE}D FOLLOWING)"
    )
    return pivoted_df.withColumns(
        {
            "gap": col("train_value") - col("valid_value"),
            "valid_rank": when(
                col("valid_value").isNotNull(), 1 + n_models - n_at_or_below
            ).cast("int"),
        }
    )
