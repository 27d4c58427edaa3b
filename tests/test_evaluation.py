"""Tests for evaluation metrics on hand-built predictions with known expected values."""

import math

import numpy as np
import pytest

from tabwright.evaluation.binary import (
    ScoreLevels,
    approximate_ranking_metrics,
    round_report,
)
from tabwright.evaluation.comparison import (
    BASELINE_METRICS,
    compare_models,
    compare_to_baseline,
    rank_models,
)
from tabwright.evaluation.multiclass import classification_report, confusion_matrix
from tabwright.plans import scores
from tabwright.runtime import create_small_dataframe
from tests.support import assert_same_rows, collect_as_pandas, to_tuples


def levels(spark, rows) -> ScoreLevels:
    return ScoreLevels.of(create_small_dataframe(spark, rows, "label int, prob double"))


def test_rounded_threshold_metrics(spark):
    rows = [(0, 0.5)] * 6 + [(0, 0.9)] * 2 + [(1, 0.1)] * 5 + [(1, 0.6)] * 3
    report_df = round_report(levels(spark, rows).report())
    assert to_tuples(report_df.select("tn", "fp", "fn", "tp")) == [(6, 2, 5, 3)]
    (rounded_metrics,) = to_tuples(
        report_df.select("prevalencia", "accuracy", "precision", "recall", "f1")
    )
    assert list(map(str, rounded_metrics)) == [
        "0.500",
        "0.5625",
        "0.6000",
        "0.3750",
        "0.4615",
    ]


@pytest.mark.parametrize(
    ("rows", "roc_auc", "pr_auc"),
    [
        ([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], 0.75, 5 / 6),
        ([(0, 0.3), (0, 0.3), (0, 0.3), (1, 0.3)], 0.5, 0.25),
        ([(1, 0.2), (1, 0.9)], None, 1.0),
        ([(0, 0.2), (0, 0.9)], None, 0.0),
    ],
)
def test_ranking_metrics(spark, rows, roc_auc, pr_auc):
    assert_same_rows(
        levels(spark, rows).ranking_metrics().select("roc_auc", "pr_auc"),
        [(roc_auc, pr_auc)],
    )


def test_log_loss_is_finite_for_fully_confident_wrong_predictions(spark):
    report_df = levels(spark, [(0, 1.0), (1, 0.0)]).report()
    assert_same_rows(report_df.select("brier", "log_loss"), [(1.0, 52 * math.log(2))])


def test_approximate_auc_is_within_tolerance(spark, source):
    approximate = collect_as_pandas(
        scores.score_auc_approx(spark, source), "model", "split"
    )
    exact = collect_as_pandas(
        scores.binary_model_report(spark, source), "model", "split"
    )
    assert (
        approximate.n.tolist() == exact.n.tolist()
        and approximate.positives.tolist() == (exact.tp + exact.fn).tolist()
    )
    np.testing.assert_allclose(approximate.roc_auc, exact.roc_auc, atol=0.002)
    np.testing.assert_allclose(approximate.pr_auc, exact.pr_auc, atol=0.005)


def test_scores_closer_than_histogram_resolution_are_ranked_exactly(spark):
    df = spark.range(1000).selectExpr(
        "'m' AS model", "int(id >= 500) AS label", "0.7D + id * 1e-12 AS prob"
    )
    assert to_tuples(approximate_ranking_metrics(df, ["model"])) == [
        ("m", 1000, 500, 1.0, 1.0)
    ]


def test_handles_classes_with_no_predictions_or_zero_support(spark):
    rows = [("m", "a", "a"), ("m", "a", "c"), ("m", "b", "a"), ("m", None, "d")]
    df = create_small_dataframe(
        spark, rows, "model string, actual string, predicted string"
    )
    assert collect_as_pandas(
        confusion_matrix(df, ["model"]), "actual", "predicted"
    ).n.tolist() == [1, 0, 1, 1, 0, 0, 0, 0, 0]
    assert_same_rows(
        classification_report(df, ["model"]).select(
            "kind", "class_name", "f1", "support"
        ),
        [
            ("class", "a", 0.5, 2),
            ("class", "b", 0.0, 1),
            ("class", "c", 0.0, 0),
            ("macro", None, 1 / 6, 3),
            ("weighted", None, 1 / 3, 3),
        ],
    )


def test_baseline_tolerance_applies_only_to_regressions(spark):
    metric_by_model = {"a": 0.7001, "b": 0.70004, "c": 0.6991, "d": 0.699, "e": None}
    schema = "model string, split string, " + ", ".join(
        f"{metric} double" for metric in BASELINE_METRICS
    )
    report_df = create_small_dataframe(
        spark,
        [(model, "test", *[value] * 7) for model, value in metric_by_model.items()],
        schema,
    )
    baseline_rows = [
        ("f1", "test", 0.7),
        ("brier", "test", 0.7),
        ("recall", "test", math.nan),
    ]
    baseline_df = create_small_dataframe(
        spark, baseline_rows, "metric string, split string, baseline double"
    )
    verdicts = (
        collect_as_pandas(compare_to_baseline(report_df, baseline_df), "model")
        .groupby("metric")
        .verdict.agg(list)
    )
    assert verdicts.to_dict() == {
        "f1": ["mejor", "igual", "igual", "peor", None],
        "brier": ["igual", "igual", "mejor", "mejor", None],
        "recall": [None] * 5,
    }


def test_rank_models_breaks_rounded_metric_ties_by_name(spark):
    report_df = create_small_dataframe(
        spark,
        [("a", None), ("b", 0.80001), ("c", 0.80004)],
        "model string, roc_auc double",
    )
    assert_same_rows(
        rank_models(report_df).drop("roc_auc"),
        [("b", 1, True), ("c", 2, False), ("a", 3, False)],
    )
    assert to_tuples(rank_models(report_df.limit(1))) == [("a", None, 1, False)]


def test_metrics_equal_within_floating_point_error_share_rank(spark):
    rows = [("a", "valid", 0.1 + 0.2), ("b", "valid", 0.3), ("c", "valid", 0.2)]
    rows += [("d", "train", 0.9), ("e", "test", 1.0)]
    comparison_df = compare_models(
        create_small_dataframe(
            spark, rows, "model string, split string, accuracy double"
        ),
        ["accuracy"],
    )
    assert dict(to_tuples(comparison_df.select("model", "valid_rank"))) == {
        "a": 1,
        "b": 1,
        "c": 3,
        "d": None,
    }


def test_rank_models_supports_unrounded_metrics(spark):
    report_df = create_small_dataframe(
        spark,
        [("early_stop", 0.85001), ("full", 0.85004)],
        "model string, roc_auc double",
    )
    assert to_tuples(
        rank_models(report_df, digits=None).filter("is_best").select("model")
    ) == [("full",)]


def test_precision_recall_curve_matches_hand_computed_values(spark):
    curve_df = levels(spark, [(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)]).pr_curve()
    expected = [
        (0, 1.0, 0.0, 0.5),
        (1, 1.0, 0.5, 0.5),
        (2, 2 / 3, 1.0, 0.5),
        (3, 0.5, 1.0, 0.5),
    ]
    assert_same_rows(
        curve_df.select("point_no", "precision", "recall", "prevalence"), expected
    )
