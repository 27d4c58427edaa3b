"""Validate tree models by held-out accuracy, and decision trees by recomputing node statistics from the input rows.

Tests use fewer boosting rounds than the jobs' default to run faster, but keep the accuracy thresholds of a full model.
"""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from tabwright.models.boosting import (
    BoostedClassifier,
    BoostingConfig,
    best_round,
    with_probability,
)
from tabwright.models.ensembles import Forest, OneVsRestBoosting
from tabwright.models.training import TrainingSet, read_tree_nodes
from tabwright.operators.preprocessing import Preprocessor
from tabwright.operators.scaling import fit_robust_scaler
from tabwright.plans import panel, risk
from tabwright.runtime import create_small_dataframe
from tabwright.sources.schemas import PANEL_MEASURES
from tabwright.sources.storage import Location
from tabwright.sources.tables import read_table
from tests import brute_force
from tests.support import assert_same_rows, collect_as_pandas, read_input, read_output


def prepare_model_input(source) -> tuple[pd.DataFrame, np.ndarray]:
    panel_pdf = read_input(source, "finance_panel")
    numeric = panel_pdf[["anio", *PANEL_MEASURES]].replace([np.inf, -np.inf], np.nan)
    one_hot = pd.get_dummies(
        panel_pdf.unidad.fillna("missing"),
        prefix="unidad",
        drop_first=True,
        dtype=float,
    )
    return numeric.fillna(numeric.median()).join(one_hot), panel_pdf.label.to_numpy()


def weighted_gini_impurity(weight_0, weight_1):
    """Return the Gini impurity multiplied by the total weight of both classes."""
    return 2 * weight_0 * weight_1 / (weight_0 + weight_1)


def find_min_split_impurity(features: pd.DataFrame, weights: np.ndarray) -> float:
    min_impurity = weighted_gini_impurity(*weights.sum(axis=0))
    for values in features.to_numpy().T:
        order = np.argsort(values)
        left = weights[order].cumsum(axis=0)[:-1][np.diff(values[order]) > 0]
        min_impurity = (
            weighted_gini_impurity(*left.T)
            + weighted_gini_impurity(*(weights.sum(axis=0) - left).T)
        ).min(initial=min_impurity)
    return min_impurity


def test_decision_trees_have_correct_node_stats_and_near_optimal_splits(spark, source):
    features, labels = prepare_model_input(source)
    weights = np.eye(2)[labels] * len(labels) / (2 * np.bincount(labels))
    trees = collect_as_pandas(
        risk.risk_decision_trees(spark, source), "max_depth", "node_id"
    )
    assert sorted(set(trees.max_depth)) == [2, 3, 4]
    for depth, nodes in trees.groupby("max_depth"):
        pending_masks = {1: np.ones(len(labels), bool)}
        for node in nodes.itertuples():
            node_mask = pending_masks.pop(node.node_id)
            totals = weights[node_mask].sum(axis=0)
            assert node.n_rows == node_mask.sum() > 0
            assert [node.weight_0, node.weight_1] == pytest.approx(totals)
            assert node.gini == pytest.approx(
                weighted_gini_impurity(*totals) / totals.sum()
            )
            assert node.predicted == (totals[1] > totals[0] + 1e-9)
            child_masks = [node_mask]
            if node.feature is not None:
                left_mask = (features[node.feature] <= node.threshold).to_numpy()
                child_masks = [node_mask & left_mask, node_mask & ~left_mask]
                pending_masks[2 * node.node_id], pending_masks[2 * node.node_id + 1] = (
                    child_masks
                )
            if node.node_id < 2**depth:
                impurity = sum(
                    weighted_gini_impurity(*weights[mask].sum(axis=0))
                    for mask in child_masks
                )
                assert (
                    impurity
                    - find_min_split_impurity(features[node_mask], weights[node_mask])
                    < 0.005 * totals.sum()
                )
        assert not pending_masks and nodes.node_id.max() < 2 ** (depth + 1)


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Return training and holdout DataFrames and a preprocessor fitted on the training data.

    The data includes missing values, infinities and an unseen category. Class 'c' depends only on the `name` column.
    """
    rng, rows = np.random.default_rng(0), []
    for i, (x, y) in enumerate(rng.uniform(-1, 1, (800, 2)).tolist()):
        name = ["north", "south", "west", None][i % 4] if i < 790 else "unseen"
        kind = "c" if name == "west" else "a" if x + y > 0 else "b"
        rows.append(
            (
                i,
                x,
                y,
                [None, math.nan, math.inf, 0.0, float(i)][i % 5],
                name,
                kind,
                int(kind == "a"),
            )
        )
    df = create_small_dataframe(
        spark,
        rows,
        "id int, x double, y double, noise double, name string, kind string, label int",
    )
    train_df = df.filter("id < 600")
    holdout_df = df.filter("id >= 600")
    return (
        train_df,
        holdout_df,
        Preprocessor.fit(train_df, ["x", "y", "noise"], ["name"], fit_robust_scaler),
    )


def test_ensembles_predict_string_labels_on_dirty_data(odd_rows):
    train_df, holdout_df, preprocessor = odd_rows
    train_set = TrainingSet.of(train_df, ["id"], "kind", preprocessor)
    for model in (
        Forest.fit(train_set, trees=20),
        OneVsRestBoosting.fit(train_set, BoostingConfig(rounds=5)),
    ):
        result = collect_as_pandas(
            model.predict(preprocessor.vectorize(holdout_df, ["id"]), "predicted").drop(
                "features"
            )
        )
        assert (result.predicted == result.kind).mean() > 0.9


def test_forest_limits_training_rows_per_class(odd_rows):
    train_df, _, preprocessor = odd_rows
    train_set = TrainingSet.of(train_df, ["id"], "kind", preprocessor)
    assert collect_as_pandas(
        train_set.at_most(10).rows.select("label")
    ).label.value_counts().tolist() == [10, 10, 10]
    assert (
        max(
            tree.numNodes
            for tree in Forest.fit(train_set, trees=3, rows_per_class=4).model.trees
        )
        < 2 * 3 * 4
    )


def test_gains_and_split_counts_match_brute_force(spark, odd_rows):
    train_df, _, preprocessor = odd_rows
    train_set = TrainingSet.of(train_df, ["id"], "label", preprocessor)
    classifier = BoostingConfig(rounds=3, depth=3).fit(train_set)
    nodes = {
        (node.tree, node.node): node
        for node in read_tree_nodes(spark, classifier.model, preprocessor).collect()
    }
    gains = {key: 0.0 for key, node in nodes.items() if node.feature}
    for _, features, label, prob in with_probability(
        classifier.model, train_set.rows, "prob"
    ).collect():
        margin = 0.0
        for tree, weight in enumerate(classifier.model.treeWeights):
            path = [nodes[tree, 0]]
            while (node := path[-1]).feature:
                path.append(
                    nodes[
                        tree,
                        (
                            node.left
                            if features[node.position] <= node.threshold
                            else node.right
                        ),
                    ]
                )
            probs = brute_force.sigmoid(
                2 * (margin + weight * np.array([node.mean for node in path]))
            )
            for node, loss_reduction in zip(
                path, np.diff(np.log(probs if label else 1 - probs))
            ):
                gains[tree, node.node] += loss_reduction
            margin += weight * path[-1].mean
        assert probs[-1] == pytest.approx(prob)

    expected = (
        pd.Series(gains.values(), [nodes[key].feature for key in gains])
        .groupby(level=0)
        .agg(["mean", "size"])
    )
    expected = expected[expected["mean"] > 1e-9]
    actual = collect_as_pandas(classifier.feature_importance(train_set)).pivot(
        index="feature", columns="kind", values="importance"
    )
    np.testing.assert_allclose(
        actual.gain[expected.index], expected["mean"] / expected["mean"].sum()
    )
    assert actual.splits[expected.index].tolist() == expected["size"].tolist()


def test_trees_train_on_high_cardinality_categorical_column(spark, tables, tmp_path):
    replicated_df = read_table(spark, tables, "finance_panel").withColumn(
        "copy", explode(sequence(lit(0), lit(4)))
    )
    unique_id = col("record_id") * 5 + col("copy")
    high_cardinality_df = replicated_df.withColumns(
        {"record_id": unique_id, "unidad": unique_id.cast("string")}
    )
    high_cardinality_df.write.parquet(f"{tmp_path}/finance_panel.parquet")
    assert (
        collect_as_pandas(risk.risk_decision_trees(spark, str(tmp_path))).n_rows.max()
        == 5000
    )


def test_saved_model_config_mismatch_raises_unless_retrained(
    spark, tiny_tables, tmp_path
):
    first = collect_as_pandas(
        risk.filing_risk_scoring(spark, tiny_tables, str(tmp_path), rounds=1)
    )
    with pytest.raises(ValueError, match="retrain"):
        risk.filing_risk_scoring(spark, tiny_tables, str(tmp_path), rounds=2)
    second = collect_as_pandas(
        risk.filing_risk_scoring(
            spark, tiny_tables, str(tmp_path), rounds=2, retrain=True
        )
    )
    assert first.prob.sum() != pytest.approx(second.prob.sum())


def test_full_model_on_10k_rows_meets_auc_threshold_and_finds_most_correlated_feature(
    spark, large_tables, tmp_path
):
    scored = collect_as_pandas(
        risk.filing_risk_scoring(spark, large_tables, str(tmp_path))
    )
    assert brute_force.roc_auc(scored.label, scored.prob) > 0.8

    model = BoostedClassifier.load(Location(spark, f"{tmp_path}/risk_model/v000001"))
    train_set = TrainingSet.of(
        read_table(spark, large_tables, "finance_panel"),
        panel.KEYS,
        "label",
        model.preprocessor,
    )
    features, labels = prepare_model_input(large_tables)
    top_features = collect_as_pandas(
        model.feature_importance(train_set, top=5).filter("kind = 'gain'")
    ).feature.tolist()
    assert (
        len(model.model.trees) == 100
        and features.corrwith(pd.Series(labels)).abs().idxmax() in top_features
    )


def test_early_stopping_runs_all_rounds_when_loss_keeps_improving(odd_rows):
    train_df, _, preprocessor = odd_rows
    train_set = TrainingSet.of(train_df, ["id"], "label", preprocessor)
    model, curve = BoostingConfig(rounds=16, depth=1).fit_with_early_stop(
        train_set, train_set.rows, patience=1
    )
    assert (
        collect_as_pandas(curve, "round_no").is_best.tolist() == [False] * 15 + [True]
        and len(model.model.trees) == 16
    )


@pytest.mark.parametrize(
    ("losses", "best"),
    [([3, 2, 2, 2, 1], 2), ([3, 2, 2, 1, 5], 4), ([3, 2, 1], 3), ([1, 1], 1)],
)
def test_best_round_ignores_losses_after_early_stop(losses, best):
    assert best_round(losses, patience=2) == best


def test_early_stopping_saves_model_from_best_round(spark, tables, tmp_path):
    curve = collect_as_pandas(
        risk.risk_boosting_early_stop(spark, tables, str(tmp_path)), "round_no"
    )
    (best,) = curve[curve.is_best].itertuples()
    assert curve.round_no.tolist() == list(range(1, min(100, best.round_no + 10) + 1))
    assert best.valid_log_loss == curve.valid_log_loss.min() < 0.65
    assert curve.train_log_loss.iloc[-1] < curve.train_log_loss.iloc[0]

    model = BoostedClassifier.load(
        Location(spark, f"{tmp_path}/early_stop_model/v000001")
    )
    validation_ids_df = (
        panel.panel_stratified_split(spark, tables)
        .filter("split = 'valid'")
        .select("record_id")
    )
    scored = collect_as_pandas(
        model.score(
            read_table(spark, tables, "finance_panel").join(
                validation_ids_df, "record_id"
            ),
            panel.KEYS,
        )
    )
    assert -np.log(
        np.where(scored.label, scored.prob, 1 - scored.prob)
    ).mean() == pytest.approx(best.valid_log_loss)


def test_feature_importance_detects_synthetic_signal(spark, tables, tmp_path):
    panel_df = read_table(spark, tables, "finance_panel")
    synthetic_df = panel_df.withColumn(
        "label",
        ((panel_df.gp_ratio > 0.55) != (panel_df.record_id % 13 == 0)).cast("int"),
    )
    synthetic_df.write.parquet(f"{tmp_path}/finance_panel.parquet")
    ranked = collect_as_pandas(
        risk.risk_feature_importance(spark, str(tmp_path), rounds=5), "kind", "position"
    )
    gain = ranked[ranked.kind == "gain"]
    splits = ranked[ranked.kind == "splits"]
    assert gain.feature.iloc[0] == "gp_ratio" and gain.importance.sum() <= 1 + 1e-9
    assert (
        gain.position.tolist()
        == splits.position.tolist()
        == list(range(1, len(gain) + 1))
        and len(gain) <= 15
    )
    assert (
        gain.importance.is_monotonic_decreasing
        and splits.importance.is_monotonic_decreasing
    )
    assert ranked.importance.min() > 0


def test_filing_scores_meet_holdout_auc_threshold_and_are_partition_invariant(
    spark, tables, tmp_path
):
    scores_df = risk.filing_risk_scoring(spark, tables, rounds=10)
    result = collect_as_pandas(scores_df, "filing_id")
    assert result.filing_id.tolist() == sorted(
        set(read_input(tables, "finance_filings").filing_id)
    )
    assert (
        result.prob.between(0, 1).all()
        and (result.predicted == (result.prob > 0.5)).all()
    )
    assert brute_force.roc_auc(result.label, result.prob) > 0.7

    for name in ("finance_panel", "finance_filings"):
        read_table(spark, tables, name).repartition(5, "cfo").write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert_same_rows(
        risk.filing_risk_scoring(spark, str(tmp_path), rounds=10), scores_df
    )


def test_model_report(spark, tables, tmp_path):
    report = collect_as_pandas(
        risk.risk_model_report(spark, tables, str(tmp_path), rounds=15),
        "model",
        "split",
    )
    assert report.n.tolist() == [200, 600, 200] * 2
    assert (report[["tn", "fp", "fn", "tp"]].sum(axis=1) == report.n).all()
    test_auc = report[report.split == "test"].set_index("model").roc_auc
    assert test_auc.min() > 0.65

    published = read_output(tmp_path, "model_report.csv").sort_values(
        ["model", "split"]
    )
    np.testing.assert_allclose(published.brier, report.brier.round(4))
    assert read_output(tmp_path, "model_ranking.csv").query(
        "is_best"
    ).model.tolist() == [test_auc.idxmax()]
    assert len(read_output(tmp_path, "baseline_verdicts.csv")) == 2 * 3 * 7
    assert set(read_output(tmp_path, "decision_trees.csv").max_depth) == {2, 3, 4}
    assert set(read_output(tmp_path, "top_features.csv").model) == {
        "early_stop",
        "full",
    }
    assert set(read_output(tmp_path, "test_pr_curves.parquet").split) == {"test"}
    for model, curve in (
        read_output(tmp_path, "test_roc_curves.parquet")
        .sort_values("point_no")
        .groupby("model")
    ):
        assert np.trapezoid(curve.tpr, curve.fpr) == pytest.approx(test_auc[model])
