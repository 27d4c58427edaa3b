"""Tests for catalog jobs that have no SQL equivalent, including their saved outputs."""

import numpy as np
import pandas as pd
import pytest

from tabwright.models.multilabel import TagClassifier
from tabwright.operators.preprocessing import Preprocessor
from tabwright.plans import segments, titles
from tabwright.runtime import create_small_dataframe
from tests.support import collect_as_pandas, read_input, read_output


def test_distinct_count_estimates(spark, source):
    catalog = read_input(source, "catalog_titles")
    estimates = collect_as_pandas(titles.catalog_distinct_counts_approx(spark, source))
    assert len(estimates) == 7
    for feature, n, n_distinct in estimates.itertuples(index=False):
        assert n == catalog[feature].count() and n_distinct == pytest.approx(
            catalog[feature].nunique(), rel=0.03
        )


def test_segment_classifiers_generalize_to_validation_split(spark, tables, tmp_path):
    result = collect_as_pandas(
        segments.catalog_segment_classify(spark, tables, str(tmp_path), trees=15)
    )
    minority_class_size = result[result.split == "train"].segment.value_counts().min()
    assert set(result[result.balanced].split) == {"train"}
    assert (
        result[result.balanced].segment.value_counts().tolist()
        == [minority_class_size] * 3
    )

    validation = result[result.split == "valid"]
    metrics = read_output(tmp_path, "model_metrics.csv").set_index(["model", "split"])
    for model in ("forest", "boosted"):
        accuracy = (validation[f"{model}_segment"] == validation.segment).mean()
        assert accuracy >= 0.85 and metrics.accuracy[model, "valid"] == pytest.approx(
            accuracy
        )
    assert len(read_output(tmp_path, "confusion_matrices.csv")) == 4 * 9
    assert len(read_output(tmp_path, "class_metrics.csv")) == 2 * 5
    assert set(read_output(tmp_path, "class_sizes.csv").n_after) == {
        minority_class_size
    }


def test_constant_training_tags_get_probability_zero_or_one(spark):
    rows = [(1, 1.0, "a", [0, 2]), (2, 2.0, None, [0]), (3, 9.0, "unseen", [1])]
    df = create_small_dataframe(
        spark, rows, "id int, x double, name string, tags array<int>"
    )
    train_df = df.filter("id < 3")
    model = TagClassifier.fit(
        train_df, ["id"], Preprocessor.fit(train_df, ["x"], ["name"]), "tags", 3
    )
    all_positive_prob, all_negative_prob, mixed_prob = collect_as_pandas(
        model.predict(df.filter("id = 3"), ["id"]), "tag"
    ).prob
    assert (all_positive_prob, all_negative_prob) == (1.0, 0.0) and 0 < mixed_prob < 0.5
