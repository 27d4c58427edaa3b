"""Tests for scalers and encoders, with both inline and table-backed vocabularies."""

from functools import partial

import numpy as np
import pytest

from tabwright.operators import preprocessing
from tabwright.operators.encoding import (
    encode_tags,
    group_rare_categories,
    keep_known_tags,
)
from tabwright.operators.preprocessing import Preprocessor
from tabwright.operators.scaling import fit_robust_scaler, fit_standard_scaler
from tabwright.operators.vocabulary import (
    InlineVocabulary,
    TableVocabulary,
    learn_vocabularies,
    fit_vocabulary,
)
from tabwright.runtime import create_small_dataframe
from tabwright.sources.storage import Location
from tests.support import assert_same_rows, collect_as_pandas, to_tuples


def test_scalers(spark):
    df = create_small_dataframe(
        spark,
        [(x, 0.1) for x in (1.0, 2.0, 3.0, 10.0, None)],
        "x double, constant double",
    ).repartition(3)
    standard_scaler = fit_standard_scaler(df, df.columns)
    robust_scaler = fit_robust_scaler(df, df.columns)
    assert standard_scaler.columns["x"].scale == pytest.approx(np.std([1, 2, 3, 10]))
    assert set(to_tuples(standard_scaler.transform(df).select("constant_scaled"))) == {
        (0.0,)
    }
    assert_same_rows(
        robust_scaler.transform(df).select(*robust_scaler.outputs),
        [(x, 0.0) for x in (-1.5, -0.5, 0.5, 7.5, 0.0)],
    )


def test_groups_rare_categories_at_or_below_threshold(spark):
    df = create_small_dataframe(
        spark, enumerate(["a", "a", "a", "b", "b", "c", None]), "id int, word string"
    )
    result = collect_as_pandas(
        group_rare_categories(df, ["id"], "word", max_count=2), "id"
    )
    assert result.word.tolist() == ["a", "a", "a", "others", "others", "others", None]


@pytest.mark.parametrize(
    ("limit", "kind"), [(10, InlineVocabulary), (1, TableVocabulary)]
)
def test_inline_and_table_vocabularies_encode_tags_identically(spark, limit, kind):
    known_tags = ["b", "", "\N{REPLACEMENT CHARACTER}", "🎬", "b"]
    vocabulary = fit_vocabulary(
        create_small_dataframe(spark, [(tag,) for tag in known_tags], "tag string"),
        limit,
    )
    assert isinstance(vocabulary, kind)
    df = create_small_dataframe(
        spark,
        enumerate([["🎬", "x", "", "🎬"], [], None, ["x"]]),
        "id int, tags array<string>",
    )
    assert_same_rows(
        encode_tags(df, ["id"], "tags", vocabulary, "ids").drop("tags"),
        list(enumerate([[0, 3], [], [], []])),
    )
    assert_same_rows(
        keep_known_tags(df, ["id"], "tags", vocabulary),
        [(0, ["🎬", "", "🎬"], 1), (1, [], 0), (2, None, None), (3, [], 1)],
    )


@pytest.mark.parametrize("limit", [10, 2])
def test_saved_preprocessor_encodes_new_rows(spark, tmp_path, monkeypatch, limit):
    monkeypatch.setattr(
        preprocessing,
        "learn_vocabularies",
        partial(learn_vocabularies, inline_limit=limit),
    )
    schema = "id int, x double, p string, q string"
    train_df = create_small_dataframe(
        spark, [(1, 1.0, "b", "u"), (2, 3.0, "a", "v"), (3, None, None, "v")], schema
    )
    Preprocessor.fit(train_df, ["x"], ["p", "q"], drop_first=True).save(
        Location(spark, str(tmp_path))
    )

    loaded_preprocessor = Preprocessor.load(Location(spark, str(tmp_path)))
    assert collect_as_pandas(
        loaded_preprocessor.features(spark), "position"
    ).feature.tolist() == ["x", "p_b", "p_(null)", "q_v"]
    new_df = create_small_dataframe(
        spark,
        [(4, 5.0, "b", "unseen"), (5, 2.0, None, "v"), (6, 2.0, "a", "u")],
        schema,
    )
    vectors = [
        row.features.toArray().tolist()
        for row in loaded_preprocessor.vectorize(new_df, ["id"]).orderBy("id").collect()
    ]
    assert vectors == [[3, 1, 0, 0], [0, 0, 1, 1], [0, 0, 0, 0]]
