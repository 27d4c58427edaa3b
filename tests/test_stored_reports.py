"""Tests that read back the side outputs written by jobs and validate them against the input data."""

import numpy as np
import pandas as pd
import pytest

from tabwright.operators.preprocessing import Preprocessor
from tabwright.plans import audits, panel, scores, titles
from tabwright.sources.schemas import PANEL_MEASURES
from tabwright.sources.storage import Location
from tests.support import assert_same_rows, collect_as_pandas, read_input, read_output


@pytest.fixture(scope="module")
def genre_lists(tiny_tables) -> pd.Series:
    raw_genres = read_input(tiny_tables, "catalog_titles").listed_in.dropna()
    return raw_genres.map(
        lambda text: [genre.strip() for genre in text.lower().split(",")]
    )


def test_rare_genre_filter_reports_retained_genres_and_dropped_titles(
    spark, tiny_tables, tmp_path, genre_lists
):
    titles.catalog_filter_rare_genres(spark, tiny_tables, str(tmp_path))
    counts = genre_lists.explode().value_counts()
    frequent = set(counts[counts >= 30].index)
    assert read_output(tmp_path, "kept_genres.parquet").sort_values(
        "genre_id"
    ).genre.tolist() == sorted(frequent)
    n_dropped = genre_lists.map(frequent.isdisjoint).sum()
    assert read_output(tmp_path, "titles_lost.csv").values.tolist() == [
        [len(genre_lists), n_dropped]
    ]


def test_genre_vocabulary_is_indexed_alphabetically(
    spark, tiny_tables, tmp_path, genre_lists
):
    titles.catalog_genre_matrix(spark, tiny_tables, str(tmp_path))
    actual = (
        read_output(tmp_path, "genre_vocabulary.parquet").set_index("genre_id").genre
    )
    assert actual.to_dict() == dict(enumerate(sorted(set(genre_lists.explode()))))


def test_director_codes_follow_first_occurrence_order(spark, tiny_tables, tmp_path):
    titles.director_binary_codes(spark, tiny_tables, str(tmp_path))
    directors = (
        read_input(tiny_tables, "catalog_titles")
        .sort_values("show_id")
        .director.fillna("Missing")
        .unique()
    )
    actual = read_output(tmp_path, "director_codes.parquet").set_index("code").director
    assert actual.to_dict() == dict(enumerate(directors))


def test_saved_preprocessor_matches_reported_features(spark, tiny_tables, tmp_path):
    features_df = panel.panel_preprocessor_fit(spark, tiny_tables, str(tmp_path))
    assert_same_rows(
        Preprocessor.load(Location(spark, tmp_path / "preprocessor/v000001")).features(
            spark
        ),
        features_df,
    )


def test_label_audit_reports_label_proportions_per_cluster(
    spark, tiny_tables, tmp_path
):
    rows = collect_as_pandas(
        audits.indicator_label_audit(spark, tiny_tables, str(tmp_path))
    )
    actual = (
        read_output(tmp_path, "label_shares.csv").set_index(["cluster", "label"]).share
    )
    assert actual[actual > 0].to_dict() == pytest.approx(
        rows.groupby("cluster").label.value_counts(True).to_dict()
    )


def test_saved_model_report_matches_rounded_result(spark, tiny_tables, tmp_path):
    report = collect_as_pandas(
        scores.binary_model_report(spark, tiny_tables, str(tmp_path)), "model", "split"
    )
    actual = read_output(tmp_path, "model_report.csv").sort_values(
        ["model", "split"], ignore_index=True
    )
    expected = report.round(dict.fromkeys(report.columns, 4) | {"prevalencia": 3})
    pd.testing.assert_frame_equal(actual, expected, check_dtype=False)


def test_false_negatives_are_written_in_rank_order(spark, tiny_tables, tmp_path):
    ranked = collect_as_pandas(
        scores.false_negatives_by_unit(spark, tiny_tables, str(tmp_path)),
        "model",
        "position",
    )
    pd.testing.assert_frame_equal(
        read_output(tmp_path, "false_negatives.csv"), ranked, check_dtype=False
    )


def test_approximate_percentiles_are_within_rank_error(spark, large_tables):
    rows = read_input(large_tables, "finance_panel")
    estimates = collect_as_pandas(panel.panel_percentiles_approx(spark, large_tables))
    assert len(estimates) == 5 * len(PANEL_MEASURES)
    for feature, pct, n, value in estimates.itertuples(index=False):
        values = rows[feature][np.isfinite(rows[feature])]
        assert (
            n == len(values)
            and (values < value).mean() - 0.001
            <= pct / 100
            <= (values <= value).mean() + 0.001
        )
