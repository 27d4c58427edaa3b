"""Tests for running jobs from the command line."""

import pytest

from tabwright import cli
from tests.support import read_input, read_output


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.JOBS)


def test_passes_options_to_job(spark, tiny_tables, tmp_path):
    cli.main(
        [
            "passenger_scatter_sample",
            "--input",
            tiny_tables,
            "--output",
            str(tmp_path),
            "--size",
            "3",
        ]
    )
    assert len(read_output(tmp_path, "passenger_scatter_sample.parquet")) == 6


def test_workflow_reads_pandas_csv_export_and_writes_reports(
    spark, untidy_tables, tmp_path
):
    passengers = read_input(untidy_tables, "ship_passengers")
    output_dir = tmp_path / "output"
    passengers.to_csv(tmp_path / "ship_passengers.csv")
    cli.main(
        [
            "passenger_explore_encode",
            "--input",
            str(tmp_path),
            "--output",
            str(output_dir),
        ]
    )

    result = read_output(output_dir, "passenger_explore_encode.parquet")
    assert (
        read_output(output_dir, "summary.csv").set_index("feature").n["survived"]
        == passengers.survived.count()
    )
    assert (
        read_output(output_dir, "histograms.csv").groupby("feature").n.sum()["age"]
        == result.age.count()
    )
    assert set(read_output(output_dir, "port_codes.csv").embarked) == set(
        result.embarked
    )
    outlier_counts = (
        read_output(output_dir, "outlier_counts.csv").set_index("feature").n_outliers
    )
    reported_features = read_output(output_dir, "first_outliers.csv").feature.tolist()
    assert [
        reported_features.count(name) for name in outlier_counts.index
    ] == outlier_counts.clip(upper=5).tolist()
    expected_row_counts = {
        "modes.csv": 4,
        "percentiles.csv": 10,
        "correlations.csv": 25,
    }
    assert {
        name: len(read_output(output_dir, name)) for name in expected_row_counts
    } == expected_row_counts
