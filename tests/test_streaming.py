"""Tests that streaming jobs match the batch result after incremental input, a failure and a restart."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tabwright.operators import joins
from tabwright.plans.risk import filing_risk_scoring
from tabwright.sources.storage import Location
from tabwright.sources.tables import read_table, write_table
from tabwright.streaming import jobs, jobs_sql, runner
from tests.brute_force import parse_delivered_records, parse_decimal
from tests.support import assert_matches_sql, assert_same_rows, read_input


@pytest.fixture
def run_in_instalments(spark, tables, tmp_path, monkeypatch):
    """Stream a table as three files of interleaved rows, failing the first run just after it writes its micro-batch."""

    def run_job(job, stream_table: str, static_tables: tuple[str, ...] = (), **options):
        source = tmp_path / "source"
        output = str(tmp_path / "output")
        (source / f"{stream_table}.parquet").mkdir(parents=True)
        for name in static_tables:
            (source / f"{name}.parquet").symlink_to(f"{tables}/{name}.parquet")
        table = pq.read_table(f"{tables}/{stream_table}.parquet")

        def write_input_file(file_index: int) -> None:
            row_indices = np.arange(len(table))[::-1][file_index::3]
            pq.write_table(
                table.take(row_indices),
                source / f"{stream_table}.parquet/{file_index}.parquet",
            )

        def catch_up_and_fail(stream, location, write_batch, *mode):
            def write_and_fail(batch_df, batch_id):
                write_batch(batch_df, batch_id)
                raise OSError("stopped for the test")

            original_catch_up(stream, location, write_and_fail, *mode)

        original_catch_up = runner.catch_up
        write_input_file(0)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            for module in (runner, jobs):
                patch.setattr(module, "catch_up", catch_up_and_fail)
            job(spark, str(source), output, **options)
        write_input_file(1)
        write_input_file(2)
        job(spark, str(source), output, files_per_batch=1, **options)
        return job(spark, str(source), output, **options)

    return run_job


def test_catalog_match_agrees_with_reference_sql(tables, run_in_instalments):
    matches_df = run_in_instalments(
        jobs.stream_catalog_match, "title_ratings", ("catalog_titles",)
    )
    assert_matches_sql(matches_df, tables, jobs_sql.CATALOG_MATCHES)


def test_catalog_match_without_broadcast_agrees_with_reference_sql(
    spark, tiny_tables, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert_matches_sql(
        jobs.stream_catalog_match(spark, tiny_tables),
        tiny_tables,
        jobs_sql.CATALOG_MATCHES,
    )


def test_streaming_from_versioned_table_requires_exactly_one_version(
    spark, tiny_tables, tmp_path
):
    with pytest.raises(FileNotFoundError):
        jobs.stream_daily_score_metrics(spark, str(tmp_path))
    scores_df = read_table(spark, tiny_tables, "risk_scores")
    table = Location(spark, tmp_path / "risk_scores.parquet")
    write_table(scores_df, table)
    assert_matches_sql(
        jobs.stream_daily_score_metrics(spark, str(tmp_path)),
        tiny_tables,
        jobs_sql.DAILY_SCORE_METRICS,
    )
    write_table(scores_df, table)
    with pytest.raises(ValueError, match="2 complete versions"):
        jobs.stream_daily_score_metrics(spark, str(tmp_path))


def test_daily_metrics_use_utc_regardless_of_session_time_zone(
    spark, tables, run_in_instalments
):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        metrics_df = run_in_instalments(jobs.stream_daily_score_metrics, "risk_scores")
        assert_matches_sql(metrics_df, tables, jobs_sql.DAILY_SCORE_METRICS)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_passenger_profile_matches_numpy_statistics(tables, run_in_instalments):
    records, _ = parse_delivered_records(read_input(tables, "csv_files"), "passengers")
    expected = []
    for name in ("survived", "age", "fare"):
        values = np.array(
            [
                value
                for _, record in records
                if (value := parse_decimal(record[name])) is not None
            ]
        )
        statistics = values.mean(), values.var(ddof=1), values.min(), values.max()
        expected.append(
            (name, len(values), len(records) - len(values), *map(float, statistics))
        )
    assert_same_rows(
        run_in_instalments(jobs.stream_passenger_csv_profile, "csv_files"), expected
    )


def test_passenger_profile_supports_directory_source(spark, tmp_path):
    input_dir = tmp_path / "deliveries" / "passengers"
    output = str(tmp_path / "output")
    input_dir.mkdir(parents=True)
    # The malformed records are synthetic test data.
    for name, text in {
        "monday": "age,fare\n10,12d\n99,1,extra\n",
        "tuesday": "fare,age\r\n4, 30 \r\ninf",
    }.items():
        (input_dir / f"{name}.csv").write_bytes(text.encode())
        profile_df = jobs.stream_passenger_csv_profile(spark, str(tmp_path), output)
    assert_same_rows(
        profile_df.select("feature", "n", "n_missing", "mean", "variance"),
        [
            ("age", 2, 1, 20.0, 200.0),
            ("fare", 1, 2, 4.0, None),
            ("survived", 0, 3, None, None),
        ],
    )


def test_filings_are_scored_exactly_once_and_match_batch(
    spark, tables, tmp_path, run_in_instalments
):
    scores_df = run_in_instalments(
        jobs.stream_filing_risk_scores, "finance_filings", ("finance_panel",), rounds=3
    )
    assert [path.name for path in (tmp_path / "output" / "risk_model").iterdir()] == [
        "v000001"
    ]
    assert_same_rows(
        scores_df,
        filing_risk_scoring(spark, tables, str(tmp_path / "output"), rounds=3).drop(
            "label"
        ),
    )
