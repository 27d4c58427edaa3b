"""Tests for CSV tables, file ingestion, versioned outputs and upserts. The malformed CSV data is synthetic."""

import csv
import gzip
import io
import math
import re

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tabwright.plans import feeds, panel, passengers
from tabwright.plans.panel_sql import PANEL_UPSERT
from tabwright.runtime import create_small_dataframe
from tabwright.sources.csv_tables import (
    MISSING_MARKERS,
    MULTILINE_KEY,
    read_csv,
    write_csv,
)
from tabwright.sources.deliveries import is_record, read_deliveries, parse_records
from tabwright.sources.schemas import PANEL_MEASURES, get_feed_schema
from tabwright.sources.storage import Location
from tabwright.sources.tables import load, read_table, write_table, overwrite_partitions
from tabwright.sources.upsert import upsert
from tabwright.sources.versions import get_current_paths, new_version
from tests.brute_force import parse_delivered_records, parse_decimal
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_as_pandas,
    read_input,
    read_output,
    to_tuples,
)

EDGE_CASE_TEXTS = [
    " a ",
    "\ta\t",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "a\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\r",
    "N/A",
    "#x",
    "ñ🎬",
]


def parse_integer(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r" *[+-]?[0-9]+ *", text) else None


def test_csv_round_trip_preserves_values(spark, tmp_path):
    numbers = [0.1 + 0.2, 1e-300, -2.5e17, math.inf, -math.inf, math.nan, None] * 2
    df = create_small_dataframe(
        spark,
        zip(EDGE_CASE_TEXTS, numbers, reversed(EDGE_CASE_TEXTS)),
        "a string, x double, z string",
    )
    write_csv(df.repartition(3), f"{tmp_path}/t")
    assert_same_rows(
        read_csv(spark, f"{tmp_path}/t", df.schema, missing_markers=()), df
    )


def test_csv_columns_are_matched_by_name_or_inferred(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        '\N{BYTE ORDER MARK},n,year,x,word\n0,1,2019.0,12d,NA\n1,2,,3,"a,b"\n', "utf-8"
    )
    typed_df = read_csv(
        spark,
        f"{tmp_path}/t.csv",
        StructType.fromDDL("word string, x double, year int, absent int"),
    )
    assert_same_rows(typed_df, [(None, None, 2019, None), ("a,b", 3.0, None, None)])
    inferred_df = read_csv(spark, f"{tmp_path}/t.csv")
    assert inferred_df.dtypes == [
        ("n", "bigint"),
        ("year", "double"),
        ("x", "string"),
        ("word", "string"),
    ]


@pytest.mark.parametrize(
    "name",
    ["ship_passengers", "finance_filings", "finance_indicators", "catalog_titles"],
)
def test_read_table_supports_csv(spark, untidy_tables, tmp_path, name):
    original_df = read_table(spark, untidy_tables, name)
    write_csv(original_df, f"{tmp_path}/{name}.csv")
    expected_df = original_df.replace(list(MISSING_MARKERS), None).replace(
        math.nan, None
    )
    assert_same_rows(read_table(spark, str(tmp_path), name), expected_df)


@pytest.fixture(params=["true", "false"], ids=["whole files", "split files"])
def passenger_files(spark, tmp_path, request):
    """Yield a helper that writes CSV files and reads them as the passenger table, with multiline mode on and off."""

    def write_and_read(*contents: str):
        (tmp_path / "ship_passengers.csv").mkdir()
        for index, text in enumerate(contents):
            (tmp_path / "ship_passengers.csv" / f"export [{index}].csv.gz").write_bytes(
                gzip.compress(text.encode())
            )
        return read_table(spark, str(tmp_path), "ship_passengers")

    spark.conf.set(MULTILINE_KEY, request.param)
    yield write_and_read
    spark.conf.unset(MULTILINE_KEY)


def test_csv_reader_uses_per_file_headers_and_missing_markers(passenger_files):
    df = passenger_files(
        'passenger_id,sex,embarked\n1,male,NA\n2,"a,b,c"\n',
        "embarked,passenger_id\r\nS,3\r\n",
        "",
    )
    expected = [(1, "male", None), (2, "a,b,c", None), (3, None, "S")]
    assert_same_rows(df.select("passenger_id", "sex", "embarked"), expected)


@pytest.mark.parametrize("record", ["2,Smith, John,male", "2,Smith, John,"])
def test_extra_fields_raise_regardless_of_column_pruning(passenger_files, record):
    df = passenger_files(f"passenger_id,full_name,sex\n1,Jones,male\n{record}\n")
    for action in (df.count, df.select("passenger_id").collect):
        with pytest.raises(PySparkException, match="more fields than the header"):
            action()


def test_csv_without_id_column_raises(passenger_files):
    with pytest.raises(ValueError, match="no column passenger_id"):
        passenger_files("passenger_id,sex\n1,male\n", "sex\nmale\n")


def test_large_csv_is_splittable_with_multiline_disabled(spark, tmp_path):
    (tmp_path / "ship_passengers.csv").write_text(
        "passenger_id,full_name\n" + f"1,{'x' * 997}\n" * 9000
    )
    spark.conf.set(MULTILINE_KEY, "false")
    try:
        df = read_table(spark, str(tmp_path), "ship_passengers")
    finally:
        spark.conf.unset(MULTILINE_KEY)
    assert df.count() == 9000 and df.rdd.getNumPartitions() >= min(
        2, spark.sparkContext.defaultParallelism
    )


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="finance_panel"):
        read_table(spark, str(tmp_path), "finance_panel")


def write_source_files(source_dir, files) -> str:
    for file_id, feed, text in files:
        (source_dir / "deliveries" / feed).mkdir(parents=True, exist_ok=True)
        (source_dir / "deliveries" / feed / f"{file_id}.csv").write_bytes(text.encode())
    return str(source_dir)


@pytest.fixture(params=["table", "folder"])
def delivered(request, tmp_path):
    """Return a helper that writes (file_id, feed, text) tuples as a Parquet table or a directory of CSV files."""

    def create_source(files) -> str:
        if request.param == "folder":
            return write_source_files(tmp_path, files)
        pd.DataFrame(files, columns=["file_id", "feed", "csv_text"]).to_parquet(
            tmp_path / "csv_files.parquet"
        )
        return str(tmp_path)

    return create_source


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_deliveries_parses_csv_fields(spark, delivered, line_end):
    rows = [
        [a, b]
        for a in [*EDGE_CASE_TEXTS, 'x"\n,' * 50_000]
        for b in EDGE_CASE_TEXTS[:6]
    ]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows([["p", "q"], *rows])
    records_df = read_deliveries(
        spark, delivered([(1, "any", buffer.getvalue())])
    ).filter(is_record())
    expected = [
        ([None if field in MISSING_MARKERS else field for field in row],)
        for row in rows
    ]
    assert to_tuples(records_df.orderBy("line").select("fields")) == expected


def test_parse_records_uses_per_file_headers(spark, delivered):
    contents = [
        "\N{BYTE ORDER MARK},x,n\r\n0, 1.5 ,+7\r\n\r\n1,inf,NA\r\n2,2\r\n3,3,3,extra",
        '\n"n",x\n4,"1,5"\n5,12d\n6,1e999\n3000000000,1\n7.0,1\n"",-.5e1\n',
        "x,n\n",
        "",
    ]
    lines_df = read_deliveries(
        spark, delivered([(i, "any", text) for i, text in enumerate(contents)])
    )
    parsed_df = parse_records(
        lines_df, StructType.fromDDL("n int, x double, absent string"), strict=True
    )
    assert_same_rows(
        parsed_df.filter("reason IS NULL").select("file_id", "n", "x", "absent"),
        [
            (0, 7, 1.5, None),
            (0, None, None, None),
            (0, None, 2.0, None),
            (1, None, -5.0, None),
        ],
    )
    assert dict(
        to_tuples(parsed_df.dropna(subset="reason").groupBy("reason").count())
    ) == {
        "more fields than the header has": 1,
        "unreadable x": 3,
        "unreadable n": 2,
    }


def parse_record(feed: str, record: dict) -> list:
    parsers = {
        "string": lambda text: text,
        "double": parse_decimal,
        "int": parse_integer,
        "bigint": parse_integer,
    }
    return [
        parsers[field.dataType.simpleString()](record[field.name])
        for field in get_feed_schema(feed)
    ]


@pytest.mark.parametrize(
    ("feed", "job"),
    [("catalog", feeds.catalog_csv_ingest), ("passengers", feeds.passenger_csv_ingest)],
)
def test_lenient_ingest_rejects_only_records_with_extra_fields(
    spark, tables, tmp_path, feed, job
):
    accepted, malformed = parse_delivered_records(read_input(tables, "csv_files"), feed)
    expected = [(file_id, *parse_record(feed, record)) for file_id, record in accepted]
    assert_same_rows(job(spark, tables, str(tmp_path)), expected)
    assert sorted(read_output(tmp_path, f"{feed}_rejects.parquet").file_id) == sorted(
        malformed
    )


def test_finance_ingest_supports_table_and_directory_sources(spark, tables, tmp_path):
    files = read_input(tables, "csv_files")
    accepted, malformed = parse_delivered_records(files, "finance")
    expected = []
    for file_id, record in accepted:
        values = parse_record("finance", record)
        n_infinite = sum(record[name] in ("inf", "-inf") for name in PANEL_MEASURES)
        if values.count(None) == list(record.values()).count(None) + n_infinite:
            expected.append((file_id, *values))
    assert_same_rows(feeds.finance_csv_ingest(spark, tables, str(tmp_path)), expected)
    assert len(read_output(tmp_path, "finance_rejects.parquet")) == len(accepted) + len(
        malformed
    ) - len(expected)

    assert_same_rows(
        feeds.finance_csv_ingest(spark, write_source_files(tmp_path, files.values)),
        expected,
    )


def test_ids_follow_file_order_and_are_stable_across_loads(spark, delivered, tmp_path):
    first_file = (
        7,
        "finance",
        'unit_id,unidad\n\n1,"two\nlines"\nbad,x\n1,x,extra\n2,same\n2,same\n',
    )
    output = str(tmp_path / "store")
    columns = ["record_id", "file_id", "record_no", "unit_id"]
    first_rows = [(1, 7, 1, 1), (2, 7, 4, 2), (3, 7, 5, 2)]
    assert_same_rows(
        feeds.finance_csv_assign_ids(spark, delivered([first_file]), output).select(
            *columns
        ),
        first_rows,
    )

    source = delivered(
        [
            (12, "finance", "unit_id\n9\n"),
            first_file,
            (3, "finance", "unidad,unit_id\nx,8"),
        ]
    )
    for _ in range(2):
        result_df = feeds.finance_csv_assign_ids(spark, source, output).select(*columns)
        assert_same_rows(result_df, [*first_rows, (4, 3, 1, 8), (5, 12, 1, 9)])
    rejects = read_output(tmp_path / "store", "finance_rejects.parquet").sort_values(
        "record_no"
    )
    assert rejects.drop(columns="reason").values.tolist() == [
        [7, 2, "bad,x"],
        [7, 3, "1,x,extra"],
    ]
    assert read_table(spark, output, "finance_panel").count() == 5


@pytest.mark.parametrize("feed", ["catalog", "finance", "passenger"])
def test_accepted_records_get_sequential_ids(spark, tiny_tables, feed):
    with_ids_df = getattr(feeds, f"{feed}_csv_assign_ids")(spark, tiny_tables)
    accepted_df = getattr(feeds, f"{feed}_csv_ingest")(spark, tiny_tables)
    assert_same_rows(with_ids_df.select(*accepted_df.columns), accepted_df)
    ids = collect_as_pandas(with_ids_df, "file_id", "record_no").iloc[:, 0]
    assert ids.tolist() == list(range(1, len(ids) + 1))


def test_export_without_ids_can_be_split_after_id_assignment(spark, tmp_path):
    source = write_source_files(
        tmp_path, [("export", "passengers", "age,fare\n" + "30,7\n" * 10)]
    )
    feeds.passenger_csv_assign_ids(spark, source, source)
    sizes = collect_as_pandas(
        passengers.passenger_holdout_split(spark, source)
    ).split.value_counts()
    assert sizes.to_dict() == {"train": 8, "test": 2}


def test_schema_inference(spark, tables):
    expected = []
    for feed in ("catalog", "finance", "passengers"):
        records = [
            record
            for _, record in parse_delivered_records(
                read_input(tables, "csv_files"), feed
            )[0]
        ]
        for name in records[0]:
            values = [record[name] for record in records if record[name] is not None]
            n_non_numeric = sum(
                parse_decimal(v) is None and v.strip(" ") not in ("inf", "-inf")
                for v in values
            )
            all_integers = len(values) == len(records) and None not in map(
                parse_integer, values
            )
            dtype = (
                "string" if n_non_numeric else "bigint" if all_integers else "double"
            )
            role = (
                "target"
                if name in ("label", "survived")
                else "categorical" if n_non_numeric else "numeric"
            )
            expected.append(
                (
                    feed,
                    name,
                    len(records),
                    len(records) - len(values),
                    n_non_numeric,
                    dtype,
                    role,
                )
            )
    assert_same_rows(feeds.csv_schema_inference(spark, tables), expected)


def test_schema_inference_handles_bigint_overflow_and_header_only_files(
    spark, delivered
):
    files = [
        (1, "f", "big,small\n99999999999999999999,1\n"),
        (2, "f", "small,unused\n"),
    ]
    schema_df = feeds.csv_schema_inference(spark, delivered(files)).select(
        "column_name", "n_records", "inferred_type"
    )
    assert_same_rows(
        schema_df,
        [("big", 1, "double"), ("small", 1, "bigint"), ("unused", 0, "double")],
    )


def test_interrupted_write_keeps_previous_version_current(spark, tmp_path):
    table = Location(spark, f"{tmp_path}/t.parquet")
    schema = spark.range(1).schema
    assert load(table, schema).isEmpty()
    write_table(spark.range(2), table)
    with pytest.raises(KeyboardInterrupt), new_version(table) as version:
        spark.range(5).write.parquet(version.path)
        raise KeyboardInterrupt
    assert load(table, schema).count() == 2
    write_table(spark.range(0), table)
    assert load(table, schema).isEmpty()


def test_overwrite_partitions_replaces_only_affected_partitions(spark, tmp_path):
    table = Location(spark, f"{tmp_path}/t.parquet")
    for df in (spark.range(4), spark.range(11, 12), spark.range(0)):
        overwrite_partitions(df, table, col("id") % 2)
    assert_same_rows(load(table, spark.range(1).schema), [(0,), (2,), (11,)])


def test_get_current_paths_lists_only_table_root(spark, tmp_path, monkeypatch):
    table = Location(spark, f"{tmp_path}/t.parquet")
    listed_paths = []
    list_children = Location.children
    for partition in range(3):
        overwrite_partitions(spark.range(1), table, lit(partition))
    monkeypatch.setattr(
        Location,
        "children",
        lambda loc: listed_paths.append(loc.path) or list_children(loc),
    )
    assert len(get_current_paths(table)) == 3 and listed_paths == [table.path]


def test_overwrite_partitions_rejects_unpartitioned_table(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/t.parquet")
    with pytest.raises(FileExistsError):
        overwrite_partitions(
            spark.range(1), Location(spark, f"{tmp_path}/t.parquet"), lit(0)
        )


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_upsert_keeps_latest_records_with_and_without_broadcast(
    spark, tmp_path, broadcast_bytes
):
    table = Location(spark, f"{tmp_path}/t.parquet")
    schema = StructType.fromDDL("k int, year int, at int, x string")
    initial = [
        (1, 2020, 5, "kept"),
        (2, 2020, 5, "replaced"),
        (3, 2020, 5, "untouched"),
        (1, 2021, 5, "other year"),
    ]
    updates = [
        (1, 2020, 4, "too old"),
        (2, 2020, 6, None),
        (2, 2020, 6, None),
        (4, 2020, 1, "new"),
    ]
    for rows in (initial, updates):
        upsert(
            table,
            create_small_dataframe(spark, rows, schema),
            ["k", "year"],
            ["at"],
            "year",
            broadcast_bytes,
        )
    assert_same_rows(
        load(table, schema),
        [initial[0], updates[1], initial[2], initial[3], updates[3]],
    )


def test_upsert_is_idempotent_and_independent_of_batch_order(spark, tables, tmp_path):
    filings_df = read_table(spark, tables, "finance_filings")
    output = tmp_path / "output"
    batches = [
        filings_df.filter(cond)
        for cond in ("month(filed_at) > 1", "month(filed_at) <= 1", "anio = 2024")
    ]
    batches.append(batches[-1].filter("unit_id = 1"))
    for batch_id, batch_df in enumerate(batches):
        batch_df.write.parquet(f"{tmp_path}/{batch_id}/finance_filings.parquet")
    read_table(spark, tables, "finance_panel").write.parquet(
        f"{tmp_path}/0/finance_panel.parquet"
    )
    for batch_id in range(len(batches)):
        result_df = panel.panel_upsert(spark, f"{tmp_path}/{batch_id}", str(output))

    assert_matches_sql(result_df, tables, PANEL_UPSERT)
    assert (
        len(read_output(output, "rejected_filings.parquet"))
        == filings_df.filter("anio IS NULL").distinct().count()
    )
    paths = get_current_paths(Location(spark, f"{output}/current_panel.parquet"))
    rewritten = [
        [path.rsplit("=")[-1][:4] for path in paths if version in path]
        for version in ("v000004", "v000005")
    ]
    assert rewritten == [["2024"] * (panel.MIN_UNIT_BUCKETS - 1), ["2024"]]
