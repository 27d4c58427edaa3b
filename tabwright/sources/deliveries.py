"""Parse delivered CSV files, each with its own header, into validated records.

Files in a directory are read with Spark's CSV source. That source cannot read file contents stored in a table
column, so those are parsed with column expressions. Both paths produce a DataFrame of *lines*:

- ``file_id``, ``feed`` and the file's ``header``;
- ``line``, a consecutive record number within each file, which is null in an extra row representing the header;
- ``fields``, the unquoted values, with missing-value markers replaced by null;
- ``overlong``, whether the record has more fields than the header, and ``record``, its text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    floor,
    get,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    nullifzero,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring,
    to_csv,
    transform,
    url_decode,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import DataType, DoubleType, IntegralType, StructType

from tabwright.functions.columns import prevent_inlining
from tabwright.functions.literals import array_literal
from tabwright.functions.numbers import finite, to_integer, to_number
from tabwright.operators.relational import union_all
from tabwright.runtime import create_small_dataframe
from tabwright.sources.csv_files import CsvGroup, group_by_header, list_files
from tabwright.sources.csv_tables import INFINITIES, MISSING_MARKERS, null_if_missing
from tabwright.sources.storage import Location
from tabwright.sources.tables import read_table

DELIVERY_FOLDER = "deliveries"
RECORDS_KEPT_TOGETHER = 256
_LINES_SCHEMA = (
    "file_id bigint, feed string, header array<string>, line bigint, fields array<string>, overlong boolean, "
    "record string"
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_UNQUOTED_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD_PATTERN = f"(?:{_QUOTED_PATTERN})?+{_UNQUOTED_PATTERN}"
_RECORD_PATTERN = f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def read_deliveries(
    spark: SparkSession, source: str, feed: str | None = None
) -> DataFrame:
    """Read lines for one or all feeds from ``source/deliveries/<feed>/*.csv``, or else the ``csv_files`` table."""
    folder = Location(spark, source) / DELIVERY_FOLDER
    if folder.is_folder():
        files = list_files(
            spark, folder.path, recursiveFileLookup=True, pathGlobFilter="*.csv"
        )
        return read_file_lines(
            spark, [file for file in files if feed in (None, get_feed_name(file))]
        )
    files_df = read_table(spark, source, "csv_files")
    return cell_lines(
        files_df if feed is None else files_df.filter(col("feed") == feed)
    )


def get_feed_name(file: str) -> str:
    """Return a file's feed name, taken from its parent directory."""
    return file.split("/")[-2]


def read_file_lines(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Read CSV files as lines. ``file_id`` is the file stem if it is an integer, otherwise a hash of the file name."""
    groups = group_by_header(spark, files)
    feed_headers = {
        (get_feed_name(file), group.header) for group in groups for file in group.files
    }
    headers_df = create_small_dataframe(
        spark,
        [(None, *pair, None, None, False, None) for pair in sorted(feed_headers)],
        _LINES_SCHEMA,
    )
    return union_all(*[_read_group_lines(spark, group) for group in groups], headers_df)


def cell_lines(files: DataFrame) -> DataFrame:
    """Split (file_id, feed, csv_text) rows into lines, repartitioning before the expensive field parsing step."""
    text = regexp_replace("csv_text", rf"\A{_BYTE_ORDER_MARK}", "")
    return (
        files.withColumn(
            "lines", array_remove(regexp_extract_all(text, lit(_RECORD_PATTERN), 0), "")
        )
        .withColumn("header", prevent_inlining(_split_fields(get("lines", 0))))
        .select(
            "file_id", "feed", "header", posexplode("lines").alias("line", "record")
        )
        .repartition("file_id", floor(col("line") / RECORDS_KEPT_TOGETHER))
        .withColumn(
            "fields",
            prevent_inlining(_nullify_missing_markers(_split_fields(col("record")))),
        )
        .withColumns(
            {
                "line": nullifzero("line").cast("bigint"),
                "overlong": size("fields") > size("header"),
            }
        )
    )


def is_record() -> Column:
    """Return a predicate that is true for data records and false for header rows."""
    return col("line").isNotNull()


def named_field(name: Column | str) -> Column:
    """Look up a field by header name; null if the file lacks the column or the record is short."""
    return get("fields", (array_position("header", name) - 1).cast("int"))


def parse_records(lines_df: DataFrame, schema: StructType, strict: bool) -> DataFrame:
    """Parse records into ``schema`` and add a rejection ``reason``, which is null for valid records.

    Records with extra fields are always rejected. An unparseable number rejects its record if ``strict``, and becomes
    null otherwise. Infinities are treated as missing. Columns of the same type are parsed as one array, because
    per-column expressions on a wide schema generate a method too large for the JVM to compile.
    """
    records_df = lines_df.filter(is_record())
    columns = {}
    invalid_columns = []
    for type_index, data_type in enumerate(
        dict.fromkeys(field.dataType for field in schema)
    ):
        names = [field.name for field in schema if field.dataType == data_type]
        names_array, raw_col, parsed_col = (
            array_literal(names, "string"),
            f"_texts{type_index}",
            f"_values{type_index}",
        )
        records_df = records_df.withColumn(
            raw_col, _extract_raw_fields(names_array, data_type)
        )
        records_df = records_df.withColumn(parsed_col, _cast_fields(raw_col, data_type))
        columns |= {
            name: get(parsed_col, index).alias(name) for index, name in enumerate(names)
        }
        cast_failed = zip_with(
            raw_col, parsed_col, lambda text, value: text.isNotNull() & value.isNull()
        )
        invalid_columns.append(zip_with(cast_failed, names_array, when))

    reason = when(col("overlong"), "more fields than the header has")
    if strict:
        reason = reason.otherwise(
            concat(
                lit("unreadable "), nullif(concat_ws(", ", *invalid_columns), lit(""))
            )
        )
    return records_df.select(
        "file_id",
        "line",
        "record",
        *map(columns.get, schema.names),
        reason.alias("reason"),
    )


def _read_group_lines(spark: SparkSession, group: CsvGroup) -> DataFrame:
    """Read a group's lines. One task reads each whole file in order, so consecutive row IDs reflect record order."""
    path_segments = split(url_decode(replace("file", lit("+"), lit("%2B"))), "/")
    file_name = element_at(path_segments, -1)
    csv_options = {
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    return group.scan(spark, multiline=True).select(
        coalesce(
            to_integer(regexp_replace(file_name, r"\.csv\z", "")), xxhash64(file_name)
        ).alias("file_id"),
        element_at(path_segments, -2).alias("feed"),
        array_literal(group.header, "string").alias("header"),
        monotonically_increasing_id().alias("line"),
        _nullify_missing_markers(col("fields")).alias("fields"),
        col("overlong_record").isNotNull().alias("overlong"),
        coalesce("overlong_record", to_csv(struct(*group.columns), csv_options)).alias(
            "record"
        ),
    )


def _nullify_missing_markers(fields: Column) -> Column:
    markers = array_literal(MISSING_MARKERS, "string")
    return transform(fields, lambda field: when(~array_contains(markers, field), field))


def _extract_raw_fields(names: Column, data_type: DataType) -> Column:
    fields = transform(names, named_field)
    return (
        transform(fields, lambda x: null_if_missing(x, INFINITIES))
        if isinstance(data_type, DoubleType)
        else fields
    )


def _cast_fields(raw_col: str, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return transform(
            raw_col, lambda text: to_integer(text, data_type.simpleString())
        )
    if isinstance(data_type, DoubleType):
        return transform(transform(raw_col, to_number), finite)
    return transform(raw_col, lambda text: text.try_cast(data_type))


def _split_fields(record: Column) -> Column:
    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(field)
