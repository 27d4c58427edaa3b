"""Read and write RFC 4180 CSV tables: a header row, quotes escaped by doubling, and literal backslashes."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    format_string,
    lit,
    posexplode,
    raise_error,
    regexp_replace,
    trim,
    when,
)
from pyspark.sql.types import DataType, DoubleType, IntegralType, StringType, StructType

from tabwright.functions.columns import quoted
from tabwright.functions.numbers import DECIMAL_PATTERN, to_integer
from tabwright.operators.relational import union_all
from tabwright.runtime import create_small_dataframe
from tabwright.sources.csv_files import CsvGroup, group_by_header, list_files

# Strings that conventionally represent null in spreadsheet and dataframe exports.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
INFINITIES = ("inf", "-inf")
# Quoted line breaks need each file to be read by one task. Set this to false to split large files that have none.
MULTILINE_KEY = "spark.tabwright.csv.multiLine"

_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new CSV directory. Values round-trip unchanged, except that empty strings become null."""
    df.write.options(**_WRITE_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | None = None,
    missing_markers: Collection[str] = MISSING_MARKERS,
    required: Sequence[str] = (),
) -> DataFrame:
    """Read CSV files, resolving columns by name against each file's header.

    Missing columns, missing trailing fields and unparseable values become null; unnamed or undeclared columns are
    dropped. If no schema is given, it is inferred in one full pass. A file missing a ``required`` column raises
    ``ValueError``. A record with more fields than its header fails the job, since its values may be misaligned.
    """
    groups = group_by_header(spark, list_files(spark, paths))
    if not groups:
        return create_small_dataframe(spark, [], schema or StructType())
    for group in groups:
        if missing_columns := [name for name in required if name not in group.header]:
            raise ValueError(
                f"{group.files[0]} has no column {missing_columns[0]}, which identifies its rows. "
                "Give such an export lasting ids first, with the *_csv_assign_ids job of its feed."
            )
    names = (
        schema.names
        if schema
        else [*dict.fromkeys(name for group in groups for name in group.header if name)]
    )
    has_strings = schema is None or any(
        isinstance(field.dataType, StringType) for field in schema
    )
    multiline = has_strings and spark.conf.get(MULTILINE_KEY, "true").lower() == "true"
    raw_df = union_all(
        *[
            _select_well_formed_records(group.scan(spark, multiline), group, names)
            for group in groups
        ]
    )
    fields = {
        name: null_if_missing(col(f"column{index}"), missing_markers)
        for index, name in enumerate(names)
    }
    schema = schema or _infer_schema(raw_df, fields)
    return raw_df.select(
        *[
            _cast_field(fields[field.name], field.dataType).alias(field.name)
            for field in schema
        ]
    )


def null_if_missing(
    field: Column, markers: Collection[str] = MISSING_MARKERS
) -> Column:
    """Replace values that exactly match a missing-value marker with null."""
    return when(~field.isin(*markers), field) if markers else field


def infer_types(
    cells_df: DataFrame, group_keys: Sequence[str], is_record: Column | None = None
) -> DataFrame:
    """Infer the type of each column, identified by ``group_keys``, from its ``value`` strings.

    A column is string if any value is non-numeric, bigint if all values are non-null integers, and double
    otherwise. Rows where ``is_record`` is false are placeholders that only declare the column.
    """
    value = col("value")
    is_numeric = value.rlike(DECIMAL_PATTERN) | trim(value).isin(*INFINITIES)
    counts_df = cells_df.groupBy(*group_keys).agg(
        count_if(lit(True) if is_record is None else is_record).alias("n_records"),
        count(value).alias("n_values"),
        count_if(~is_numeric).alias("n_non_numeric"),
        count(to_integer(value)).alias("n_integers"),
    )
    inferred_type = (
        when(col("n_non_numeric") > 0, "string")
        .when(
            (col("n_records") > 0) & (col("n_integers") == col("n_records")), "bigint"
        )
        .otherwise("double")
    )
    return counts_df.select(
        *group_keys,
        "n_records",
        (col("n_records") - col("n_values")).alias("n_missing"),
        "n_non_numeric",
        inferred_type.alias("inferred_type"),
    )


def _select_well_formed_records(
    df: DataFrame, group: CsvGroup, names: Sequence[str]
) -> DataFrame:
    error_message = format_string(
        "A record in %s has more fields than the header: %s", "file", "overlong_record"
    )
    is_well_formed = when(col("overlong_record").isNull(), True).otherwise(
        raise_error(error_message)
    )
    columns = [
        group.field(name).alias(f"column{index}") for index, name in enumerate(names)
    ]
    return df.filter(is_well_formed).select(*columns)


def _infer_schema(raw_df: DataFrame, fields: dict[str, Column]) -> StructType:
    cells_df = raw_df.select(
        posexplode(array(*fields.values())).alias("position", "value")
    )
    types = dict(
        infer_types(cells_df, ["position"])
        .select("position", "inferred_type")
        .collect()
    )
    return StructType.fromDDL(
        ", ".join(
            f"{quoted(name)} {types.get(position, 'double')}"
            for position, name in enumerate(fields)
        )
    )


def _cast_field(field: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        # Dataframe exports write integer columns that contain nulls as floats, e.g. 2019.0.
        return to_integer(
            regexp_replace(field, r"\.0* *\z", ""), data_type.simpleString()
        )
    if isinstance(data_type, DoubleType):
        double_pattern = rf"{DECIMAL_PATTERN}|(?i)\A *(?:[+-]?inf(?:inity)?|nan) *\z"
        return when(field.rlike(double_pattern), field).try_cast(data_type)
    return field.try_cast(data_type)
