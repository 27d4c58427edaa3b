"""Read CSV files with differing headers using Spark's CSV source.

Spark applies a single header to all files in a scan, so each file's header is read up front and files are grouped
by header, with one scan per group.
"""

import csv
import io
import re
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, btrim, col, concat_ws, lit, regexp_count, when

from tabwright.sources.storage import Location

_MAX_CONCURRENT_READS = 32
_FIRST_LINE_PATTERN = re.compile(
    rb'(?:\xef\xbb\xbf)?+[\r\n]*+((?:[^"\r\n]++|"[^"]*+"?)*+)(\r\n|\n|\r(?=.))?',
    re.DOTALL,
)


@dataclass(frozen=True)
class CsvGroup:
    """CSV files that share a header and line separator."""

    header: tuple[str, ...]
    line_end: str
    files: Sequence[str]

    @property
    def columns(self) -> list[str]:
        """The positional column names that :meth:`scan` assigns to the fields."""
        return [f"field{index}" for index in range(len(self.header))]

    def field(self, name: str) -> Column:
        """Return the :meth:`scan` column for a header name; null if the column is absent or a record is short."""
        return (
            col(self.columns[self.header.index(name)])
            if name in self.header
            else lit(None).cast("string")
        )

    def scan(self, spark: SparkSession, multiline: bool) -> DataFrame:
        """Read each record's ``file`` and ``fields``, plus raw text as ``overlong_record`` if it has extra fields."""
        names = self.columns
        raw_df = spark.read.csv(
            [re.sub(r"([][*?{}\\])", r"\\\1", file) for file in self.files],
            ", ".join(f"{name} string" for name in [*names, "misfit"]),
            header=True,
            escape='"',
            multiLine=multiline,
            lineSep=self.line_end if multiline else None,
            columnNameOfCorruptRecord="misfit",
        )
        # Spark only detects a field count mismatch when it parses every field. This check references all of them, so
        # it is unaffected by downstream column pruning.
        delimiter_count = regexp_count("misfit", lit(",")) - regexp_count(
            concat_ws("", *names), lit(",")
        )
        record = when(
            delimiter_count >= len(names), btrim("misfit", lit("\r\n"))
        ).alias("overlong_record")
        return raw_df.select(
            col("_metadata.file_path").alias("file"),
            *names,
            array(*names).alias("fields"),
            record,
        )


def list_files(
    spark: SparkSession, paths: str | Sequence[str], **options: object
) -> list[str]:
    """List the files that Spark would read from ``paths``."""
    return sorted(map(unquote, spark.read.options(**options).text(paths).inputFiles()))


def group_by_header(spark: SparkSession, files: Sequence[str]) -> list[CsvGroup]:
    """Group files by header and line separator, skipping files with no header."""
    groups = defaultdict(list)
    with ThreadPoolExecutor(_MAX_CONCURRENT_READS) as pool:
        for file, (header, line_sep) in zip(
            files, pool.map(lambda file: _read_header(Location(spark, file)), files)
        ):
            groups[header, line_sep].append(file)
    return [
        CsvGroup(header, line_sep, paths)
        for (header, line_sep), paths in groups.items()
        if header
    ]


def _read_header(file: Location) -> tuple[tuple[str, ...], str]:
    buffer = b""
    with closing(file.read_chunks()) as chunks:
        while not _FIRST_LINE_PATTERN.match(buffer)[2] and (
            chunk := next(chunks, None)
        ):
            buffer += chunk
    line, line_sep = _FIRST_LINE_PATTERN.match(buffer).groups(b"\n")
    return (
        tuple(
            next(csv.reader(io.StringIO(line.decode(errors="replace"), newline="")), ())
        ),
        line_sep.decode(),
    )
