"""Write pages to compressed WARC archives, and read archives of any size in parallel byte-range splits."""

import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    regexp_extract,
    sequence,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabwright.llm.batches import rebatch_by_bytes
from tabwright.llm.corpus import column, identified, sanitize_text
from tabwright.llm.warc_records import (
    CorruptArchiveError,
    Record,
    compress_record,
    format_header,
    payload_digest,
    read_records_in_range,
    parse_header,
)
from tabwright.operators.joins import join_lookup
from tabwright.runtime import materialize_with_metrics
from tabwright.sources.storage import Location

SPLIT_BYTES = 32 * 2**20
COMPRESSION_LEVEL = 3
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = """file string, offset long, record_type string, record_id string, target_uri string, date string,
    refers_to string, payload_digest string, payload_bytes long, payload binary"""
_BLOCK_BYTES = 4 * 2**20
_PAGE_URN = "urn:tabwright:page"


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> int:
    """Write one record per row and one ``.warc.gz`` file per partition, and return the record count.

    ``output_dir`` must be new or empty. The payload is the UTF-8 encoded HTML, or the raw bytes of a binary column;
    null becomes an empty payload. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest
    id is written as a response and the others as revisit records that refer to it. Duplicate rows are all written.
    A null URL becomes ``about:blank``, and whitespace in a URL is percent-encoded.

    Each task writes to a hidden temporary file and renames it on completion, so task failures and retries are safe.
    """
    target = Location(pages.sparkSession, output_dir)
    if target.children():
        raise FileExistsError(f"{output_dir} already holds files.")
    full_path = target.make_folder()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    normalized_df = identified(pages, id_column).select(
        column(id_column).cast("long").alias("page_id"),
        sanitize_text(url_column).alias("url"),
        coalesce(column(html_column).cast("binary"), lit(b"")).alias("payload"),
    )
    hashed_df = normalized_df.withColumn("content", sha2("payload", 256))
    payload_groups = hashed_df.filter(
        octet_length("payload") >= min_revisit_bytes
    ).groupBy("content")
    originals_df = payload_groups.agg(
        F.max(struct("page_id", "url")).alias("original"), count("*").alias("n")
    )
    duplicates_df = originals_df.filter(col("n") > 1).drop("n")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rebatched = rebatch_by_bytes(batches, _BLOCK_BYTES, "payload")
        if (first_batch := next(rebatched, None)) is None:
            return
        file_system, path = _resolve_filesystem(full_path)
        file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        n_records = 0
        temp_path = f"{path}/.{file_name}.{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path, compression=None) as file:
            for batch in chain([first_batch], rebatched):
                file.write(
                    b"".join(
                        _build_page_record(date, **page) for page in batch.to_pylist()
                    )
                )
                n_records += batch.num_rows
        file_system.move(temp_path, f"{path}/{file_name}")
        yield pa.record_batch({"records": [n_records]})

    records_df = join_lookup(hashed_df, duplicates_df, ["content"], ["page_id"]).drop(
        "content"
    )
    return (
        records_df.mapInArrow(write_partition, "records long")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def read_warc(
    spark: SparkSession,
    path: str,
    split_bytes: int = SPLIT_BYTES,
    payloads: bool = True,
) -> DataFrame:
    """Read the ``.warc.gz`` files at ``path`` into a DataFrame with ``RECORD_SCHEMA``, one row per record.

    Each task takes a split of ``split_bytes``, finds its first top-level gzip member, and reads the records that
    start in the split. The payload excludes any HTTP header, and its size and digest are computed on read. Revisit
    records have no payload and report the original's size and digest. If ``payloads`` is false, the payload column
    is null. A corrupt file fails the job with its path and byte offset; empty files and directories yield no rows.
    """
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(path)
    )
    offsets = explode(
        sequence(lit(0).cast("long"), col("length") - 1, lit(split_bytes))
    ).alias("start")
    splits, n_splits = materialize_with_metrics(
        files.filter(col("length") > 0).select("path", "length", offsets)
    )
    schema = StructType.fromDDL(RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            for records in _batch_records(_read_split(split_bytes, **split)):
                rows = [
                    _record_to_row(split["path"], record, payloads)
                    for record in records
                ]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return splits.repartition(max(1, n_splits)).mapInArrow(read_partition, schema)


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by :func:`write_warc`. Returns null for other record ids."""
    return regexp_extract(record_id, f"^<{_PAGE_URN}:(-?[0-9]+):", 1).try_cast("long")


def _resolve_filesystem(full_path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", quote(full_path, safe="/:@")))


def _build_page_record(
    date: str, page_id: int, url: str, payload: bytes, original: dict | None
) -> bytes:
    digest = payload_digest(payload)
    http_header = format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{_PAGE_URN}:{page_id}:{digest}>",
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None or original["page_id"] == page_id:
        return compress_record(fields, http_header + payload, COMPRESSION_LEVEL)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": f"<{_PAGE_URN}:{original['page_id']}:{digest}>",
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return compress_record(fields | revisit_fields, http_header, COMPRESSION_LEVEL)


def _target_uri(url: str) -> str:
    return (
        re.sub(r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), url)
        or "about:blank"
    )


def _read_split(
    split_bytes: int, path: str, length: int, start: int
) -> Iterator[Record]:
    file_system, file_path = _resolve_filesystem(path)
    with io.BufferedReader(file_system.open_input_file(file_path), 2**20) as file:
        try:
            yield from read_records_in_range(file, length, start, start + split_bytes)
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{error} of {path}") from None


def _batch_records(records: Iterable[Record]) -> Iterator[list[Record]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record.block) + record.stop - record.start
        if batch_bytes >= _BLOCK_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _record_to_row(path: str, record: Record, include_payload: bool) -> dict:
    fields = record.fields
    is_http = fields.get("content-type", "").startswith("application/http")
    http_fields, payload = parse_header(record.block) if is_http else ({}, record.block)
    if fields.get("warc-type") == "revisit":
        content_length = http_fields.get("content-length", "")
        size = (
            int(content_length) if re.fullmatch("[0-9]{1,18}", content_length) else None
        )
        payload = None
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        size = len(payload)
        digest = payload_digest(payload)
    return {
        "file": path,
        "offset": record.start,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": payload if include_payload else None,
    }
