import base64
import gzip
import hashlib
import io

import numpy as np
import pyarrow.parquet as pq
import pytest

from tabwright.llm import jobs
from tabwright.llm.warc import parse_page_id, read_warc, write_warc
from tabwright.llm.warc_records import (
    GZIP_MAGIC,
    CorruptArchiveError,
    compress_record,
    read_records_in_range,
)
from tests.llm.samples import EDGE_CASE_TEXTS, create_pages_df, collect_sorted_tuples


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_in_ranges(archive: bytes, split_bytes: int) -> list[bytes]:
    ranges = (
        (start, start + split_bytes) for start in range(0, len(archive), split_bytes)
    )
    return [
        record.block
        for byte_range in ranges
        for record in read_records_in_range(
            io.BytesIO(archive), len(archive), *byte_range
        )
    ]


@pytest.fixture(scope="module")
def blocks() -> list[bytes]:
    """Return synthetic record blocks that resemble gzip members: magic bytes, plain gzip and nested archives."""
    nested_record = compress_record({"WARC-Type": "resource"}, b"inner", 6)
    random_bytes = np.random.default_rng(3).bytes(90_000)
    return [
        b"",
        GZIP_MAGIC * 50,
        gzip.compress(b"plain"),
        nested_record,
        random_bytes,
        nested_record * 30,
        b"x",
        random_bytes[:999] + nested_record,
    ]


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("split_bytes", [1, 97, 4096, 70_000, 10**9])
def test_reads_each_record_once_for_any_split_size(blocks, level, split_bytes):
    archive = b"".join(
        compress_record({"WARC-Type": "resource"}, block, level) for block in blocks
    )
    assert read_in_ranges(archive, split_bytes) == blocks


@pytest.mark.parametrize("split_bytes", [61, 1000, 10**9])
def test_corrupt_archive_raises_for_any_split_size(split_bytes):
    # Corrupt the archive in two ways: an invalid checksum in the middle, and a truncated last member.
    members = [
        compress_record({"WARC-Type": "resource"}, b"record %d" % i, 6)
        for i in range(40)
    ]
    corrupted_members = [*members[:20], members[20][:-8] + bytes(8), *members[21:]]
    for archive in (b"".join(corrupted_members), b"".join(members)[:-5]):
        with pytest.raises(CorruptArchiveError):
            read_in_ranges(archive, split_bytes)


@pytest.mark.parametrize("min_revisit_bytes", [0, 4])
def test_round_trip_preserves_pages_and_writes_duplicates_as_revisits(
    spark, tmp_path, min_revisit_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        "Two words",
        "Two words",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    ]
    urls = [None, "http://a.example/", "http://b.example/x y\r\nWARC-Type: no"]
    rows = [(i, urls[i % 3], text) for i, text in enumerate(texts, -1)]
    rows.append(rows[6])
    archive_dir = tmp_path / "archives with space%20"
    assert write_warc(
        create_pages_df(spark, [*rows, (None, None, "one")]),
        str(archive_dir),
        min_revisit_bytes,
    ) == len(rows)

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, other_html in rows
            if (other_html or "") == (html or "")
        )
        is_revisit = canonical_id != page_id and len(payload) >= min_revisit_bytes
        record_fields = (
            ("revisit", canonical_id, None)
            if is_revisit
            else ("response", None, payload)
        )
        expected.append((page_id, len(payload), digest(payload), *record_fields))
    records_df = read_warc(spark, str(archive_dir), split_bytes=1500)
    columns = [
        parse_page_id("record_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id("refers_to"),
    ]
    assert collect_sorted_tuples(records_df.select(*columns, "payload")) == sorted(
        expected
    )
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in archive_dir.iterdir()
    )
    with pytest.raises(FileExistsError):
        write_warc(create_pages_df(spark, rows), str(archive_dir))


def test_reads_third_party_archive(spark, tmp_path):
    header = b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID:\r\n <urn:uuid:1>\r\ncontent-length: 2\r\n\r\n"
    (tmp_path / "other.warc.gz").write_bytes(gzip.compress(header + b"hi\r\n\r\n"))
    (tmp_path / "empty.warc.gz").touch()
    records_df = read_warc(spark, str(tmp_path)).select(
        "record_type", "record_id", "payload"
    )
    assert collect_sorted_tuples(records_df) == [("warcinfo", "<urn:uuid:1>", b"hi")]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_warc(create_pages_df(spark, []), str(tmp_path)) == 0
    assert read_warc(spark, str(tmp_path)).collect() == []


def test_job_reports_every_page(spark, tables):
    payloads = {
        p["page_id"]: (p["html"] or "").encode()
        for p in pq.read_table(f"{tables}/pages.parquet").to_pylist()
    }
    canonical_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}
    expected = [
        (
            i,
            len(payload),
            digest(payload),
            *(
                ("response", None)
                if canonical_ids[payload] == i
                else ("revisit", canonical_ids[payload])
            ),
        )
        for i, payload in sorted(payloads.items())
    ]
    assert (
        collect_sorted_tuples(jobs.page_archive_round_trip(spark, tables)) == expected
    )
