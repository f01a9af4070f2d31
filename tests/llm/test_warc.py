"""Tests for WARC archive writes and indexed reads. The pages and corruption are synthetic."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime
from email.parser import BytesHeaderParser
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from jobtide.llm.warc import WarcArchive, coalesce_ranges
from tests.llm.corpora import make_docs_df, generate_text, with_clashing_columns
from tests.support import assert_same_rows, collect_sorted_rows

SCHEMA = "page_id BIGINT, url STRING, html STRING"
PAGES = [
    (1, "http://example.org/a", "<p>same é</p>"),
    (5, "http://example.org/b", "<p>same é</p>"),
    (5, "http://example.org/b", "<p>same é</p>"),
    (None, "http://example.org/c", "<p>same é</p>"),
    (2, None, None),
    (3, "http://example.org/ü x\r\nWARC-Type: revisit", ""),
    (4, "http://example.org/d", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00🔥"),
    (None, "", generate_text(1, 200_000)),
]


def payload_digest(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> WarcArchive:
    warc_archive = WarcArchive(
        spark, f"{tmp_path_factory.mktemp('warc')}/my archive%20#1"
    )
    pages_df = with_clashing_columns(make_docs_df(spark, PAGES, SCHEMA))
    warc_archive.write(pages_df, datetime(2024, 1, 31, tzinfo=UTC), file_bytes=600)
    return warc_archive


def test_all_pages_round_trip_including_revisit_records(archive):
    expected = [(page_id, url, html or "") for page_id, url, html in PAGES]
    assert_same_rows(collect_sorted_rows(archive.read_pages(archive.index())), expected)
    assert (
        collect_sorted_rows(archive.read_pages(archive.index().filter("page_id = 1")))
        == expected[:1]
    )


def test_duplicate_payloads_become_revisits_of_largest_page_id(archive):
    original_ids = [5, None, None, 5, 3, None, None, None]
    expected = [
        (
            page_id,
            "revisit" if original_id else "response",
            original_id,
            payload_digest(html),
        )
        for (page_id, _, html), original_id in zip(PAGES, original_ids)
    ]
    records_df = archive.read(archive.index(), max_gap_bytes=0, max_read_bytes=1)
    actual = collect_sorted_rows(
        records_df, "page_id", "record_type", "refers_to", "payload_digest"
    )
    assert_same_rows(actual, expected)


def test_files_can_be_read_sequentially_without_index(archive):
    headers = []
    for file in Path(archive.folder).rglob("*.warc.gz"):
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header_bytes, remaining = remaining.removeprefix(b"WARC/1.1\r\n").split(
                b"\r\n\r\n", 1
            )
            headers.append(BytesHeaderParser().parsebytes(header_bytes))
            length = int(headers[-1]["Content-Length"])
            assert remaining.startswith(b"HTTP/1.1 200") and remaining[
                length:
            ].startswith(b"\r\n\r\n")
            remaining = remaining[length + 4 :]
    assert [header["WARC-Date"] for header in headers] == [
        "2024-01-31T00:00:00Z"
    ] * len(PAGES)
    response_ids = {
        h["WARC-Record-ID"] for h in headers if h.get_all("WARC-Type") == ["response"]
    }
    assert sum(header["WARC-Refers-To"] in response_ids for header in headers) == 3


def test_reads_only_selected_records_and_raises_if_they_are_corrupt(spark, folder):
    archive = WarcArchive(spark, f"{folder}/archive")
    pages = [(n, f"http://example.org/{n}", "small") for n in range(3)]
    archive.write(make_docs_df(spark, pages, SCHEMA).coalesce(1), min_revisit_bytes=6)
    entry = archive.index().filter("page_id = 1").first()
    with Path(archive.folder, "records", entry.file).open("r+b") as file:
        file.seek(entry.offset + entry.length // 2)
        file.write(b"made-up damage")
    Path(archive.folder, "records", "left-by-a-lost-task.warc.gz").write_bytes(b"half")
    intact_df = archive.read(archive.index().filter("page_id != 1"))
    assert collect_sorted_rows(intact_df, "page_id", "payload") == [
        (0, b"small"),
        (2, b"small"),
    ]
    with pytest.raises(PythonException):
        archive.read(archive.index()).collect()


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, folder):
    archive = WarcArchive(spark, f"{folder}/archive")
    empty_df = make_docs_df(spark, [], SCHEMA)
    archive.write(empty_df)
    assert collect_sorted_rows(archive.read(archive.index())) == []
    with pytest.raises(FileExistsError):
        archive.write(empty_df)


def test_coalesces_nearby_ranges_up_to_max_bytes():
    ranges = [(0, 10), (10, 20), (25, 30), (36, 40), (40, 90), (90, 95)]
    reads = list(coalesce_ranges(ranges, max_gap=5, max_bytes=40))
    assert reads == [ranges[:3], [(36, 40)], [(40, 90)], [(90, 95)]]
