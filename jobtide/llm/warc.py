"""Read and write indexed web archives (WARC 1.1, ISO 28500).

Each record is a separate gzip member, and the index stores its file, offset, length, URL and
digest. Readers filter the index first, then fetch only the selected byte ranges in order,
coalescing nearby ranges into one request.

The index also acts as the commit manifest. Each task attempt uses new file names, and only rows
from successful attempts reach the index, so orphan files from a lost executor are never read.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from jobtide.llm.documents import text_or_empty
from jobtide.llm.word_arrays import split_batches
from jobtide.session import wide_task_count
from jobtide.sources import storage

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31


@dataclass(frozen=True)
class WarcArchive:
    """A folder of WARC files and their index, on storage that PyArrow can open from executors."""

    spark: SparkSession
    folder: str

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 0,
        file_bytes: int = 2**28,
    ) -> None:
        """Write a record for every row of ``page_id``, ``url`` and ``html`` into a new folder.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest
        ``page_id`` gets the response record and the others get revisit records. Rows tied for the
        largest id are all responses, and a null id sorts lowest.

        Null HTML is written as an empty payload. In a record, a null URL becomes ``about:blank``
        and spaces and control characters are percent-encoded; the index keeps the original URLs.
        Long pages are not split, other columns are ignored, and empty input writes an empty index.
        """
        if storage.exists(self.spark, self.folder):
            raise FileExistsError(self.folder)
        storage.make_folder(self.spark, f"{self.folder}/records")
        payloads = pages.select(
            F.col("page_id").cast("long"),
            "url",
            text_or_empty("html").cast("binary").alias("payload"),
        ).withColumn("sha1", F.unhex(F.sha1("payload")))
        duplicates = (
            payloads.where(F.length("payload") >= min_revisit_bytes)
            .groupBy("sha1")
            .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
            .where("copies > 1")
        )
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        write = partial(
            _write_files, folder=self._records(), date=date, file_bytes=file_bytes
        )
        with storage.scratch_tables(self.spark) as store:
            rows = payloads.join(store(duplicates.drop("copies")), "sha1", "left")
            rows.mapInArrow(write, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
                f"{self.folder}/index"
            )

    def index(self) -> DataFrame:
        """Return each record's page id, URL, type, digest, ``file``, ``offset`` and ``length``."""
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{self.folder}/index"
        )

    def read(
        self,
        index_rows: DataFrame,
        max_gap_bytes: int = 2**16,
        max_read_bytes: int = 2**22,
    ) -> DataFrame:
        """Read the records referenced by ``index_rows``. A corrupt record raises an error.

        Revisit records have a null ``payload`` and identify the original by ``payload_digest``
        and the page id in ``refers_to``.
        """
        ranges = index_rows.select("file", "offset", "length")
        partitioned = ranges.repartitionByRange(
            wide_task_count(self.spark), "file", "offset"
        )
        read = partial(
            _read_files, folder=self._records(), gap=max_gap_bytes, most=max_read_bytes
        )
        sorted_ranges = partitioned.sortWithinPartitions("file", "offset")
        return sorted_ranges.mapInArrow(read, from_arrow_schema(_RECORD_SCHEMA))

    def read_pages(self, index_rows: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url`` and ``html`` for ``index_rows``, resolving revisits."""
        responses = self.index().where("record_type = 'response'")
        location = F.min(F.struct("file", "offset", "length")).alias("place")
        matched = responses.join(
            index_rows.select("payload_digest").distinct(), "payload_digest"
        )
        records = self.read(
            matched.groupBy("payload_digest").agg(location).select("place.*")
        )
        texts = records.select(
            "payload_digest", F.col("payload").cast("string").alias("html")
        )
        pages = index_rows.select("page_id", "url", "payload_digest")
        return pages.join(texts, "payload_digest").drop("payload_digest")

    def _records(self) -> str:
        return quote(
            storage.qualify_path(self.spark, f"{self.folder}/records"), safe=":/@"
        )


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap: int, max_bytes: int
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted ``(start, end)`` ranges into read requests.

    A group can exceed ``max_bytes`` only if it consists of a single range.
    """
    group = []
    for start, end in ranges:
        if group and (start - group[-1][1] > max_gap or end - group[0][0] > max_bytes):
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    filesystem, path = fs.FileSystem.from_uri(folder)
    pages = chain.from_iterable(
        chunk.to_pylist() for chunk in split_batches(batches, "payload")
    )
    for first_page in pages:
        name = f"{uuid.uuid4().hex}.warc.gz"
        offset = 0
        entries = []
        with filesystem.open_output_stream(
            f"{path}/{name}", None, buffer_size=2**20
        ) as stream:
            for page in chain([first_page], pages):
                entry, member = _encode_record(page, date)
                stream.write(member)
                entries.append(
                    {**entry, "file": name, "offset": offset, "length": len(member)}
                )
                offset += len(member)
                if offset >= file_bytes:
                    break
        yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str, gap: int, most: int
) -> Iterator[pa.RecordBatch]:
    filesystem, path = fs.FileSystem.from_uri(folder)
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for name, file_entries in groupby(entries, itemgetter("file")):
        ranges = (
            (entry["offset"], entry["offset"] + entry["length"])
            for entry in file_entries
        )
        with filesystem.open_input_file(f"{path}/{name}") as source:
            for group in coalesce_ranges(ranges, gap, most):
                base = group[0][0]
                data = source.read_at(group[-1][1] - base, base)
                records = [
                    _decode_record(data[start - base : end - base])
                    for start, end in group
                ]
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _encode_record(page: dict, date: str) -> tuple[dict, bytes]:
    """Return a page's index entry and its gzip-compressed WARC record."""
    page_id, url, payload, original_id = itemgetter(
        "page_id", "url", "payload", "original"
    )(page)
    digest = base64.b32encode(page["sha1"]).decode()
    record_type = "response" if original_id in (None, page_id) else "revisit"
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        payload if record_type == "response" else b""
    )
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda c: quote(c[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if record_type == "revisit":
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original_id, digest)
        fields["Refers-To-Page-ID"] = original_id
    member = zlib.compress(
        _format_headers("WARC/1.1", fields) + block + _BLANK_LINE, wbits=_GZIP_WBITS
    )
    return {
        "page_id": page_id,
        "url": url,
        "record_type": record_type,
        "payload_digest": digest,
    }, member


def _decode_record(member: bytes) -> dict:
    header, _, body = zlib.decompress(member, _GZIP_WBITS).partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = None
    if fields["WARC-Type"] == "response":
        payload = body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(
                f"record {fields['WARC-Record-ID']} does not match its digest"
            )
    ids = {
        name: int(value) for name, value in fields.items() if name.endswith("Page-ID")
    }
    return {
        "page_id": ids.get("Page-ID"),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "payload_digest": digest,
        "refers_to": ids.get("Refers-To-Page-ID"),
        "payload": payload,
    }


def _format_headers(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic id, so a revisit can reference its response without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"
