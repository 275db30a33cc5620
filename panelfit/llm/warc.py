"""Write WARC 1.1 archives of web pages, deduplicating payloads with revisit records, and read them by byte range.

Each record is a separate gzip member, which allows random access. Each task writes its own uniquely named files, and
each file is created atomically. The capture index is published last and lists the files that belong to the archive, so
orphaned files from failed tasks are never read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfit.llm.capture_index import (
    CAPTURE_SCHEMA,
    Capture,
    CaptureIndex,
    to_record_batches,
    url_key,
    write_capture_index,
)
from panelfit.llm.text import coalesce_empty
from panelfit.operators.skew import lookup_join
from panelfit.session import checkpoint, get_task_count
from panelfit.sources.folders import Folder

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
# Non-alphanumeric characters that do not need percent-encoding in a URI.
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;=-._~"


def write_archive(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    file_bytes: int = 1 << 30,
    block_captures: int = 1000,
) -> CaptureIndex:
    """Write one record per row of ``page_id``, ``url`` and ``html``, plus the capture index. Other columns are ignored.

    Among pages that share a payload of at least ``min_revisit_bytes``, the one with the largest id is written as a
    response and the rest as revisits. A null ``html`` or ``url`` is treated as empty, and invalid URI characters are
    percent-encoded. A page with a null id is always a response. Duplicate rows each get their own record id, so their
    revisits refer to them by URI and date only. Payloads are not shuffled as long as the lookup table of duplicate
    payloads is small enough to broadcast.
    """
    payload = F.encode(coalesce_empty("html"), "UTF-8")
    rows = pages.select(
        F.col("page_id").cast("long"),
        coalesce_empty("url").alias("url"),
        payload.alias("payload"),
    )
    can_deduplicate = F.isnotnull("page_id") & (
        F.length("payload") >= min_revisit_bytes
    )
    rows = rows.withColumns(
        {
            "key": url_key(F.col("url")),
            "content": F.when(can_deduplicate, F.sha2("payload", 256)),
        }
    )
    distinct_pages = (
        rows.where(can_deduplicate)
        .groupBy("content", "page_id", "url", "key")
        .agg(F.count("*").alias("repeats"))
    )
    latest_page = F.max(F.struct("page_id", "url", "key", "repeats")).alias("original")
    payload_counts = distinct_pages.groupBy("content").agg(
        latest_page, F.count("*").alias("copies")
    )
    originals = checkpoint(payload_counts.where(F.col("copies") > 1).drop("copies"))
    joined = lookup_join(rows, originals, ["content"], ["page_id", "url"], "left")

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_files, folder=Folder(location), date=date, file_bytes=file_bytes
    )
    captures = checkpoint(
        joined.select("page_id", "url", "key", "payload", "original").mapInArrow(
            write_partition, CAPTURE_SCHEMA
        )
    )
    return write_capture_index(captures, location, block_captures)


def read_records(captures: DataFrame, index: CaptureIndex) -> DataFrame:
    """Read each capture's ``page_id``, ``url``, ``record_type``, ``refers_to`` and full ``payload`` from the archive.

    A revisit's payload is resolved by looking up the response that its headers refer to in the index. The job fails if
    a payload does not match its record's digest.
    """
    # Partition by 4 MiB offset range so a task reads adjacent records in order while large files still span many tasks.
    offset_bucket = F.shiftright("offset", 22)
    partitioned = captures.select("file", "offset", "length").repartition(
        get_task_count(captures.sparkSession), "file", offset_bucket
    )
    return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
        partial(_read_ranges, index=index), _RECORD_SCHEMA
    )


def _build_gzip_member(fields: dict[str, object], block: bytes) -> bytes:
    field_lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{field_lines}Content-Length: {len(block)}\r\n\r\n"
    return zlib.compress(header.encode() + block + _BLANK_LINE, 1, _GZIP_WBITS)


def _parse(member: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a gzipped record into its header fields and payload."""
    header, _, block = zlib.decompress(member, _GZIP_WBITS).partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    return (
        fields,
        block[
            block.index(_BLANK_LINE) + len(_BLANK_LINE) : int(fields["Content-Length"])
        ],
    )


def _payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _original_record_id(original: dict, digest: str) -> str | None:
    """Return a deterministic id that revisit writers can derive without the response, or None if it has duplicates."""
    name = f"{original['page_id']} {digest} {original['url']}"
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
        if original["repeats"] == 1
        else None
    )


def _build_page_member(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = _payload_digest(page["payload"])
    is_revisit = original and original["page_id"] != page["page_id"]
    is_original = original and not is_revisit and original["url"] == page["url"]
    deterministic_id = _original_record_id(original, digest) if is_original else None
    fields = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        "WARC-Record-ID": deterministic_id or f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], _URI_SAFE_CHARS),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _original_record_id(original, digest),
            "WARC-Refers-To-Target-URI": quote(original["url"], _URI_SAFE_CHARS),
            "WARC-Refers-To-Date": date,
            "Refers-To-Capture": f"{original['key']} {original['page_id']}",
        }
    return _build_gzip_member(
        fields, _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    )


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: Folder, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    slices = (
        batch.slice(start, 256)
        for batch in batches
        for start in range(0, len(batch), 256)
    )
    pages = chain.from_iterable(batch_slice.to_pylist() for batch_slice in slices)

    def write_pages() -> Iterator[Capture]:
        for first_page in pages:
            file_id = uuid.uuid4()
            path = f"warc/{file_id.hex}.warc.gz"
            warcinfo_fields = {
                "WARC-Type": "warcinfo",
                "WARC-Record-ID": f"<{file_id.urn}>",
                "WARC-Date": date,
                "Content-Type": "application/warc-fields",
            }
            with folder.create(path) as sink:
                offset = sink.write(
                    _build_gzip_member(
                        warcinfo_fields, b"format: WARC File Format 1.1\r\n"
                    )
                )
                for page in chain([first_page], pages):
                    length = sink.write(_build_page_member(page, date))
                    yield Capture(page["key"], page["page_id"], path, offset, length)
                    if (offset := offset + length) >= file_bytes:
                        break

    return to_record_batches(write_pages(), CAPTURE_SCHEMA)


def _read_ranges(
    batches: Iterator[pa.RecordBatch], index: CaptureIndex
) -> Iterator[pa.RecordBatch]:
    reader = index.reader()

    @lru_cache(maxsize=16)
    def lookup_response(capture_key: str, digest: str) -> tuple[int, bytes]:
        for candidate in reader.starting_with(f"{capture_key} "):
            with index.folder.open(candidate.file) as source:
                fields, payload = _parse(
                    source.read_at(candidate.length, candidate.offset)
                )
            if (fields["WARC-Type"], fields["WARC-Payload-Digest"]) == (
                RESPONSE,
                digest,
            ):
                return int(fields["Page-ID"]), payload
        raise LookupError(
            f"the archive lacks the response {capture_key} with payload {digest}"
        )

    def iter_records() -> Iterator[tuple]:
        requested_ranges = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        for file, ranges in groupby(requested_ranges, itemgetter(0)):
            with index.folder.open(file) as source:
                for _, offset, length in ranges:
                    (fields, payload), refers_to = (
                        _parse(source.read_at(length, offset)),
                        None,
                    )
                    if fields["WARC-Type"] == REVISIT:
                        refers_to, payload = lookup_response(
                            fields["Refers-To-Capture"], fields["WARC-Payload-Digest"]
                        )
                    if _payload_digest(payload) != fields["WARC-Payload-Digest"]:
                        raise ValueError(
                            f"the payload at byte {offset} of {file} does not match its digest"
                        )
                    page_id = int(fields["Page-ID"]) if "Page-ID" in fields else None
                    yield page_id, fields["WARC-Target-URI"], fields[
                        "WARC-Type"
                    ], refers_to, payload

    return to_record_batches(iter_records(), _RECORD_SCHEMA)
