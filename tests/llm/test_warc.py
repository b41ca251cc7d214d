"""Tests for reading and writing WARC archives. All pages and corrupt records are synthetic."""

import gzip
import hashlib
import zlib

import pyarrow as pa

from aftertaste.llm.warc import (
    ArchiveLayout,
    read_archives,
    resolve_revisits,
    write_archives,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_df
from tests.support import assert_rows_equal

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

CHUNKED_HTTP_RESPONSE = (
    b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    b"4;note=x\r\nWiki\r\nA\r\npedia in\r\n\r\n0\r\nTrailer: y\r\n\r\n"
)


def test_pages_round_trip_through_archives(spark, tmp_path):
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n0\r\n\r\n" * 40
    htmls = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[warc_like_html] * 3,
        *["é" * 50] * 2,
        *["x" * 99] * 2,
    ]
    rows = [
        (50 - i, f"http://a.test/{i} \r\nX: é", html) for i, html in enumerate(htmls)
    ]
    rows += [(99, None, warc_like_html), (None, "", warc_like_html)]
    pages_df = make_df(spark, PAGES_SCHEMA, rows + rows[6:10]).selectExpr(
        "*", "1 AS payload", "2 AS digest"
    )
    layout = ArchiveLayout(segment_bytes=1000, chunk_bytes=333, file_bytes=50_000)
    write_archives(pages_df, str(tmp_path / "out"), "2024-01-31T12:00:00Z", layout)

    files = sorted((tmp_path / "out").glob("*.warc.gz"))
    assert len(files) > 4
    for file in files:
        first_member = zlib.decompressobj(31).decompress(file.read_bytes())
        assert first_member.startswith(b"WARC/1.1\r\n") and first_member.endswith(
            b"\r\n\r\n"
        )

    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    records_df = read_archives(spark, str(tmp_path / "out"))
    for record in records_df.filter("record_type = 'response'").collect():
        assert record.payload == payloads[record.page_id]
        assert (record.segments > 1) == (len(record.payload) > 1000)
    expected = []
    for page_id, payload in payloads.items():
        canonical_id = min(
            other_id
            for other_id, other in payloads.items()
            if other == payload and other_id is not None
        )
        is_revisit = len(payload) >= 100 and page_id not in (canonical_id, None)
        type_and_reference = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_reference,
                None,
            )
        )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    )
    assert_rows_equal(resolve_revisits(records_df).select(*columns), expected)


def stored(record_id, block, segment_number=None, total_length=None, digest=None):
    headers = [f"Content-Length: {len(block)}"]
    if segment_number in (None, 1):
        headers += ["WARC-Type: response", f"WARC-Record-ID: {record_id}"]
        headers += ["Content-Type: application/http;\r\n msgtype=response"]
    else:
        headers += ["WARC-Type: continuation", f"warc-segment-origin-id: {record_id}"]
    optional_headers = {
        "Segment-Number": segment_number,
        "Segment-Total-Length": total_length,
        "Payload-Digest": digest,
    }
    headers += [
        f"WARC-{field}: {value}" for field, value in optional_headers.items() if value
    ]
    return "\r\n".join(["WARC/1.0", *headers, "", ""]).encode() + block + b"\r\n\r\n"


def test_reassembles_segments_across_files_and_reports_corrupt_records(spark, tmp_path):
    first = CHUNKED_HTTP_RESPONSE[:20]
    middle = CHUNKED_HTTP_RESPONSE[20:60]
    last = CHUNKED_HTTP_RESPONSE[60:]
    size = len(CHUNKED_HTTP_RESPONSE)
    record_ids = "whole", "gap", "short", "open", "conflict"
    first_segments = b"".join(stored(record_id, first, 1) for record_id in record_ids)
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(first_segments + stored("whole", middle, 2))
    )
    remaining_records = [
        *(
            stored(record_id, last, 3, size)
            for record_id in ("whole", "gap", "conflict")
        ),
        *(
            stored(record_id, middle, 2)
            for record_id in ("whole", "short", "open", "conflict")
        ),
        stored("short", last, 3, size + 1),
        stored("conflict", middle.upper(), 2),
        stored("orphan", last, 2, size),
        stored("framing", CHUNKED_HTTP_RESPONSE.replace(b"A\r\n", b"B\r\n")),
        stored("digest", CHUNKED_HTTP_RESPONSE, digest="sha256:" + "0" * 64),
        stored("cut", CHUNKED_HTTP_RESPONSE)[:-20],
    ]
    (tmp_path / "b.warc").write_bytes(b"".join(remaining_records))
    segment_error = "segments are missing or in conflict"
    assert_rows_equal(
        read_archives(spark, str(tmp_path)).select("record_id", "payload", "error"),
        [
            ("whole", b"Wikipedia in\r\n", None),
            *(
                (record_id, None, segment_error)
                for record_id in ("gap", "open", "conflict", "orphan")
            ),
            ("short", None, "the total length is wrong"),
            ("framing", None, "a chunk does not have its stated size"),
            ("digest", None, "the payload does not have its stated digest"),
            (None, None, "damaged archive: a record is cut off"),
        ],
    )
