"""Write pages to WARC (web archive) files and read them back as complete records.

An oversized record is stored as a first segment plus continuation records, which may be spread
across files. The reader groups them by origin id, sorts them by segment number, validates their
total length and decodes the payload's chunked transfer encoding. Only segments are shuffled, and
each group holds a single record.
"""

from __future__ import annotations

import hashlib
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    sequence,
    sha2,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from aftertaste.folders import HadoopDirectory
from aftertaste.llm.warc_format import (
    WarcFormatError,
    chunked,
    build_http_header,
    extract_http_payload,
    read_records,
    record,
)
from aftertaste.operators.joins import lookup_join
from aftertaste.operators.sizing import vocabulary_broadcast_limit
from aftertaste.workspace import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 * 1024**2

_HEADER_FIELDS = [
    ("record_id", pa.string()),
    ("record_type", pa.string()),
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("content_type", pa.string()),
    ("refers_to_record", pa.string()),
    ("stated_digest", pa.string()),
    ("archive", pa.string()),
]
_SEGMENT_SCHEMA = pa.schema(
    [
        *_HEADER_FIELDS,
        ("number", pa.int64()),
        ("total_length", pa.int64()),
        ("block", pa.binary()),
    ]
)
_RECORD_SCHEMA = pa.schema(
    [
        *_HEADER_FIELDS,
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("segments", pa.int32()),
        ("error", pa.string()),
    ]
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Size settings for writing WARC files.

    Blocks larger than ``segment_bytes`` are segmented, and a file holds at most ``file_bytes`` of
    blocks. Identical payloads of at least ``min_revisit_bytes`` are deduplicated.
    """

    segment_bytes: int = 16 * 1024
    chunk_bytes: int = 4 * 1024
    file_bytes: int = 256 * 1024**2
    min_revisit_bytes: int = 100


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: str,
    layout: ArchiveLayout = ArchiveLayout(),
) -> None:
    """Write a record for each of ``pages`` (page_id, url, html) to ``.warc.gz`` files in a new
    ``folder``. ``captured_at`` is a time such as ``2024-01-31T12:00:00Z``.

    Of the pages with equal payloads, that with the smallest id is a response and the others revisit
    it. Null html is an empty payload. A null URL is written as ``about:blank``, and what a URL may
    not hold is percent-encoded. A page without an id is always a response. Repeated rows are
    written as copies of one record, with the same record id.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    pages = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    pages = pages.withColumn("digest", sha2("payload", 256))
    eligible = pages.where(length("payload") >= layout.min_revisit_bytes).dropna(
        subset="page_id"
    )
    originals = eligible.groupBy("digest").agg(
        F.min(struct("page_id", "url")).alias("original"), count("*").alias("pages")
    )
    originals = materialize(originals.where("pages > 1"))
    broadcast_limit = vocabulary_broadcast_limit(pages.sparkSession)
    pages = lookup_join(
        pages, originals, ["digest"], "left", broadcast_limit, key_rows="pages"
    )
    members = pages.mapInArrow(
        partial(_build_gzip_members, captured_at, layout), "member binary"
    )

    # Spark's text writer commits files safely on any file system, but appends a separator to each
    # row. A small gzip member always ends with a zero byte, so use that byte as the separator.
    writer = members.select(col("member").cast("string")).write
    writer = writer.option(
        "maxRecordsPerFile", max(layout.file_bytes // layout.segment_bytes, 1)
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    directory = HadoopDirectory(pages.sparkSession, output_dir)
    for name in directory.names():
        if name.endswith(".txt"):
            directory.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def read_archives(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path``, returning one row per complete record.

    Each file must be smaller than 2 GB. A row has the record's main header fields, its ``payload``
    if requested, the payload's size and SHA-256, and the number of ``segments``. Revisit records
    have no payload of their own. A record with missing or conflicting segments, a length or digest
    mismatch, or malformed framing has an ``error`` instead of a payload. A corrupt file yields the
    records before the corruption, plus one error row. Segments are deduplicated.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    schema = from_arrow_schema(_RECORD_SCHEMA)
    unsegmented = files.mapInArrow(
        partial(_read_unsegmented_records, with_payloads), schema
    )
    segments = files.mapInArrow(_read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
    reassembled = _reassemble_segments(segments).mapInArrow(
        partial(_decode_reassembled_records, with_payloads), schema
    )
    return unsegmented.unionByName(reassembled)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Drop payloads, deduplicate records and join each revisit to the response it refers to.

    A revisit gets the response's ``payload_bytes``, ``payload_digest`` and page id (as
    ``refers_to``), or an error if the response is missing.
    """
    records = records.drop("payload", "content_type", "stated_digest")
    records = records.withColumn("archive", when(isnotnull("error"), col("archive")))
    records = materialize(records.distinct())
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = records.where(~is_revisit & isnull("error")).select(
        col("record_id").alias("refers_to_record"),
        struct("page_id", "payload_bytes", "payload_digest").alias("response"),
    )
    revisits = lookup_join(
        records.where(is_revisit), responses, ["refers_to_record"], "left"
    )
    revisits = revisits.withColumns(
        {
            "payload_bytes": col("response.payload_bytes"),
            "payload_digest": col("response.payload_digest"),
            "refers_to": col("response.page_id"),
            "error": when(isnull("response"), "the revisited record is missing"),
        }
    )
    return records.where(~is_revisit).unionByName(revisits.drop("response"), True)


def _build_gzip_members(
    captured_at: str, layout: ArchiveLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def generate_members() -> Iterator[dict]:
        for page in _rows(batches):
            for record_bytes in _serialize_page(page, captured_at, layout):
                member = zlib.compress(record_bytes, 1, wbits=31)
                if member[-1]:
                    member += zlib.compress(b"", wbits=31)
                yield {"member": member[:-1]}

    return _to_record_batches(
        generate_members(), pa.schema([("member", pa.binary())]), "member"
    )


def _serialize_page(
    page: dict, captured_at: str, layout: ArchiveLayout
) -> Iterator[bytes]:
    common_fields = {
        "WARC-Date": captured_at,
        "WARC-Target-URI": _encode_uri(page["url"]),
    }
    record_id = _record_id(page, page["digest"])
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        **common_fields,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    original = page["original"]
    if original and page["page_id"] not in (None, original["page_id"]):
        fields["WARC-Type"], fields["WARC-Profile"] = "revisit", _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original, page["digest"])
        fields["WARC-Refers-To-Target-URI"] = _encode_uri(original["url"])
        yield record(fields, build_http_header())
        return
    block = build_http_header() + chunked(page["payload"], layout.chunk_bytes)
    size = layout.segment_bytes
    yield record(
        {**fields, "WARC-Segment-Number": 1 if len(block) > size else None},
        block[:size],
    )
    for segment_number, start in enumerate(range(size, len(block), size), 2):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(page, page["digest"], segment_number),
            **common_fields,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + size >= len(block) else None
            ),
        }
        yield record(continuation, block[start : start + size])


def _encode_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _record_id(page: dict, digest: str, segment_number: int = 1) -> str:
    """Derive a deterministic record id from the content, so task retries write the same ids."""
    name = f"{page['page_id']} {digest} {segment_number} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _read_raw_records(files: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for file in _rows(files, at_once=1):
        try:
            for fields, block in read_records(file["content"]):
                yield {
                    "record_id": fields.get(
                        "warc-segment-origin-id", fields.get("warc-record-id")
                    ),
                    "record_type": fields.get("warc-type"),
                    "page_id": _try_parse_int64(fields.get("page-id")),
                    "url": fields.get("warc-target-uri"),
                    "content_type": fields.get("content-type"),
                    "refers_to_record": fields.get("warc-refers-to"),
                    "stated_digest": fields.get("warc-payload-digest"),
                    "archive": file["path"],
                    "number": _try_parse_int64(fields.get("warc-segment-number")),
                    "total_length": _try_parse_int64(
                        fields.get("warc-segment-total-length")
                    ),
                    "block": block,
                }
        except WarcFormatError as error:
            yield {"archive": file["path"], "error": str(error)}


def _try_parse_int64(text: str | None) -> int | None:
    is_number = (
        text is not None and len(text) <= 20 and text.removeprefix("-").isdecimal()
    )
    return int(text) if is_number and -(2**63) <= int(text) < 2**63 else None


def _is_segment(stored: dict) -> bool:
    is_numbered = (
        stored.get("number") is not None or stored.get("record_type") == "continuation"
    )
    return is_numbered and stored["record_id"] is not None


def _read_unsegmented_records(
    with_payloads: bool, files: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (
        {**row, "segments": 1}
        for row in _read_raw_records(files)
        if not _is_segment(row)
    )
    return _to_record_batches(
        (_decode_record(row, with_payloads) for row in records),
        _RECORD_SCHEMA,
        "payload",
    )


def _read_segments(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        filter(_is_segment, _read_raw_records(files)), _SEGMENT_SCHEMA, "block"
    )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate each record's segments in order, and validate that they are complete."""
    header = struct(*(name for name, _ in _HEADER_FIELDS if name != "record_id"))
    part = struct("number", col("block").cast("string").alias("block"))
    records = segments.groupBy("record_id").agg(
        min_by(header, "number").alias("header"),
        sort_array(collect_set(part)).alias("parts"),
        F.max("total_length").alias("total_length"),
    )
    block = array_join("parts.block", "").cast("binary")
    records = records.withColumns({"segments": F.size("parts"), "block": block})
    in_sequence = col("parts.number").eqNullSafe(
        sequence(lit(1).cast("long"), "segments")
    )
    error = (
        when(
            ~in_sequence | isnull("total_length"), "segments are missing or in conflict"
        )
        .when(length("block") != col("total_length"), "the total length is wrong")
        .alias("error")
    )
    return records.select("record_id", "header.*", "segments", "block", error)


def _decode_reassembled_records(
    with_payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        (_decode_record(row, with_payloads) for row in _rows(batches)),
        _RECORD_SCHEMA,
        "payload",
    )


def _decode_record(row: dict, with_payload: bool) -> dict:
    """Replace a complete record's block with its validated payload."""
    block = row.pop("block", None)
    if row.get("error") or row["record_type"] == "revisit":
        return row
    try:
        is_http = (row["content_type"] or "").startswith("application/http")
        payload = extract_http_payload(block) if is_http else block
    except WarcFormatError as error:
        return {**row, "error": str(error)}
    digest = hashlib.sha256(payload).hexdigest()
    algorithm, _, expected_digest = (row["stated_digest"] or "").lower().partition(":")
    if (
        algorithm == "sha256"
        and len(expected_digest) == len(digest)
        and expected_digest != digest
    ):
        return {**row, "error": "the payload does not have its stated digest"}
    payload_metadata = {"payload_bytes": len(payload), "payload_digest": digest}
    return {**row, **payload_metadata, "payload": payload if with_payload else None}


def _rows(batches: Iterator[pa.RecordBatch], at_once: int = 256) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), at_once):
            yield from batch[start : start + at_once].to_pylist()


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, binary_column: str
) -> Iterator[pa.RecordBatch]:
    """Group rows into size-bounded batches, estimating row size from ``binary_column``."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 1024 + len(row.get(binary_column) or b"")
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
