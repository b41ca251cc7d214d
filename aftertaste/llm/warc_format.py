"""Serialize and parse WARC 1.1 records and the HTTP responses they contain."""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator, Mapping

_GZIP_MAGIC = b"\x1f\x8b"
_LINE_END = b"\r\n"
_BLANK_LINE = b"\r\n\r\n"


class WarcFormatError(ValueError):
    """Raised when a WARC file or an embedded HTTP message is malformed."""


def record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + _BLANK_LINE


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and content block of each record in a plain or gzipped file.

    Field names are lowercased.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        for line in stream:
            if line.isspace():
                continue
            if not line.startswith(b"WARC/"):
                raise WarcFormatError("not a record")
            fields = _parse_header_fields(b"".join(_read_header_lines(stream)))
            length = int(fields.get("content-length", ""))
            block = stream.read(length)
            if len(block) != length:
                raise WarcFormatError("a record is cut off")
            yield fields, block
    except (
        OSError,
        EOFError,
        OverflowError,
        MemoryError,
        ValueError,
        zlib.error,
    ) as error:
        raise WarcFormatError(f"damaged archive: {error}") from error


def build_http_header() -> bytes:
    fields = b"Content-Type: text/html; charset=utf-8", b"Transfer-Encoding: chunked"
    return _LINE_END.join([b"HTTP/1.1 200 OK", *fields]) + _BLANK_LINE


def chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode ``payload`` with HTTP chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, decoding chunked transfer encoding if present."""
    header, blank_line, body = message.partition(_BLANK_LINE)
    if not blank_line:
        raise WarcFormatError("the HTTP header does not end")
    if (
        "chunked"
        not in _parse_header_fields(header).get("transfer-encoding", "").lower()
    ):
        return body
    chunks, position = [], 0
    while True:
        try:
            start = body.index(_LINE_END, position) + len(_LINE_END)
            size = int(body[position:start].partition(b";")[0], 16)
        except ValueError as error:
            raise WarcFormatError("a chunk has no size") from error
        if size == 0:
            return b"".join(chunks)
        if size < 0 or not body.startswith(_LINE_END, min(start + size, len(body))):
            raise WarcFormatError("a chunk does not have its stated size")
        chunks.append(body[start : start + size])
        position = start + size + len(_LINE_END)


def _read_header_lines(stream: io.BufferedIOBase) -> Iterator[bytes]:
    for line in stream:
        if line.isspace():
            return
        yield line


def _parse_header_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\n"))
    return {name.lower(): value.strip() for name, colon, value in pairs if colon}
