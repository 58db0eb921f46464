"""Encoding and parsing of WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping

# Names of the WARC header fields in use.
TYPE = "WARC-Type"
RECORD_ID = "WARC-Record-ID"
DATE = "WARC-Date"
TARGET_URI = "WARC-Target-URI"
PAYLOAD_DIGEST = "WARC-Payload-Digest"
REFERS_TO = "WARC-Refers-To"
PROFILE = "WARC-Profile"
SEGMENT_NUMBER = "WARC-Segment-Number"
SEGMENT_ORIGIN = "WARC-Segment-Origin-ID"
TOTAL_LENGTH = "WARC-Segment-Total-Length"
CONTENT_TYPE = "Content-Type"
CONTENT_LENGTH = "Content-Length"

_CRLF = b"\r\n"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CHUNK_HEADER = re.compile(rb"([0-9a-fA-F]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_GZIP_MAGIC = b"\x1f\x8b"


class FramingError(ValueError):
    """Raised when a WARC record, gzip stream or chunked HTTP body is malformed or truncated."""


def _encode_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a header into a dict keyed by lowercase field name, unfolding continuation lines."""
    lines = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace")).split("\n")
    return {
        name.strip().lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode one WARC record, omitting fields whose value is None."""
    return (
        _encode_header("WARC/1.1", {**fields, CONTENT_LENGTH: len(block)})
        + block
        + 2 * _CRLF
    )


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and content block from a plain or gzipped archive.

    Raises ``FramingError`` on reaching corrupt data.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
    try:
        for line in stream:
            if line.isspace():
                continue
            if not line.startswith(b"WARC/"):
                raise FramingError("not a WARC record")
            header_lines = []
            while (line := stream.readline()).strip(_CRLF):
                header_lines.append(line)
            fields = _parse_header_fields(b"".join(header_lines))
            length = parse_non_negative_int(fields.get(CONTENT_LENGTH.lower()))
            if length is None:
                raise FramingError("record without a length")
            yield fields, _read_exactly(stream, length)
    except (EOFError, OSError, zlib.error) as error:
        raise FramingError("damaged compression") from error


def _read_exactly(stream: io.BufferedIOBase, length: int) -> bytes:
    """Read exactly ``length`` bytes, in chunks so that a corrupt length cannot trigger a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, 1 << 24))):
        chunks.append(chunk)
        length -= len(chunk)
    if length:
        raise FramingError("truncated record")
    return b"".join(chunks)


def parse_non_negative_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch("[0-9]{1,18}", text) else None


def build_response_header() -> bytes:
    return _encode_header(
        "HTTP/1.1 200 OK",
        {CONTENT_TYPE: "text/html; charset=utf-8", "Transfer-Encoding": "chunked"},
    )


def chunked(payload: bytes, chunk_bytes: int) -> bytes:
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def decode_chunked(body: bytes) -> bytes:
    """Decode a body that uses chunked transfer encoding, ignoring chunk extensions and trailers."""
    chunks, offset = [], 0
    while header := _CHUNK_HEADER.match(body, offset):
        end = header.end() + int(header[1], 16)
        if end == header.end():
            return b"".join(chunks)
        if body[end : end + 2] != _CRLF:
            break
        chunks.append(body[header.end() : end])
        offset = end + 2
    raise FramingError("broken chunk framing")


def extract_http_payload(message: bytes) -> bytes:
    """Return the body of an HTTP message, decoding chunked transfer encoding if present."""
    header, body = (*_BLANK_LINE.split(message, 1), b"")[:2]
    return (
        decode_chunked(body)
        if body
        and "chunked"
        in _parse_header_fields(header).get("transfer-encoding", "").lower()
        else body
    )
