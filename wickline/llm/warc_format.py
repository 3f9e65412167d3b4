"""Serialize and parse individual WARC records (ISO 28500)."""

import base64
import hashlib
import io
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa

Fields = list[tuple[str, str]]

_GZIP_MAGIC = b"\x1f\x8b"
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_LINE_FOLD = re.compile(r"\r?\n[ \t]+")


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in Base32, the conventional encoding in WARC files."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_fields(fields: Iterable[tuple[str, object]]) -> bytes:
    """Serialize fields as ``Name: value`` lines, omitting those whose value is None."""
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields if value is not None
    ).encode()


def parse_fields(raw_headers: bytes) -> Fields:
    """Parse ``Name: value`` lines in order, unfolding continuation lines and lowercasing names."""
    unfolded = _LINE_FOLD.sub(" ", raw_headers.decode(errors="replace"))
    parts = (line.partition(":") for line in unfolded.split("\n"))
    return [
        (name.strip().lower(), value.strip()) for name, colon, value in parts if colon
    ]


def format_message(
    start_line: str, fields: Iterable[tuple[str, object]], body: bytes
) -> bytes:
    """Serialize a start line, header fields and body in the layout shared by HTTP and WARC."""
    return b"".join(
        [start_line.encode(), b"\r\n", format_fields(fields), b"\r\n", body]
    )


def parse_http(block: bytes) -> tuple[str, Fields, bytes]:
    """Parse an HTTP message into its start line, header fields and raw, undecoded body."""
    head, *body = _HEADER_END.split(block, maxsplit=1)
    start_line, _, raw_headers = head.partition(b"\n")
    return (
        start_line.decode(errors="replace").strip(),
        parse_fields(raw_headers),
        b"".join(body),
    )


def format_record(fields: Iterable[tuple[str, object]], block: bytes) -> bytes:
    """Serialize a complete WARC record, adding the Content-Length header."""
    headers = [*fields, ("Content-Length", len(block))]
    return format_message("WARC/1.1", headers, block) + b"\r\n\r\n"


@dataclass(frozen=True)
class Record:
    """The header fields and content block of a WARC record."""

    fields: Fields
    block: bytes


def _open_decompressed(file: pa.NativeFile) -> BinaryIO:
    """Open a decompressed stream over a plain, whole-file gzip or per-record gzip archive."""
    is_gzip = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    file.seek(0)
    return io.BufferedReader(
        pa.CompressedInputStream(file, "gzip") if is_gzip else file, 1 << 20
    )


def parse_records(file: pa.NativeFile) -> Iterator[Record]:
    """Yield each record in an archive, raising ValueError on a malformed or truncated record."""
    stream = _open_decompressed(file)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        header_lines = []
        while (line := stream.readline()).strip():
            header_lines.append(line)
        fields = parse_fields(b"".join(header_lines))
        length = dict(fields).get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError("a WARC record has no length, or is cut off")
        yield Record(fields, block)
