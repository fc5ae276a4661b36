"""Serialise and parse WARC 1.1 records and archives in the IIPC Zstandard format."""

from __future__ import annotations

import struct
from base64 import b32decode, b32encode
from collections.abc import Iterator, Mapping
from hashlib import sha1
from io import BufferedReader, BytesIO
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
import zstandard

# Magic numbers for skippable Zstandard frames: the reserved dictionary frame and an extension frame.
DICTIONARY_MAGIC = 0x184D2A5D
EXTENSION_MAGIC = 0x184D2A50
FRAME_HEADER_FORMAT = "<II"
EMPTY_FRAME = struct.pack(FRAME_HEADER_FORMAT, EXTENSION_MAGIC, 0)

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_END = b"\r\n\r\n"
# The Zstandard reader stops silently on a truncated frame. To detect truncation, this sentinel frame
# is appended before reading; its header is decoded only if all preceding frames are complete.
TRAILER_FRAME = zstandard.compress(b"END\r\nis: whole\r\n")
TRAILER_FIELDS = {"is": "whole"}

RECORD_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("record_id", pa.string()),
        ("refers_to", pa.int64()),
        ("refers_to_record", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)


def serialize_page_record(page: Mapping, date: str) -> bytes:
    """Serialise ``page_id, url, payload`` as a response record, or a revisit if ``original`` is set."""
    payload = page["payload"]
    original = page.get("original")
    digest = _labelled_digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": _labelled_digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _escape_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    return _format_header("WARC/1.1", fields) + block + RECORD_END


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the compressed dictionary at the start of an archive."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return (
        struct.pack(FRAME_HEADER_FORMAT, DICTIONARY_MAGIC, len(compressed)) + compressed
    )


def iter_archive_records(archive: bytes) -> Iterator[dict]:
    """Yield an archive's response and revisit records as rows matching ``RECORD_SCHEMA``.

    Raises an error if a record is corrupt or the archive is truncated mid-frame.
    """
    source = BytesIO(archive + TRAILER_FRAME)
    decompressor = zstandard.ZstdDecompressor(dict_data=_read_dictionary(source))
    stream = BufferedReader(decompressor.stream_reader(source, read_across_frames=True))
    while (fields := _read_header(stream)) != TRAILER_FIELDS:
        if "content-length" not in fields:
            raise ValueError(
                "the archive is cut short, or a record does not state its length"
            )
        block = stream.read(int(fields["content-length"]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(
                f"record {fields['warc-record-id']} does not end where it should"
            )
        if fields["warc-type"] in ("response", "revisit"):
            yield _record_to_row(fields, BytesIO(block))


def _read_dictionary(source: BytesIO) -> zstandard.ZstdCompressionDict | None:
    magic, size = struct.unpack(
        FRAME_HEADER_FORMAT, source.read(struct.calcsize(FRAME_HEADER_FORMAT))
    )
    if magic != DICTIONARY_MAGIC:
        source.seek(0)
        return None
    content = source.read(size)
    if content.startswith(zstandard.FRAME_HEADER):
        content = zstandard.decompress(content)
    return zstandard.ZstdCompressionDict(content)


def _record_to_row(fields: dict[str, str], block: BytesIO) -> dict:
    http_headers = _read_header(block)
    payload = block.read()
    algorithm, _, header_digest = fields.get("warc-payload-digest", "").partition(":")
    header_digest = b32decode(header_digest).hex() if algorithm == "sha1" else None
    if fields["warc-type"] == "revisit":
        size = _parse_optional_int(http_headers.get("content-length"))
        digest = header_digest
        payload = None
    else:
        size = len(payload)
        digest = sha1(payload).hexdigest()
    if header_digest not in (None, digest):
        raise ValueError(
            f"the payload of {fields['warc-record-id']} does not match its digest"
        )
    return {
        "page_id": _parse_optional_int(fields.get("warc-page-id")),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to": _parse_optional_int(fields.get("warc-refers-to-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _read_header(stream: BinaryIO) -> dict[str, str]:
    stream.readline()
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _parse_optional_int(field: str | None) -> int | None:
    return None if field is None else int(field)


def _labelled_digest(content: bytes) -> str:
    return f"sha1:{b32encode(sha1(content).digest()).decode()}"


def _record_id(page: Mapping, digest: str, date: str) -> str:
    name = f"{page['url']} {page['page_id']} {digest} {date}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode whitespace and non-ASCII characters so that the URL cannot break a header."""
    return quote(url or "about:blank", safe=punctuation)
