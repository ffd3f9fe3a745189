"""Encode and decode WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

# Standard profile URI for a revisit whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 15
_BLANK_LINE = b"\r\n\r\n"
# Printable ASCII characters other than space are not percent-encoded in URLs.
_URL_SAFE_CHARS = "".join(map(chr, range(0x21, 0x7F)))


class DamagedArchiveError(ValueError):
    """Raised when archive contents do not match their declared lengths, their digests or the manifest."""


class Capture(NamedTuple):
    """The id and URL of a captured page."""

    page_id: int | None
    url: str | None

    @property
    def target(self) -> str:
        """The URL, percent-encoded for use in a header, or ``about:blank`` if it is missing."""
        return quote(self.url, _URL_SAFE_CHARS) if self.url else "about:blank"

    def record_id(self, payload_digest: str, date: str) -> str:
        """Derive a deterministic record id from the page id, URL, capture date and payload digest."""
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.page_id} {self.url!a} {date} {payload_digest}')}>"


class Record(NamedTuple):
    """A parsed WARC record. A revisit has no ``payload`` but carries the size and digest of the original payload."""

    page_id: int | None
    url: str
    record_type: str
    record_id: str
    date: str
    refers_to: int | None
    refers_to_record: str | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in WARC headers."""
    return base64.b32encode(
        hashlib.sha1(content, usedforsecurity=False).digest()
    ).decode()


def encode(
    capture: Capture, payload: bytes, date: str, original: Capture | None = None
) -> bytes:
    """Build a compressed response record, or a revisit record if an ``original`` with the same payload is given."""
    payload_digest = digest(payload)
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block = http_headers if original else http_headers + payload
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture.record_id(payload_digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": capture.target,
        "WARC-Page-ID": capture.page_id,
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(payload_digest, date),
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original.page_id,
        }
    headers |= {
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *[f"{name}: {value}" for name, value in headers.items() if value is not None],
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE,
        wbits=_GZIP_WBITS,
    )


def decode(record: bytes) -> Record:
    """Parse a decompressed record and validate its length and digests."""
    raw_headers, _, body = record.partition(_BLANK_LINE)
    headers = _parse_headers(raw_headers)
    block = body.removesuffix(_BLANK_LINE)
    if (
        headers.get("content-length") != str(len(block))
        or headers.get("warc-block-digest") != f"sha1:{digest(block)}"
    ):
        raise DamagedArchiveError(
            f"the block of record {headers.get('warc-record-id')} is damaged"
        )
    http_headers, _, payload = block.partition(_BLANK_LINE)
    is_response = headers["warc-type"] == "response"
    payload_digest = headers["warc-payload-digest"].removeprefix("sha1:")
    if is_response and digest(payload) != payload_digest:
        raise DamagedArchiveError(
            f"the payload of record {headers['warc-record-id']} is damaged"
        )
    page_id = headers.get("warc-page-id")
    refers_to = headers.get("warc-refers-to-page-id")
    return Record(
        page_id=page_id and int(page_id),
        url=headers["warc-target-uri"],
        record_type=headers["warc-type"],
        record_id=headers["warc-record-id"],
        date=headers["warc-date"],
        refers_to=refers_to and int(refers_to),
        refers_to_record=headers.get("warc-refers-to"),
        payload_bytes=(
            len(payload)
            if is_response
            else int(_parse_headers(http_headers)["content-length"])
        ),
        payload_digest=payload_digest,
        payload=payload if is_response else None,
    )


def iter_gzip_members(stream: BinaryIO, checksum) -> Iterator[tuple[int, int, bytes]]:
    """Yield each gzip member's offset, compressed length and content, updating ``checksum`` with all bytes read."""
    offset = bytes_read = 0
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    while chunk := stream.read(_READ_BYTES):
        checksum.update(chunk)
        bytes_read += len(chunk)
        while chunk:
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error as error:
                raise DamagedArchiveError(
                    f"the record at byte {offset} is damaged"
                ) from error
            chunk = decompressor.unused_data
            if decompressor.eof:
                end = bytes_read - len(chunk)
                yield offset, end - offset, b"".join(parts)
                offset = end
                decompressor = zlib.decompressobj(_GZIP_WBITS)
                parts = []
    if offset != bytes_read:
        raise DamagedArchiveError(f"the record at byte {offset} is cut off")


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    fields = (line.partition(":") for line in raw_headers.decode().split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}
