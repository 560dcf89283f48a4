"""Read and write WARC 1.1 records (ISO 28500), and convert ARC records to WARC."""

import base64
import hashlib
import re
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

from tallyshed.llm import arc

# Identifiers defined by the standard for HTTP responses and identical-payload revisits.
HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


@dataclass(frozen=True)
class Record:
    """A WARC record: named fields, and a block split into HTTP headers (if any) and payload."""

    fields: dict[str, str]
    http_headers: bytes
    payload: bytes

    def as_revisit(self, record_id: str, url: str, date: str) -> "Record":
        """Return a revisit record that omits the payload and refers to the record containing it."""
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": record_id,
            "WARC-Refers-To-Target-URI": url,
            "WARC-Refers-To-Date": date,
            "WARC-Truncated": "length",
        }
        return Record(self.fields | revisit_fields, self.http_headers, b"")

    def to_bytes(self) -> bytes:
        """Serialize the record, adding the block digest and content length."""
        block = self.http_headers + self.payload
        fields = self.fields | {
            "WARC-Block-Digest": digest(block),
            "Content-Length": len(block),
        }
        lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the `sha1:<base32>` format used by web archives."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def from_arc(record: arc.Record, location: str) -> Record:
    """Convert an ARC record to WARC, deriving a deterministic id from its location and offset.

    A version block becomes `warcinfo`, an HTTP or DNS response `response`, and the rest `resource`.
    """
    url, ip_address, content_type = (
        quote(record.header[name], string.punctuation, errors="surrogateescape")
        for name in ("url", "address", "content_type")
    )
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{location}#{record.offset}').urn}>",
        "WARC-Date": record.header["date"],
        "Content-Type": (
            content_type if "/" in content_type else "application/octet-stream"
        ),
    }
    scheme = url.partition(":")[0].lower()
    if scheme == "filedesc":
        return Record(fields, b"", record.content)

    is_http = scheme in ("http", "https") and record.content.startswith(b"HTTP/")
    http_headers, payload = (
        _split_http(record.content) if is_http else (b"", record.content)
    )
    fields["WARC-Type"] = "response" if is_http or scheme == "dns" else "resource"
    fields |= {"WARC-Target-URI": url, "WARC-Payload-Digest": digest(payload)}
    if is_http:
        fields["Content-Type"] = HTTP_RESPONSE_CONTENT_TYPE
    if ip_address.strip("0.-"):
        fields["WARC-IP-Address"] = ip_address
    return Record(fields, http_headers, payload)


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield the records of a WARC file, raising ValueError on truncation or a digest mismatch."""
    stream = arc.open_decompressed(file)
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {line[:40]!r}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name] = value.strip()
        length = int(fields.get("Content-Length", ""))
        block = arc.read_up_to(stream, length)
        expected_digest = fields.get("WARC-Block-Digest", "")
        if (
            len(block) < length
            or expected_digest.startswith("sha1:")
            and expected_digest != digest(block)
        ):
            raise ValueError(f"record {fields.get('WARC-Record-ID')} is damaged")
        is_http = fields.get("Content-Type", "").startswith("application/http")
        yield Record(fields, *(_split_http(block) if is_http else (b"", block)))


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    # Early servers ended their header lines with a bare line feed.
    blank_line = re.search(rb"\n\r?\n", block)
    end = blank_line.end() if blank_line else len(block)
    return block[:end], block[end:]
