"""Streaming reader for ARC files, versions 1 and 2.

An ARC record consists of a header line, content of the declared length, and a line feed. The first
record of a file has a `filedesc:` URL and specifies the version, which determines the header
fields. See Burner and Kahle, "Arc file format" (1996).
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime
from typing import BinaryIO

# Header line fields by ARC version.
HEADER_FIELDS = {
    1: ("url", "address", "date", "content_type", "length"),
    2: (
        *("url", "address", "date", "content_type", "status"),
        *("checksum", "redirect", "offset", "file_name", "length"),
    ),
}
CORRUPTION_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error)

_GZIP_MAGIC = b"\x1f\x8b"
_BYTES_PER_READ = 1 << 20


@dataclass(frozen=True)
class Record:
    """A parsed record or a parse error (`problem`), with its offset in the uncompressed file."""

    offset: int
    header: dict[str, str] = field(default_factory=dict)
    content: bytes = b""
    problem: str | None = None


def open_decompressed(file: BinaryIO) -> BinaryIO:
    """Return a buffered stream, decompressing whole-file or per-record gzip if present."""
    stream = io.BufferedReader(file, _BYTES_PER_READ)
    return (
        gzip.GzipFile(fileobj=stream)
        if stream.peek(2).startswith(_GZIP_MAGIC)
        else stream
    )


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, to avoid preallocating memory for a corrupt length."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BYTES_PER_READ))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield all records, including version blocks, and an error record for each corrupt section.

    After an invalid header line, or a declared length that does not end at a line feed, parsing
    resumes at the next valid header. Concatenated files are supported, even with mixed versions.
    """
    stream = open_decompressed(file)
    offset = 0
    version = None
    is_resyncing = False
    try:
        while line := stream.readline():
            start, offset = offset, offset + len(line)
            if line.isspace():
                continue
            is_version_block = line.startswith(b"filedesc:")
            # A version block's header line must be parsed before the version is known.
            versions = (2, 1) if is_version_block or version is None else (version,)
            header = next(
                filter(
                    None, (_parse_header(line, candidate) for candidate in versions)
                ),
                None,
            )
            if header is None:
                if not is_resyncing:
                    yield Record(start, problem="not a header line")
                is_resyncing = True
                continue

            content = read_up_to(stream, int(header["length"]))
            offset, is_resyncing = offset + len(content), False
            if len(content) < int(header["length"]):
                yield Record(start, header, problem="shorter than its declared length")
            elif is_version_block:
                version = {b"1 ": 1, b"2 ": 2}.get(content[:2])
                yield Record(
                    start, header, content, None if version else "unknown version"
                )
            elif is_resyncing := stream.peek(1)[:1] not in b"\r\n":
                yield Record(
                    start, header, problem="does not end at its declared length"
                )
            else:
                yield Record(start, header, content)
    except CORRUPTION_ERRORS:
        yield Record(offset, problem="damaged compression")


def _parse_header(line: bytes, version: int) -> dict[str, str] | None:
    field_names = HEADER_FIELDS[version]
    # Split from the right, since old crawlers left unescaped spaces in URLs.
    values = (
        line.rstrip(b"\r\n")
        .decode(errors="surrogateescape")
        .rsplit(" ", len(field_names) - 1)
    )
    header = dict(zip(field_names, values))
    if len(values) < len(field_names) or not re.fullmatch(
        "[0-9]{1,18}", header["length"]
    ):
        return None
    # Dates are in GMT. Some omit the time or the seconds, and others include fractional seconds.
    if not re.fullmatch("[0-9]{8,20}", header["date"]):
        return None
    year = header["date"][:4]
    rest = header["date"].ljust(14, "0")[4:14]
    try:
        timestamp = datetime(int(year), *map(int, re.findall("..", rest)))
    except ValueError:
        return None
    return header | {"date": f"{timestamp.isoformat()}Z"}
