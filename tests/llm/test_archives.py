"""Tests for ARC-to-WARC conversion using synthetic valid and corrupt ARC files."""

import gzip
import io
from pathlib import Path

import pytest

from tallyshed.llm import arc, warc
from tallyshed.llm.archives import convert_arc_to_warc, read_warc
from tests.compare import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
HTML_BODY = (
    b"<p>\n\nhttp://fake.example/ 192.0.2.9 19990101000000 text/html 3\nabc\n\xff</p>"
)
EMPTY_DIGEST = "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def record(
    url, content, date="19961104142103", kind="text/html", version=1, length=None
):
    v2_fields = " 200 - - 0 old.arc" * (version == 2)
    header = f"{url} 192.0.2.1 {date} {kind}{v2_fields} {length or len(content)}\n"
    return header.encode("latin-1") + content + b"\n"


def make_version_block(version):
    content = f"{version} 0 Example\n{' '.join(arc.HEADER_FIELDS[min(version, 2)])}\n".encode()
    return record("filedesc://old.arc", content, kind="text/plain", version=version)


@pytest.fixture
def listed(frame, tmp_path):
    def write_files(files):
        for name, content in files.items():
            (tmp_path / name).parent.mkdir(exist_ok=True)
            (tmp_path / name).write_bytes(content)
        rows = [(f"file://{tmp_path / name}",) for name in files]
        return with_conflicting_columns(frame(rows * 2 + [(None,)], "location string"))

    return write_files


def test_converts_v1_and_v2_and_keeps_payload_in_earliest_capture(listed, tmp_path):
    v1_records = [
        make_version_block(1),
        record("http://a.example/a b\xe9", HTTP_HEADERS + HTML_BODY),
        record("dns:a.example", b"192.0.2.1", kind="text/dns"),
        record(
            "ftp://a.example/big", b"x" * 3_000_000, date="199611041421", kind="no-type"
        ),
    ]
    v2_records = [
        make_version_block(2),
        record(
            "http://b.example/",
            b"HTTP/1.0 200 OK\n\n" + HTML_BODY,
            "19960101000000123",
            version=2,
        ),
        record("http://b.example/empty", HTTP_HEADERS, version=2),
    ]
    files = {
        "a/x.arc": b"".join(v1_records),
        "b/x.arc.gz": b"".join(map(gzip.compress, v2_records)),
    }
    converted = convert_arc_to_warc(
        listed(files | {"empty.arc": b""}), str(tmp_path / "out")
    )
    assert converted.problems.isEmpty()
    assert_rows_equal(
        converted.files.select("n_records", "n_revisits"), [(4, 1), (3, 0), (0, 0)]
    )

    records = read_warc(converted.files)
    assert_rows_equal(
        records.filter("url IS NOT NULL").select(
            "url", "record_type", "date", "payload"
        ),
        [
            ("http://a.example/a%20b%E9", "revisit", "1996-11-04T14:21:03Z", b""),
            ("dns:a.example", "response", "1996-11-04T14:21:03Z", b"192.0.2.1"),
            (
                "ftp://a.example/big",
                "resource",
                "1996-11-04T14:21:00Z",
                b"x" * 3_000_000,
            ),
            ("http://b.example/", "response", "1996-01-01T00:00:00Z", HTML_BODY),
            ("http://b.example/empty", "response", "1996-11-04T14:21:03Z", b""),
        ],
    )
    by_url = {row.url: row for row in records.drop("payload").collect()}
    revisit = by_url["http://a.example/a%20b%E9"]
    original = by_url["http://b.example/"]
    assert (revisit.refers_to, revisit.payload_digest) == (
        original.record_id,
        original.payload_digest,
    )
    assert (
        revisit.http_headers == HTTP_HEADERS.decode()
        and by_url[None].record_type == "warcinfo"
    )
    assert by_url["http://b.example/empty"].payload_digest == EMPTY_DIGEST
    assert records.select("record_id").distinct().count() == 7


@pytest.mark.parametrize("revisit_from, revisits", [(0, 998), (2, 499), (None, 0)])
def test_deduplicates_tied_captures_deterministically(
    listed, tmp_path, revisit_from, revisits
):
    pair = record("http://a.example/", HTTP_HEADERS + b"1") + record(
        "http://a.example/", HTTP_HEADERS + b"22"
    )
    files = listed({"x.arc": make_version_block(1) + pair * 500})
    runs = [
        convert_arc_to_warc(
            files, str(tmp_path / output_dir), revisit_from
        ).files.first()
        for output_dir in "ab"
    ]
    assert runs[0].n_revisits == revisits
    assert (
        len({Path(run.location.removeprefix("file://")).read_bytes() for run in runs})
        == 1
    )


def test_reader_reports_corrupt_records_and_continues():
    def read_urls_or_errors(content):
        records = arc.read_records(io.BytesIO(content))
        return [
            arc_record.problem or arc_record.header["url"] for arc_record in records
        ]

    valid = make_version_block(1) + record("a:", b"one")
    bad_headers = b"stray\nlines\n" + record("b:", b"two", date="19961304000000")
    bad_length = (
        record("c:", b"longer", length=3)
        + make_version_block(2)
        + record("d:", b"", version=2)
    )
    assert read_urls_or_errors(
        valid
        + bad_headers
        + bad_length
        + record("e:", b"cut", version=2, length=10**17)
    ) == [
        *(
            "filedesc://old.arc",
            "a:",
            "not a header line",
            "does not end at its declared length",
        ),
        *("filedesc://old.arc", "d:", "shorter than its declared length"),
    ]
    compressed = gzip.compress(valid)
    assert read_urls_or_errors(compressed + compressed[:25])[1:] == [
        "a:",
        "damaged compression",
    ]
    assert read_urls_or_errors(make_version_block(3) + record("a:", b"")) == [
        "unknown version",
        "a:",
    ]


def test_reports_parse_errors_and_rejects_existing_output_dir(listed, tmp_path):
    files = listed({"x.arc": b"junk\n" + record("http://a.example/", HTTP_HEADERS)})
    converted = convert_arc_to_warc(files, str(tmp_path / "out"))
    assert_rows_equal(converted.problems.drop("location"), [(0, "not a header line")])
    with pytest.raises(FileExistsError):
        convert_arc_to_warc(files, str(tmp_path / "out"))
    assert read_warc(
        convert_arc_to_warc(files.limit(0), str(tmp_path / "none")).files
    ).isEmpty()


def test_warc_serialization_and_digest_validation():
    serialized = warc.Record({"WARC-Type": "resource"}, b"", b"").to_bytes()
    assert serialized.decode().split("\r\n") == [
        *("WARC/1.1", "WARC-Type: resource", f"WARC-Block-Digest: {EMPTY_DIGEST}"),
        *("Content-Length: 0", "", "", "", ""),
    ]
    corrupted = (
        warc.Record({}, b"", b"payload").to_bytes().replace(b"payload", b"paylord")
    )
    with pytest.raises(ValueError, match="damaged"):
        list(warc.read_records(io.BytesIO(corrupted)))
