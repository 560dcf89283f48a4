"""Test discovery and loading of delivered files. File names and invalid records are synthetic."""

import json
import pickle
import random
import tracemalloc
from dataclasses import replace

import pandas as pd
import pyarrow as pa
import pytest

from tallyshed.sources import dealing, feeds, file_tasks
from tallyshed.sources.deliveries import from_folder, unpack
from tallyshed.sources.loading import InvalidDeliveryError, load
from tallyshed.sources.tables import ARCHIVE_SCHEMA
from tests.compare import collect_sorted_rows
from tests.samples import delivery, make_df, pack


def write(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(content)
    return str(folder)


def test_plain_folder_is_listed_in_delivery_order(spark, tmp_path):
    ordered_names = [
        "_stock.text",
        "stock_2.TEXT",
        "_stock_9.text",
        "a #1%20=_10.text",
        "b/c/_d/x.text",
    ]
    files = {
        name: f"name::{name}"
        for name in [*ordered_names, ".hidden.text", "b/.git/x.text"]
    }
    folder = write(
        tmp_path / "in box", files | {"b/notes.doc": "?", "c.json": "[]", "d.csv": ""}
    )

    result = load(from_folder(spark, folder), feeds.PRODUCTS, "id")

    assert collect_sorted_rows(result.accepted.select("id", "product_name")) == list(
        enumerate(ordered_names, 1)
    )
    assert collect_sorted_rows(result.rejected.select("file_key", "reason")) == [
        ("b/notes.doc", "unreadable"),
        ("c.json", "unreadable"),
    ]


def test_missing_folder_raises_and_empty_folder_returns_no_rows(spark, tmp_path):
    assert from_folder(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileNotFoundError):
        from_folder(spark, str(tmp_path / "absent"))


def test_unpack_keeps_every_file_inside_target_folder(spark, tmp_path):
    names = [
        "_same.text",
        "_same.text",
        "../../escape",
        "",
        "я" * 300,
        ".hidden",
        "a\nb.csv",
    ]
    file_ids = [-5000, 0, 1, 2, 3, 4096, 2**62]
    rows = [
        (i, name, "blocks", f"views::{i}".encode()) for i, name in zip(file_ids, names)
    ]
    folder = tmp_path / "deep" / "down"

    unpack(make_df(spark, ARCHIVE_SCHEMA, rows), str(folder))

    result = load(from_folder(spark, str(folder)), feeds.PRODUCTS)
    assert collect_sorted_rows(result.accepted.select("file_id", "view_count")) == [
        (i, i) for i in file_ids
    ]
    assert len(list(folder.rglob("_same.*.text"))) == 2
    assert all(
        path.is_relative_to(folder) for path in tmp_path.rglob("*") if path.is_file()
    )


@pytest.mark.parametrize("place", ["archive", "folder"])
def test_ids_are_contiguous_and_ordered_across_tasks(
    spark, tmp_path, monkeypatch, place
):
    monkeypatch.setattr(dealing, "BYTES_PER_TASK", 9_000)
    views_per_file = [
        [str(view) if view % 5 else "bad" for view in range(n, 2 * n)]
        for n in range(30)
    ]
    texts = [
        "".join(f"views::{view}\n=====\n" for view in views) for views in views_per_file
    ]
    if place == "archive":
        files_df = delivery(spark, *(("blocks", text) for text in texts)).repartition(5)
    else:
        files_df = from_folder(
            spark,
            write(tmp_path, {f"{n}.text": content for n, content in enumerate(texts)}),
        )

    result = load(files_df, feeds.PRODUCTS, "id", first_id=100)

    valid_views = [
        int(view) for views in views_per_file for view in views if view != "bad"
    ]
    assert collect_sorted_rows(result.accepted.select("id", "view_count")) == list(
        enumerate(valid_views, 100)
    )
    assert result.rejected.count() == sum(map(len, views_per_file)) - len(valid_views)


@pytest.mark.parametrize(
    "feed, suffix, header, pieces",
    [
        (feeds.SONGS, "txt", "", ["я  b  1  2  3  c  4  true  5\n", "short\r\n", "\n"]),
        (
            feeds.PRODUCTS,
            "text",
            "",
            ["name::я=====\n", "views::?\n", "=====\r\n", "=====\n"],
        ),
        (
            feeds.CHANGES,
            "csv",
            '"a\nb",name,method\n',
            [",я,m\r\n", '"\n,""\n",x,"y"\n', "\n"],
        ),
    ],
    ids=["lines", "blocks", "csv"],
)
def test_file_exceeding_task_size_loads_identically(
    spark, tmp_path, monkeypatch, feed, suffix, header, pieces
):
    long_record = '"' + "long\n" * 30 + '"\n' if suffix == "csv" else "long" * 40 + "\n"
    body = random.Random(1).choices(pieces, k=60)
    large_text = header + "".join([*body[:30], long_record, *body[30:]]).rstrip()
    small_text = header + pieces[0]
    contents = {
        f"{n}.{suffix}": content
        for n, content in enumerate([small_text, large_text, small_text])
    }
    files_df = from_folder(spark, write(tmp_path, contents))
    expected = load(files_df, feed, "id")

    monkeypatch.setattr(dealing, "BYTES_PER_TASK", 41)
    monkeypatch.setattr(dealing, "BYTES_PER_OPEN", 1)
    actual = load(files_df, feed, "id")

    assert collect_sorted_rows(actual.accepted) == collect_sorted_rows(
        expected.accepted
    )
    assert collect_sorted_rows(actual.rejected) == collect_sorted_rows(
        expected.rejected
    )


@pytest.mark.parametrize("bytes_per_task", [41, dealing.BYTES_PER_TASK])
def test_accepts_unmatched_quote_and_rejects_invalid_utf8_file_at_any_task_size(
    spark, tmp_path, monkeypatch, bytes_per_task
):
    monkeypatch.setattr(dealing, "BYTES_PER_TASK", bytes_per_task)
    monkeypatch.setattr(dealing, "BYTES_PER_OPEN", 1)
    text = 'name,method\n5" disk,remove\n' + '"a\nb",remove\n' * 9
    (tmp_path / "2.csv").write_bytes(text.encode() + b"\xff,remove\n")
    result = load(from_folder(spark, write(tmp_path, {"1.csv": text})), feeds.CHANGES)
    names = collect_sorted_rows(result.accepted.select("file_id", "product_name"))
    assert names == [(1, '5" disk'), *[(1, "a\nb")] * 9]
    assert collect_sorted_rows(result.rejected.select("file_id", "reason")) == [
        (2, "unreadable")
    ]


def test_quarantine_preserves_full_records(spark):
    files_df = delivery(
        spark,
        ("msgpack", pack([{"year": "20x1", "tempo": "", "take": 2}])),
        ("blocks", "song::x\nyear::?\nnote\n=====\n"),
        ("lines", " too  short "),
        ("lines", b"\xff\xfe"),
    )
    rejected_df = load(files_df, feeds.SONGS).rejected
    assert collect_sorted_rows(
        rejected_df.select("file_id", "reason", "faults.field_name", "record")
    ) == [
        (1, "bad_number", ["year", "tempo"], '{"year":"20x1","tempo":"","take":"2"}'),
        (2, "bad_number", ["year"], "song::x\nyear::?\nnote\n"),
        (3, "field_count", None, " too  short "),
        (4, "unreadable", None, "not UTF-8"),
    ]


def test_strict_load_reports_first_invalid_record(spark):
    files_df = delivery(
        spark, ("blocks", "price::1"), ("blocks", "price::2\n=====\nprice::two")
    )
    with pytest.raises(InvalidDeliveryError, match="file_2.text, record 2: bad_number"):
        load(files_df, feeds.PRODUCTS, strict=True)


def test_change_log_supports_custom_delimiter_and_byte_order_mark(spark):
    files_df = delivery(
        spark, ("csv", "\N{BYTE ORDER MARK}name;method;param\na,b;price_abs;1")
    )
    result = load(files_df, replace(feeds.CHANGES, delimiter=";"))
    assert collect_sorted_rows(result.accepted) == [(1, 1, "a,b", "price_abs", "1")]


def test_pickled_dataframes_load_only_from_trusted_source(spark):
    sales_pdf = pd.DataFrame(
        {"title": ["", None], "price": pd.array([2**62 + 1, None]), "till": 1}
    )
    files_df = delivery(spark, ("pickle", pickle.dumps(sales_pdf)))

    untrusted_result = load(files_df, feeds.SALES)
    assert (
        untrusted_result.accepted.isEmpty()
        and "refused" in untrusted_result.rejected.first().record
    )
    assert collect_sorted_rows(load(files_df, feeds.SALES, trusted=True).accepted) == [
        (1, 1, "", 2**62 + 1, None, None),
        (1, 2, None, None, None, None),
    ]


def write_payload_files(folder, payloads):
    return {
        "location": [(folder / str(i)).as_uri() for i in range(len(payloads))],
        "file_kind": ["pickle"] * len(payloads),
        "byte_count": [len(payload) for payload in payloads],
    }


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_task_decodes_large_files_with_bounded_memory(tmp_path):
    sales = [[{"title": "x" * 500_000, "price": i}] for i in range(64)]
    payloads = [pickle.dumps(pd.DataFrame(rows)) for rows in sales]
    for i, payload in enumerate(payloads):
        (tmp_path / str(i)).write_bytes(payload)
    file_batch = pa.record_batch(write_payload_files(tmp_path, payloads))

    def decode():
        batches = file_tasks.fetch_as_text(iter([file_batch]), trusted=True)
        texts = (text.as_py() for batch in batches for text in batch["payload"])
        assert all(
            json.loads(text) == rows for text, rows in zip(texts, sales, strict=True)
        )

    assert measure_peak_memory(decode) < sum(map(len, payloads)) / 2


def test_task_writes_large_files_with_bounded_memory(tmp_path):
    sizes = [3_000_000, 0, *[500_000] * 64, *[1] * 70, 3_000_000]
    payloads = [bytes([i]) * size for i, size in enumerate(sizes)]
    file_batch = pa.record_batch(
        write_payload_files(tmp_path, payloads) | {"payload": payloads}
    )
    output_batches = []

    peak_bytes = measure_peak_memory(
        lambda: output_batches.extend(
            file_tasks.write_files(iter([file_batch[:0], file_batch]))
        )
    )

    assert pa.Table.from_batches(output_batches)["byte_count"].to_pylist() == sizes
    assert all(
        (tmp_path / str(i)).read_bytes() == data for i, data in enumerate(payloads)
    )
    assert peak_bytes < sum(sizes) / 2
