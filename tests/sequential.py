"""Sequential Python reference implementation of the loading and change-log rules for job tests."""

import csv
import io
import json
import pickle
import pickletools
import re
from dataclasses import dataclass
from datetime import date, datetime

import pyarrow.parquet as pq

from tallyshed.sources.binary import unpack_messagepack

BOOK_KEYS = "title author genre pages published_year isbn rating views".split()
SALE_KEYS = "title price place date".split()
SONG_KEYS = "artist song duration_ms year tempo genre instrumentalness explicit loudness".split()


def integer(text: str) -> int:
    if (
        not re.fullmatch(r"[+-]?[0-9]+", text.strip())
        or not -(2**63) <= int(text) < 2**63
    ):
        raise ValueError(text)
    return int(text)


def real(text: str) -> float:
    if not set(text.strip()) <= set("0123456789+-.eE"):
        raise ValueError(text)
    return float(text)


def day(text: str) -> date:
    if not re.fullmatch(r"[0-9]+/[0-9]+/[0-9]{4}", text):
        raise ValueError(text)
    return datetime.strptime(text, "%m/%d/%Y").date()


def read_stored_rows(data_dir: str, table: str) -> list[tuple]:
    """Read a stored Parquet table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    ]


def parse_records(kind: str, payload: bytes, use_header: bool) -> list | None:
    """Parse a file into records (dicts or lists of fields). Return None if it is unreadable."""
    if kind == "lines":
        return [
            line.strip().split("  ")
            for line in payload.decode().split("\n")
            if line.strip()
        ]
    if kind == "blocks":
        blocks, in_block = [], False
        for line in re.split("\r?\n", payload.decode()):
            if line == "=====":
                in_block = False
            elif line.strip():
                blocks += [] if in_block else [{}]
                in_block = True
                key, *values = line.split("::")
                if values:
                    blocks[-1].setdefault(key, values[0].strip())
        return blocks
    if kind == "csv":
        header, *rows = list(csv.reader(io.StringIO(payload.decode(), newline=""))) or [
            []
        ]
        if not use_header:
            return [row for row in rows if row]
        has_required_columns = {"name", "method"} <= set(header)
        return (
            [dict(zip(header, row)) for row in rows if row]
            if has_required_columns
            else None
        )
    decode = {
        "json": json.loads,
        "pickle": pickle.loads,
        "msgpack": unpack_messagepack,
    }[kind]
    try:
        opcodes = pickletools.genops(payload) if kind == "pickle" else []
        if any("GLOBAL" in opcode.name for opcode, _, _ in opcodes):
            return None
        content = decode(payload)
    except ValueError:
        return None
    is_record_list = isinstance(content, list) and all(
        isinstance(record, dict) for record in content
    )
    return content if is_record_list else None


def files(
    data_dir: str, table: str, *kinds: str
) -> list[tuple[int, str, int, list | None]]:
    """Return (file_id, kind, byte count, records) for a delivery's files, ordered by file id."""
    return [
        (
            file_id,
            kind,
            len(payload),
            parse_records(kind, payload, table == "product_files"),
        )
        for file_id, _, kind, payload in sorted(read_stored_rows(data_dir, table))
        if kind in kinds or not kinds
    ]


@dataclass
class RejectedRecordError(Exception):
    reason: str
    field: object = None
    text: str | None = None


def load(parsed_files: list[tuple], convert) -> tuple[list[tuple], list[tuple]]:
    """Convert each record and return the accepted and rejected rows.

    Accepted rows are (file_id, record_no, *values).
    Rejected rows are (file_id, record_no, reason, field, text).
    """
    accepted, rejected = [], []
    for file_id, _, _, records in parsed_files:
        if records is None:
            rejected.append((file_id, 0, "unreadable", None, None))
        for record_no, record in enumerate(records or [], 1):
            try:
                accepted.append((file_id, record_no, *convert(record)))
            except RejectedRecordError as error:
                rejected.append(
                    (file_id, record_no, error.reason, error.field, error.text)
                )
    return accepted, rejected


def parse_field(
    record: dict, key: object, parser, default=None, empty_ok: bool = False
):
    value = record.get(key)
    if value is None or (empty_ok and value == ""):
        return default
    try:
        return parser(str(value))
    except ValueError:
        raise RejectedRecordError(
            "bad_date" if parser is day else "bad_number", key, str(value)
        ) from None


def load_books(data_dir: str) -> list[tuple]:
    return load(
        files(data_dir, "book_files", "msgpack"), lambda book: map(book.get, BOOK_KEYS)
    )[0]


def load_sales(data_dir: str) -> list[tuple]:
    return load(
        files(data_dir, "book_files", "pickle"), lambda sale: map(sale.get, SALE_KEYS)
    )[0]


def load_songs(data_dir: str, *kinds: str) -> tuple[list[tuple], list[tuple]]:
    def parse_bool(text: str) -> bool:
        return text.lower() == "true"

    parsers = [str, str, integer, integer, real, str, real, parse_bool, real]
    defaults = ["", "", 0, 0, 0.0, "", 0.0, False, 0.0]

    def convert(record):
        if isinstance(record, list):
            if len(record) != len(SONG_KEYS):
                raise RejectedRecordError("field_count")
            record = dict(zip(SONG_KEYS, record))
        return [
            parse_field(record, *field) for field in zip(SONG_KEYS, parsers, defaults)
        ]

    song_files = files(data_dir, "song_files", *kinds)
    return load(sorted(song_files, key=lambda file: file[1] != "msgpack"), convert)


def load_products(data_dir: str) -> list[tuple]:
    """Load the delivered products as rows matching the `products` schema."""
    fields = [
        ("name", str, "Unknown"),
        ("price", real, 0.0),
        ("quantity", integer, 0),
        ("category", str, None),
        ("fromCity", str, "Unknown"),
        ("isAvailable", "True".__eq__, False),
        ("views", integer, 0),
    ]
    block_files = files(data_dir, "product_files", "blocks")
    accepted, _ = load(
        block_files, lambda block: [parse_field(block, *field) for field in fields]
    )
    return [(product_id, *row[2:], 0) for product_id, row in enumerate(accepted, 1)]


def load_changes(data_dir: str) -> list[tuple]:
    """Load the delivered changes as rows matching the `product_changes` schema."""
    keys = ("name", "method", "param")
    log_files = files(data_dir, "product_files", "csv")
    accepted, _ = load(log_files, lambda change: [change.get(key, "") for key in keys])
    return [(seq, *row[2:]) for seq, row in enumerate(accepted, 1)]


def car_models(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    def convert(model):
        keys = ("Sales_in_thousands", "__year_resale_value")
        metrics = [parse_field(model, key, real, empty_ok=True) for key in keys]
        return model.get("Manufacturer"), model.get("Model"), *metrics

    return load(files(data_dir, "car_files", "json"), convert)


def car_specs(data_dir: str) -> tuple[list[tuple], list[tuple]]:
    parsers = [real, real, integer, *[real] * 6, day, real]

    def convert(fields):
        if len(fields) < 12:
            raise RejectedRecordError("field_count")
        record = dict(enumerate(fields, 1))
        return fields[0], *[
            parse_field(record, field_no, parser, empty_ok=True)
            for field_no, parser in enumerate(parsers, 2)
        ]

    return load(files(data_dir, "car_files", "csv"), convert)


def replay_change_log(products: list[tuple], log: list[tuple]) -> list[tuple]:
    """Apply the changes one at a time in sequence order and return the resulting products."""
    price_idx, quantity_idx, available_idx = 2, 3, 6
    rules = {
        "price_percent": (price_idx, lambda old, amount: old * (1 + amount)),
        "price_abs": (price_idx, lambda old, amount: old + amount),
        "quantity_add": (quantity_idx, lambda old, amount: old + int(amount)),
        "quantity_sub": (quantity_idx, lambda old, amount: old - int(amount)),
        "available": (available_idx, lambda _, amount: amount != 0),
    }
    products_by_name: dict[str | None, list[list]] = {}
    for product in products:
        products_by_name.setdefault(product[1], []).append(list(product))
    for _, name, method, param in sorted(
        change for change in log if change[1] is not None
    ):
        if method == "remove":
            products_by_name.pop(name, None)
        if method not in rules:
            continue
        column_idx, rule = rules[method]
        if column_idx == available_idx and param:
            param = {"true": "1", "false": "0"}.get(param.lower(), param)
        try:
            amount = real(param) if param else None
        except ValueError:
            continue
        if column_idx == quantity_idx and amount and not amount.is_integer():
            continue
        for product in products_by_name.get(name, []):
            result_is_null = amount is None or (
                product[column_idx] is None and column_idx != available_idx
            )
            product[column_idx] = (
                None if result_is_null else rule(product[column_idx], amount)
            )
            product[-1] += 1
    return [tuple(product) for group in products_by_name.values() for product in group]
