"""Small edge-case tables and files. All data, including the corrupt records, is synthetic."""

import datetime
import json
import pickle
import random
import struct
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyshed.sources.deliveries import from_archive
from tallyshed.sources.tables import ARCHIVE_SCHEMA, SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
}
FILE_EXTENSIONS = {"pickle": "pkl", "lines": "txt", "blocks": "text"}
RECORD_TERMINATOR = "\n=====\n"
CHANGE_LOG_HEADER = "name,method,param\n"

LONG_TITLE = "Очень длинное название " * 40
TITLES = ["Дюны", "дюны", "Дюны ", "Café", "Café", "", None, "🙂", "￮", LONG_TITLE]
PRODUCT_NAMES = [
    "pear",
    "soap",
    "rope",
    'comb, "wide"',
    "Lamp",
    "lamp ",
    "",
    None,
    "чайник",
]
PARAMS_BY_METHOD = {
    "price_percent": ["0.05", "-0.0312", "0.5", " 1e-2 ", "-.25", "0"],
    "price_abs": ["10", "-7.35", "0.1", "+3.", "20000"],
    "quantity_add": ["3", "5.0", "-2", "1e1", "7 "],
    "quantity_sub": ["4", "9", "6.0", "0"],
    "available": ["True", "FALSE", "true", "0", "1", "-0.5", "0.0", "", None],
}
BAD_PARAMS = ["n/a", "1,5", "--3", "1d", "NaN", " ", "yes", "0x10"]


def pack(value: object) -> bytes:
    """Encode a value as MessagePack."""
    if value is None or isinstance(value, bool):
        return {None: b"\xc0", False: b"\xc2", True: b"\xc3"}[value]
    if isinstance(value, int):
        return (
            struct.pack(">b", value)
            if -32 <= value < 128
            else struct.pack(">Bq", 0xD3, value)
        )
    if isinstance(value, float):
        return struct.pack(">Bd", 0xCB, value)
    if isinstance(value, str):
        return struct.pack(">BI", 0xDB, len(value.encode())) + value.encode()
    if isinstance(value, list):
        return struct.pack(">BH", 0xDC, len(value)) + b"".join(map(pack, value))
    packed_entries = b"".join(pack(key) + pack(item) for key, item in value.items())
    return struct.pack(">BH", 0xDE, len(value)) + packed_entries


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows. `schema` is a DDL string or the name of a stored table."""
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from rows using `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_archive_rows(*files: tuple[str, bytes | str]) -> list[tuple]:
    """Build archive rows from (kind, content) pairs, with ids starting at 1.

    Files with odd ids get a name starting with `_`.
    """
    return [
        (
            file_id,
            f"{'_' * (file_id % 2)}file_{file_id}.{FILE_EXTENSIONS.get(kind, kind)}",
            kind,
            content.encode() if isinstance(content, str) else content,
        )
        for file_id, (kind, content) in enumerate(files, 1)
    ]


def delivery(spark: SparkSession, *files: tuple[str, bytes | str]) -> DataFrame:
    """Build a delivery DataFrame from (kind, content) pairs."""
    return from_archive(make_df(spark, ARCHIVE_SCHEMA, make_archive_rows(*files)))


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every stored table to `folder` as Parquet. Tables not provided are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_random_change_log(
    rng: random.Random, num_rows: int, first_seq: int = 1, gap: int = 3
) -> list[tuple]:
    """Generate a shuffled change log.

    The hot key `lamp` gets about a third of the changes. It is never removed, and its
    price and quantity are never set to null.
    """
    rows, seq = [], first_seq
    for _ in range(num_rows):
        name = "lamp" if rng.random() < 1 / 3 else rng.choice([*PRODUCT_NAMES, "ghost"])
        method = rng.choice(list(PARAMS_BY_METHOD))
        param = rng.choice(PARAMS_BY_METHOD[method])
        edge_case_draw = rng.random()
        if edge_case_draw < 0.06:
            param = rng.choice([*BAD_PARAMS, "1.5"])
        elif edge_case_draw < 0.1:
            method = rng.choice(["REMOVE", "price_abs ", "", None])
        elif edge_case_draw < 0.14 and name in ("soap", "", "ghost"):
            method = "remove"
        elif edge_case_draw < 0.18 and name in ("rope", "soap"):
            param = rng.choice(["", None])
        rows.append((seq, name, method, param))
        seq += rng.randint(1, gap)
    rng.shuffle(rows)
    return rows


def make_random_products(rng: random.Random, num_rows: int) -> list[tuple]:
    """Generate products with duplicate names, about a third of which are `lamp`."""
    return _make_random_rows(
        rng,
        num_rows,
        None,
        ["lamp"] * 5 + PRODUCT_NAMES + ["untouched"],
        [0.0, 8.0, 19.99, 50000.0, 75000.5, None],
        [-3, 0, 4, 49, 50, 700, None],
        ["tools", "fruit", "Tools", "", None],
        ["Тверь", "Unknown", None],
        [True, True, False, None],
        [0, 7, 7, None],
        [0, 0, 5],
    )


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build all thirteen tables with nulls, empty strings, duplicates, ties and one hot key each."""
    rng = random.Random(7)
    books = _make_random_rows(
        rng,
        90,
        ["Хит"] * 6 + TITLES + ["Unsold", "a"],
        ["Ли", "ли", "Moe", "", None],
        ["saga", "Saga", "эссе", "", None],
        [100, 250, None],
        [1999, 2020, None],
        [*map(str, range(150)), "", "", None, None],
        [0.0, 4.0, 4.1, 5.0, None],
        [0, 10, 10, 99, None],
    )
    sales = _make_random_rows(
        rng,
        300,
        ["Хит"] * 9
        + TITLES
        + [" ХИТ", "Хат", "Хи", "Хиты", "b", "Nowhere", LONG_TITLE[1:], " "],
        [0, 5, 400, 500, 500, 501, 650, 99999, None],
        ["web", "web", "kiosk", "Kiosk", "", None],
        [
            "1/5/2021",
            "01/05/2021",
            "2/28/2021",
            "4/1/2021",
            "12/31/2021",
            "1/1/2022",
            "2/29/2024",
        ]
        + ["2/30/2022", "2022-06-15", "1/5/21", " 1/5/2021", "", None],
    )
    songs = _make_random_rows(
        rng,
        110,
        None,
        ["Ada", "Ada", "Ada", "ada", "Zoë", "🙂", "￮", "", None],
        ["One", 'Two "2"\n\\', "", None],
        [0, 1000, 200000, 360000, None],
        [1999, 2000, 2001, 2001, 2020, None],
        [0.0, 60.5, 119.999, 120.0, None],
        [
            "pop",
            "pop, rock",
            " rock ,pop,pop",
            "a/b,,",
            ",jazz",
            "(untagged)",
            "Pop",
            "",
            None,
        ],
        [0.0, 1e-05, 0.9, None],
        [True, False, None],
        [-20.25, -3.0, 0.0, None],
    )
    specs = _make_random_rows(
        rng,
        60,
        None,
        ["Saloon", "saloon", "", None],
        [0.0, 21.5, 85.5, 85.5, None],
        [0.0, 1.8, 8.0, None],
        [90, 300, None],
        [101.2, None],
        [67.3, None],
        [150.0, 180.0, 180.1, None],
        [2.6, 4.0, None],
        [13.2, None],
        [28.0, None],
        [datetime.date(2022, 2, 3), None],
        [58.28, None],
    )
    models = _make_random_rows(
        rng,
        80,
        [1, 1, 1, 2, 3, 7, 8, 99, None],
        ["A", "B", "C", "D", "E", "é", "", None],
        [0.0, 0.0005, 16.919, 200.0, 200.001, None],
        [9.5, None],
    )
    return {
        "books": books + books[:10],
        "book_sales": sales + sales[:20],
        "shop_sales": sales[:60] + sales[:5],
        "songs": songs
        + [(1000 + index, *song[1:]) for index, song in enumerate(songs[:9] * 2)],
        "products": make_random_products(rng, 45),
        "product_changes": make_random_change_log(rng, 700, gap=400),
        "car_makers": [
            (1, "Ace"),
            (2, "Ace"),
            (3, None),
            (7, ""),
            (8, "Bolt"),
            (12, "Idle"),
        ],
        "car_models": models + models[:5],
        "car_specs": specs,
        **{
            name: make_archive_rows(*files)[::-1]
            for name, files in make_edge_case_files().items()
        },
    }


def make_edge_case_files() -> dict[str, list[tuple[str, bytes | str]]]:
    """Return each delivery's files as (kind, content) pairs, keyed by archive table name."""
    bestseller = {
        "title": "Хит",
        "genre": "saga",
        "isbn": "3",
        "rating": 5,
        "views": 10,
        "pages": 100,
    }
    books = [
        bestseller,
        {
            **bestseller,
            "genre": None,
            "rating": 4.0,
            "shelf": {"row": [1, None]},
            "note": "",
        },
        {
            "views": None,
            "title": "",
            "isbn": "",
            "author": "Ли",
            "published_year": 1999,
        },
        {},
        {"title": "Дюны", "isbn": "new", "rating": 4.5, "views": 10, "genre": ""},
    ]
    sale = {"title": "Хит", "price": 500, "place": "web", "date": "2/30/2022"}
    sales = [
        sale,
        sale,
        {"title": "Дюны", "price": None, "till": b"\x00"},
        {"price": 2**62 // 8},
    ]
    song = {
        "artist": " Ada ",
        "song": "One",
        "duration_ms": 1000,
        "year": "2001",
        "tempo": 99.5,
    }
    songs = [
        song,
        {**song, "explicit": True, "loudness": " -3e0 ", "genre": None, "take": [1]},
        {**song, "explicit": "TRUE", "year": 2000, "instrumentalness": 1e-05},
        {**song, "explicit": "yes", "tempo": "", "loudness": "n/a"},
        {**song, "duration_ms": "9223372036854775808"},
        {},
    ]
    song_line = "Zoë  Two, 2  2000  2005  120  pop, rock  0.5  true  -7.5"
    reordered_csv = (
        'param,note,method,name\r\n0.5,"a\r\nb",price_percent,lamp\r\n,,remove,soap\r\n'
    )
    spec = "Saloon,21.5,1.8,140,101.2,67.3,180.1,2.6,13.2,28,2/3/2022,58.28"
    model = {"Manufacturer": "Ace", "Model": "é", "Sales_in_thousands": "200.5"}
    models = [
        model,
        {**model, "Sales_in_thousands": 0, "__year_resale_value": ""},
        {**model, "Manufacturer": "Lost", "__year_resale_value": "12,5"},
        {"Manufacturer": None, "Sales_in_thousands": 201.25, "Market": {"a": 1}},
        {"Manufacturer": "", "Model": ""},
        {"Manufacturer": "ace", "__year_resale_value": 7},
        {},
    ]
    return {
        "book_files": [
            ("msgpack", pack(books)),
            ("pickle", pickle.dumps(sales, 3)),
            ("msgpack", pack(books)[:-3]),
            ("pickle", pickle.dumps([{**sale, "date": datetime.date(2022, 1, 1)}])),
            ("msgpack", pack([{**bestseller, "pages": 101}, bestseller] * 45)),
            ("pickle", pickle.dumps(sales, 5)[:-5]),
            (
                "pickle",
                pickle.dumps([{**sale, "place": None, "title": "", "price": 7}], 2),
            ),
            ("msgpack", b""),
            ("msgpack", pack([])),
            ("msgpack", pack(bestseller)),
            ("pickle", pickle.dumps([sale, None])),
            ("pickle", b""),
            ("json", '[{"misfiled": true}]'),
        ],
        "song_files": [
            (
                "lines",
                f"{song_line}\r\n \r\n\t{song_line}  more\r\nshort  line\r\n {song_line} ",
            ),
            (
                "blocks",
                RECORD_TERMINATOR.join(
                    ["song::a::b\nyear:: 2003\t\nyear::x", "", "see over", "tempo::"]
                ),
            ),
            ("msgpack", pack(songs)),
            (
                "lines",
                song_line.replace("2005", "20x5")
                + "\n"
                + song_line.replace("  pop", "   pop")
                + "\n",
            ),
            ("msgpack", pack(songs) + pack(songs)),
            (
                "blocks",
                "artist::Ada\r\nexplicit::1\r\ngenre::\r\n=====\r\nexplicit::tRue\r\n=====",
            ),
            ("blocks", ""),
        ],
        "product_files": [
            (
                "csv",
                CHANGE_LOG_HEADER
                + 'lamp,price_abs,10\n\n"comb, ""wide""",quantity_sub,9\nlamp',
            ),
            (
                "blocks",
                "name::lamp\nprice::60000\nquantity::5\nisAvailable::True\n=====\n" * 2,
            ),
            ("csv", reordered_csv),
            (
                "blocks",
                'name::comb, "wide"\r\nisAvailable::true\r\ncategory::\r\nremark::x::y\r\n',
            ),
            ("csv", "name;method;param\nlamp;remove;\n"),
            (
                "blocks",
                RECORD_TERMINATOR.join(
                    ["name::soap", "price::\nquantity::1.5\nviews::3", "name::", "?"]
                ),
            ),
            (
                "csv",
                '"method","name"\nprice_abs,Unknown\navailable,lamp\nquantity_add,\n',
            ),
            (
                "csv",
                CHANGE_LOG_HEADER
                + "lamp,quantity_add,1.5\nlamp,quantity_add,5.0\n lamp,remove,",
            ),
            ("csv", ""),
            ("csv", "name,method,param"),
        ],
        "car_files": [
            (
                "csv",
                f"header\n{spec}\n,,,,,,,,,,,\n{spec},13th\n\n"
                + spec.replace("21.5", "0"),
            ),
            ("json", json.dumps(models)),
            ("csv", f'h\r\n"Sa,""loon""\n",,8{spec[15:]}\r\nEstate,1,x\r\n{spec}\r\n'),
            ("json", json.dumps(models[:2], indent=2, ensure_ascii=False)),
            (
                "csv",
                f"h\n{spec}\n" + spec.replace("140", "14.0").replace("2/3/", "2/30/"),
            ),
            ("json", json.dumps(models)[:-9]),
            ("csv", "h\n" + spec.replace("2/3/2022", "2022-02-03")),
            ("json", json.dumps(model)),
            ("json", json.dumps([model, 5])),
            ("json", "[]"),
            ("json", ""),
            ("csv", "only a header\n"),
            ("csv", ""),
        ],
    }


def _make_random_rows(
    rng: random.Random, num_rows: int, *value_pools: list | None
) -> list[tuple]:
    """Sample rows from one value pool per column. A None pool yields increasing ids with gaps."""
    return [
        tuple(
            3 * index + 2 if pool is None else rng.choice(pool) for pool in value_pools
        )
        for index in range(num_rows)
    ]


def make_zeroed_price_case() -> tuple[list[tuple], list[tuple]]:
    """Return products and a log that zeroes each price, then applies many percentage increases."""
    cases = [
        (19.99, 31, "0.05"),
        (19.99, 32, "0.05"),
        (100.0, 400, "0.1"),
        (100.0, 8000, "0.1"),
    ]
    products, log = [], []
    for product_id, (price, num_increases, rate) in enumerate(cases):
        products.append(
            (product_id, f"p{product_id}", price, 5, None, None, True, 0, 0)
        )
        log += [(f"p{product_id}", "price_abs", str(-price))]
        log += [(f"p{product_id}", "price_percent", rate)] * num_increases
    return products, [(40 * index, *change) for index, change in enumerate(log)]
