"""Tests for JSON document reports: comparing their rows with SQL and reading them back."""

import json

import duckdb
import pytest

from tallyshed import cli
from tallyshed.jobs.runner import get_job_store
from tallyshed.queries import support
from tallyshed.queries.whole_jobs import publish_report_documents
from tallyshed.sinks.json_shapes import to_json_tuple, json_lines, json_unordered_array
from tallyshed.sinks.store import Draft
from tallyshed.sources.documents import read_scalars
from tests.compare import assert_rows_equal, close, get_physical_plan, read_report_bytes
from tests.samples import make_df
from tests.sequential import BOOK_KEYS, SONG_KEYS

PRICE_EXTREME_KEYS = ["Самая дешевая книга", "Самая дорогая книга"]
DETAIL_KEYS = "Car_id Vehicle_type Price_in_thousands Engine_size Horsepower".split()
REPORT_FIELDS = {
    "books_top_viewed": BOOK_KEYS,
    "books_top_viewed_well_rated": BOOK_KEYS,
    "book_prices_and_places": ["Книга", "Цена", "Место продажи"],
    "genre_price_and_sales": ["Категория", "Средняя цена", "Количество продаж"],
    "cheapest_and_dearest_book": [
        f"{end}/{key}" for end in PRICE_EXTREME_KEYS for key in (end, "Цена")
    ],
    "songs_shortest": ["id", *SONG_KEYS],
    "songs_tempo_stats": ["Сумма", "Минимум", "Максимум", "Среднее"],
    "songs_genre_frequency": ["category", "frequency"],
    "songs_earliest_after_2000": ["id", *SONG_KEYS],
    "products_top_updated": [*"12"],
    "products_price_by_category": [*"123456"],
    "products_quantity_by_category": [*"123456"],
    "products_dear_low_stock": [*"123"],
    "cars_best_sellers": [
        "Manufacturer_id",
        "Model",
        "Sales_in_thousands",
        "__year_resale_value",
    ],
    "cars_top_priced": DETAIL_KEYS,
    "cars_count_by_type": ["Count", "Vehicle_type"],
    "maker_average_sales": ["Manufacturer", "Average_Sales_in_thousands"],
    "cars_largest_engine": DETAIL_KEYS,
    "cars_long_bodies": ["Car_id", "Wheelbase", "Width", "Length", "Curb_weight"],
}
SINGLE_OBJECT_REPORTS = {"cheapest_and_dearest_book", "songs_tempo_stats"}


def read_json_reports(version):
    return {
        name: json.loads(read_report_bytes(version, name)) for name in version.reports
    }


def flatten_documents(documents):
    def flatten(value, *path):
        if not isinstance(value, (dict, list)):
            number = float(value) if type(value) in (int, float) else None
            return [("/".join(path), value if isinstance(value, str) else None, number)]
        members = value.items() if isinstance(value, dict) else enumerate(value, 1)
        return [
            row for key, member in members for row in flatten(member, *path, str(key))
        ]

    return [
        (name, item_no, *row)
        for name, document in documents.items()
        for item_no, element in enumerate(
            [document] if name in SINGLE_OBJECT_REPORTS else document, 1
        )
        for row in flatten(element)
    ]


@pytest.mark.parametrize("size", [0, 1, 6000])
def test_json_array_avoids_shuffle_and_reads_back_in_order(
    spark, store, setting, no_broadcasts, size
):
    setting("spark.sql.files.maxPartitionBytes", "9000")
    df = spark.range(2 * size, numPartitions=6).filter(f"id >= {size}")
    array_df = json_unordered_array(json_lines(df.selectExpr("id div 2 AS twice")))
    assert "Exchange" not in get_physical_plan(array_df)

    version = support.publish(store, Draft.write, reports={"numbers": array_df})
    documents = read_json_reports(version)
    written_values = sorted(element["twice"] for element in documents["numbers"])
    assert written_values == [number // 2 for number in range(size, 2 * size)]
    assert_rows_equal(
        read_scalars(spark, [version.report_folder("numbers")]),
        flatten_documents(documents),
    )


def test_json_like_strings_round_trip_as_strings(spark, store):
    texts = [
        "7",
        "null",
        "[1]",
        '{"a":"b"}',
        "'",
        ",",
        "]",
        "\\",
        '"\n 🙂' * 9000,
        "",
        None,
    ]
    df = make_df(spark, "text string, number double", [(text, 1e-7) for text in texts])
    lines_by_format = {
        "objects": json_lines(df),
        "tuples": json_lines(df, to_json_tuple(*df.columns)),
    }
    arrays = {
        name: json_unordered_array(lines_df)
        for name, lines_df in lines_by_format.items()
    }
    version = support.publish(store, Draft.write, reports=arrays)
    documents = read_json_reports(version)
    assert {text for text, _ in documents["tuples"]} == set(texts)
    assert_rows_equal(
        read_scalars(spark, map(version.report_folder, arrays)),
        flatten_documents(documents),
    )


def test_documents_command_replaces_reports_atomically(
    spark, folders, tmp_path, capsys
):
    store = get_job_store(spark, str(tmp_path / "out"), "documents")
    assert cli.main(["documents", folders["odd"], str(tmp_path / "out")]) == 0
    assert store.current().report_folder(
        "cars_top_priced"
    ) in capsys.readouterr().out.split("\n")
    original_reports = read_json_reports(store.current())

    # Only the song documents can be written from this folder.
    make_df(spark, "songs", []).write.parquet(str(tmp_path / "songs.parquet"))
    assert cli.main(["documents", str(tmp_path), str(tmp_path / "out")]) == 1
    assert (
        original_reports["songs_shortest"]
        and read_json_reports(store.current()) == original_reports
    )

    assert cli.main(["documents", folders["empty"], str(tmp_path / "out")]) == 0
    assert read_json_reports(store.current())["songs_shortest"] == []
