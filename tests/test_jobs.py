"""End-to-end job tests from an input folder to JSON, including restarts and incremental loads.

The input files are synthetic and the job failures are simulated.
"""

import json
import os
import pickle
from dataclasses import replace

import pytest

from tallyshed import cli
from tallyshed.jobs import books, cars, products, runner, sales, songs
from tallyshed.queries import songs as song_queries
from tallyshed.queries import support, whole_jobs
from tallyshed.queries.products import products_tuple_export
from tallyshed.queries.songs import songs_json_export
from tallyshed.queries.support import publish, publish_table
from tallyshed.sources.deliveries import from_folder
from tallyshed.sources.feeds import SONGS
from tallyshed.sources.loading import POSITION_COLUMNS
from tallyshed.sources.tables import read_table
from tests import expected, sequential
from tests.compare import (
    assert_rows_equal,
    read_report_bytes,
    read_report_jsonl,
    collect_sorted_rows,
)
from tests.samples import (
    make_archive_rows,
    delivery,
    make_df,
    make_edge_case_files,
    pack,
    write_tables,
)


def write_input_files(folder):
    for name, files in make_edge_case_files().items():
        (folder / name).mkdir(parents=True)
        for _, file_name, _, payload in make_archive_rows(*files):
            (folder / name / file_name).write_bytes(payload)
    return str(folder)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    """Run all jobs once through the CLI and return the input and output paths."""
    folder = tmp_path_factory.mktemp("run")
    paths = write_input_files(folder / "in"), str(folder / "out")
    assert cli.main(["run", *paths]) == 0
    return paths


@pytest.fixture
def published(spark, finished):
    return lambda job: runner.get_job_store(spark, finished[1], job).current()


def test_folder_and_archive_inputs_produce_same_tables(published, folders):
    for job, table, row_count in expected.run_all_jobs(folders["odd"]):
        assert published(job).table(table).count() == row_count
    assert_rows_equal(
        published("products_job").table("product"),
        expected.products_job(folders["odd"]),
    )


def test_book_reports(published):
    version = published("books_job")
    [top_viewed], [well_rated] = read_report_jsonl(
        version, "top_viewed"
    ), read_report_jsonl(version, "well_rated")
    assert (
        len(top_viewed) == 76
        and top_viewed[1]["rating"] == 4
        and well_rated[1]["title"] == "Дюны"
    )
    assert top_viewed[0] == {
        **dict.fromkeys(["author", "published_year"]),
        **dict(
            title="Хит",
            genre="saga",
            page_count=100,
            isbn="3",
            rating=5.0,
            view_count=10,
        ),
    }
    assert collect_sorted_rows(version.table("book_quarantine").select("file_id")) == [
        (3,),
        (8,),
        (10,),
        (13,),
    ]


def test_sales_reports(published):
    version = published("book_sales_job")
    listing = read_report_jsonl(version, "listing")
    assert len(listing) == 2 * 92 + 2
    assert {"Книга": "Дюны", "Цена": None, "Место продажи": None} in listing
    saga_row = {"Категория": "saga", "Средняя цена": 500.0, "Количество продаж": 182}
    assert saga_row in read_report_jsonl(version, "genre_prices")
    assert read_report_jsonl(version, "price_extremes") == [
        {
            "Самая дешевая книга": {"Самая дешевая книга": "Дюны", "Цена": None},
            "Самая дорогая книга": {"Самая дорогая книга": "Хит", "Цена": 500},
        }
    ]


def test_song_reports(published):
    version = published("songs_job")
    [stats], [first_songs] = read_report_jsonl(
        version, "song_stats"
    ), read_report_jsonl(version, "first_songs")
    assert stats == {
        "Сумма": 658.5,
        "Минимум": 0.0,
        "Максимум": 120.0,
        "Среднее": 658.5 / 11,
    }
    assert list(first_songs[0]) == ["song_id", *SONGS.columns]
    frequencies = json.loads(read_report_bytes(version, "song_frequency"))
    assert frequencies[0] == {"category": "", "frequency": 8}


def test_product_reports(published):
    version = published("products_job")
    assert read_report_jsonl(version, "top_updated")[0][:2] == [
        ["lamp", 4],
        ["lamp", 4],
    ]
    assert read_report_jsonl(version, "dear_low_stock") == [["lamp", 90015.0, 10]] * 2
    assert "['', -9, -9, -9, -9.0, 1]" in map(
        str, read_report_jsonl(version, "quantity_by_category")
    )
    quarantine_tables = ("product_quarantine", "log_quarantine", "change_quarantine")
    assert [version.table(name).count() for name in quarantine_tables] == [1, 2, 1]


def test_car_reports(published):
    version = published("cars_job")
    assert read_report_jsonl(version, "type_counts") == [
        {"Count": 5, "Vehicle_type": "Saloon"}
    ]
    null_maker_row = {"Manufacturer": None, "Average_Sales_in_thousands": 201.25}
    assert null_maker_row in read_report_jsonl(version, "maker_sales")
    assert list(read_report_jsonl(version, "best_sellers")[0]) == list(
        cars.MODEL_COLUMNS
    )
    assert [car["car_id"] for car in read_report_jsonl(version, "top_priced")[0]] == [
        1,
        3,
        6,
        7,
        4,
    ]


def test_finished_jobs_are_skipped(spark, finished):
    assert not any(runner.run_jobs(spark, *finished).values())


def test_published_tables_can_be_queried_with_sql(spark, finished, tmp_path):
    statement = "SELECT count(*) FROM book JOIN sale USING (title)"
    assert cli.main(["sql", finished[1], statement, "--to", str(tmp_path / "n")]) == 0
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "n"))) == [(186,)]


def test_failed_job_publishes_nothing_and_is_the_only_job_rerun(
    spark, tmp_path, monkeypatch
):
    paths = write_input_files(tmp_path / "in"), str(tmp_path / "out")
    job_names = ["books_job", "book_sales_job"]

    def append_then_fail(draft, files):
        sales.append_sales(draft, files)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setitem(
            runner.JOBS,
            job_names[1],
            replace(runner.JOBS[job_names[1]], run=append_then_fail),
        )
        assert cli.main(["run", *paths, "--jobs", *job_names]) == 1
    store = runner.get_job_store(spark, paths[1], job_names[1])
    assert store.current().tables == {}
    assert runner.run_jobs(spark, *paths, job_names) == {
        "books_job": False,
        "book_sales_job": True,
    }

    # The new file sorts first, which shifts every other file's position in the folder listing.
    (tmp_path / "in/book_files/_late.pkl").write_bytes(
        pickle.dumps([{"title": "late"}])
    )
    assert runner.run_job(spark, *paths, job_names[1])
    assert [store.version(number).table("sale").count() for number in (1, 2)] == [5, 6]
    assert store.current().table("sale_quarantine").count() == 5


def test_cli_passes_options_to_job(spark, finished, tmp_path):
    options = [
        "sort_by=-tempo",
        "limit=2",
        "predicate=artist LIKE 'Z%'",
        "statistic=release_year",
    ]
    option_args = [f"--set=songs_job.{option}" for option in options]
    assert (
        cli.main(
            ["run", finished[0], str(tmp_path), "--jobs", "songs_job", *option_args]
        )
        == 0
    )

    get_table = runner.get_job_store(spark, str(tmp_path), "songs_job").current().table
    assert collect_sorted_rows(get_table("first_songs").select("tempo")) == [
        (120.0,),
        (120.0,),
    ]
    assert {song.artist for song in get_table("first_matching_songs").collect()} == {
        "Zoë"
    }
    assert get_table("song_stats").first().max_value == 2005


@pytest.mark.parametrize(
    "arguments",
    [
        ["run", "in", "out", "--jobs", "absent"],
        ["run", "in", "out", "--set", "songs_job.absent=1"],
        ["run", "in", "out", "--set", "limit=1"],
        ["query", "absent", "data"],
        ["query", "songs_shortest", "data", "--set", "limit=many"],
    ],
)
def test_invalid_arguments_exit_with_code_2(arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)
    assert exc_info.value.code == 2


def test_cli_lists_and_runs_queries(spark, folders, capsys):
    query_args = ["query", "songs_expression_report", folders["odd"], "--set"]
    assert (
        cli.main(["list"]) == 0 and "songs_expression_report" in capsys.readouterr().out
    )
    assert (
        cli.main([*query_args, "group=upper(artist)"]) == 0
        and "ADA" in capsys.readouterr().out
    )
    assert (
        cli.main([*query_args, "group=absent"]) == 1
        and "'absent'" in capsys.readouterr().err
    )


def test_truncated_sales_file_loads_once_when_complete(spark, store):
    full_payload = pickle.dumps([{"price": 1}])
    for payload in (full_payload[:-4], full_payload, full_payload):
        version = publish(
            store, sales.append_sales, delivery(spark, ("pickle", payload))
        )
    assert [version.table(name).count() for name in ("sale", "sale_quarantine")] == [
        1,
        1,
    ]


def test_song_ids_are_never_reused(spark, store):
    file = ("msgpack", pack([{"song": "a"}, {"year": "?"}, {"song": "b"}]))
    songs_df = publish(store, songs.append_songs, delivery(spark, file)).table("song")
    publish_table(store, "song", songs_df.filter("song_id = 1"))
    songs_df = publish(store, songs.append_songs, delivery(spark, file, file)).table(
        "song"
    )
    assert collect_sorted_rows(songs_df.select("song_id", "song")) == [
        (1, "a"),
        (3, "a"),
        (4, "b"),
    ]


def test_merge_books_is_idempotent(spark, store, folders):
    files = delivery(spark, *make_edge_case_files()["book_files"])
    first_run = publish(
        store, books.merge_books, read_table(spark, folders["odd"], "books"), files
    )
    second_run = publish(store, books.merge_books, first_run.table("book"), files)
    assert_rows_equal(
        second_run.table("book").drop("outcome"),
        first_run.table("book").drop("outcome").collect(),
    )
    reason_counts_df = first_run.table("book_quarantine").groupBy("reason").count()
    assert collect_sorted_rows(reason_counts_df) == [("no_isbn", 2), ("unreadable", 4)]


def test_extend_makers_is_idempotent(spark, store):
    files = delivery(
        spark, ("json", '[{"Manufacturer": "B"}, {}, {"Manufacturer": "A"}]')
    )
    first_run = publish(
        store, cars.extend_makers, make_df(spark, "car_makers", [(7, "A")]), files
    )
    second_run = publish(store, cars.extend_makers, first_run.table("maker"), files)
    assert collect_sorted_rows(second_run.table("maker")) == [
        (7, "A", False),
        (8, None, False),
        (9, "B", False),
    ]


def test_dropped_duplicate_songs_reference_first_occurrence(spark, store, folders):
    first_ids, duplicates = {}, []
    for song_id, *values in sorted(
        sequential.read_stored_rows(folders["odd"], "songs")
    ):
        if first_ids.setdefault(tuple(values), song_id) != song_id:
            duplicates.append((song_id, first_ids[tuple(values)]))
    version = publish(
        store, songs.drop_reloads, read_table(spark, folders["odd"], "songs")
    )
    assert (
        duplicates and collect_sorted_rows(version.table("dropped_song")) == duplicates
    )


@pytest.mark.parametrize("tables", ["odd", "medium", "empty"])
def test_song_export_is_sorted_across_files_and_splits(
    spark, folders, no_broadcasts, setting, tables
):
    setting("spark.sql.files.maxPartitionBytes", "30000")
    stored_rows = sequential.read_stored_rows(folders[tables], "songs")
    expected_rows = sorted(
        stored_rows, key=lambda song: (song[3] is not None, song[3], song[0])
    )
    export_rows = collect_sorted_rows(songs_json_export(spark, folders[tables]))
    assert [row[:2] for row in export_rows] == [
        (n, song[0]) for n, song in enumerate(expected_rows, 1)
    ]
    expected_objects = [
        dict(zip(["song_id", *SONGS.columns], song)) for song in expected_rows
    ]
    assert repr([json.loads(row[2]) for row in export_rows]) == repr(expected_objects)


@pytest.mark.parametrize("tables", ["odd", "medium", "empty"])
def test_product_export_round_trips_exactly(spark, folders, tables):
    expected_rows = sorted(
        (*row[:5], row[6])
        for row in sequential.read_stored_rows(folders[tables], "products")
    )
    export_rows = collect_sorted_rows(products_tuple_export(spark, folders[tables]))
    assert [row[:6] for row in export_rows] == expected_rows
    assert repr([tuple(json.loads(row[6])) for row in export_rows]) == repr(
        expected_rows
    )


def test_export_replaces_previous_export(spark, store, folders):
    products_df = read_table(spark, folders["odd"], "products")
    publish(store, products.export_products, products_df)
    publish(store, products.export_products, products_df.filter("product_id = 2"))
    assert [row[0] for row in read_report_jsonl(store.current(), "product_export")] == [
        2
    ]


def test_resent_sales_file_loads_only_if_content_is_new(spark, store, tmp_path):
    file, counts = tmp_path / "in" / "sales.pkl", []
    file.parent.mkdir()
    for mtime, size in enumerate((2, 5, 5, 2), 1):
        file.write_bytes(pickle.dumps([{"price": size}] * size))
        os.utime(file, (mtime, mtime))
        version = publish(
            store, sales.append_sales, from_folder(spark, str(file.parent))
        )
        counts.append(version.table("sale").count())
    assert counts == [2, 7, 7, 7]


def test_incremental_loads_match_full_load_and_are_idempotent(spark, tmp_path):
    header = "name,method,param\n"
    first_batch = {
        "product_files/stock.text": "name::lamp\nprice::100\n=====\nname::rope\nprice::5",
        "product_files/log_1.csv": header + "lamp,price_abs,10\nlamp,price_abs,?",
        "song_files/1.text": "song::a",
    }
    second_batch = {
        "product_files/log_2.csv": header + "lamp,price_percent,0.5\nrope,remove,",
        "song_files/2.text": "song::b",
    }

    def load_batch(files, input_dir, output_dir, *options):
        for name, text in files.items():
            (tmp_path / input_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / input_dir / name).write_text(text)
        paths = [str(tmp_path / input_dir), str(tmp_path / output_dir)]
        jobs = ["products_job", "songs_job"]
        assert cli.main(["run", *paths, "--jobs", *jobs, *options]) == 0
        get_product_table, get_song_table = (
            runner.get_job_store(spark, paths[1], job).current().table for job in jobs
        )
        tables = (
            get_product_table("product"),
            get_product_table("change_quarantine"),
            get_song_table("song"),
        )
        return [collect_sorted_rows(df.drop("file_id")) for df in tables]

    full_load = load_batch(first_batch | second_batch, "both", "at once")
    assert full_load[0][0][1:3] == ("lamp", 165.0) and list(map(len, full_load)) == [
        1,
        1,
        2,
    ]
    load_batch(first_batch, "monday", "in turn")
    assert load_batch(second_batch, "tuesday", "in turn", "--append") == full_load
    assert (
        load_batch(first_batch | second_batch, "again", "in turn", "--append")
        == full_load
    )


def test_song_report_figure_column_holds_sort_key(spark, folders):
    summary_df = whole_jobs.songs_job(
        spark, folders["odd"], sort_by="-tempo", matching_sort_by="song"
    )
    first_items_df = summary_df.filter("item = 1 AND song_id IS NOT NULL").select(
        "report", "figure"
    )
    assert collect_sorted_rows(first_items_df) == [
        ("after_2000", None),
        ("shortest", -120.0),
    ]


def test_failed_spec_file_loads_no_rows_and_quarantines_invalid_records(
    spark, store, folders
):
    accepted, rejected = sequential.car_specs(folders["small"])
    failed_file_ids = {row[0] for row in rejected}
    assert failed_file_ids & {row[0] for row in accepted}
    files = support.read_archived_delivery(spark, folders["small"], "car_files")
    get_table = publish(store, cars.replace_specs_by_file, files).table
    assert_rows_equal(
        get_table("spec"), [row for row in accepted if row[0] not in failed_file_ids]
    )
    assert_rows_equal(
        get_table("spec_quarantine").select(*POSITION_COLUMNS),
        [row[:2] for row in rejected],
    )


@pytest.mark.parametrize(
    "job, table, load",
    [
        (cars.replace_specs, "spec_quarantine", sequential.car_specs),
        (cars.replace_models, "model_quarantine", sequential.car_models),
    ],
)
def test_bad_car_records_are_quarantined(spark, store, folders, job, table, load):
    version = publish(
        store, job, support.read_archived_delivery(spark, folders["odd"], "car_files")
    )
    rejected = [row[:3] for row in load(folders["odd"])[1]]
    assert rejected
    assert_rows_equal(
        version.table(table).select(*POSITION_COLUMNS, "reason"), rejected
    )


def test_song_tags_and_genre_frequencies_are_written(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(support, "scratch_folder", lambda *_: store.root)
    rows = [
        (n, "a", "s", 1, 1, 1.0, tags, 0.0, True, 0.0)
        for n, tags in enumerate(["a, b", "a"])
    ]
    data_dir = write_tables(tmp_path, {"songs": rows})
    song_queries.song_genre_tags(spark, data_dir)
    song_queries.songs_genre_frequency(spark, data_dir)
    assert collect_sorted_rows(store.current().table("song_tag")) == [
        (0, "a"),
        (0, "b"),
        (1, "a"),
    ]
    report_rows = read_report_jsonl(store.current(), "category_frequency")
    assert {row["category"]: row["frequency"] for row in report_rows} == {
        "a, b": 1,
        "a": 1,
    }


def test_reports_support_json_documents_with_source_field_names(
    spark, finished, tmp_path
):
    format_flags = ["--arrays", "--delivered-names"]
    assert cli.main(["run", finished[0], str(tmp_path), *format_flags]) == 0
    versions = [
        runner.get_job_store(spark, str(tmp_path), job).current() for job in runner.JOBS
    ]
    reports = {
        name: json.loads(read_report_bytes(v, name))
        for v in versions
        for name in v.reports
    }
    assert list(reports["top_viewed"][0]) == sequential.BOOK_KEYS
    assert list(reports["first_songs"][0]) == ["id", *sequential.SONG_KEYS]
    assert list(reports["best_sellers"][0])[:2] == ["Manufacturer_id", "Model"]
    assert reports["dear_low_stock"] == [["lamp", 90015.0, 10]] * 2
    assert len(reports["listing"]) == 2 * 92 + 2
