"""Tests for incremental CLI loads into stores initialized from existing tables.

The tables and input files are synthetic and the job failure is simulated.
"""

import json

import pytest

from tallyshed import cli
from tallyshed.jobs import cars
from tallyshed.jobs.runner import get_job_store
from tests.compare import read_report_jsonl, collect_sorted_rows
from tests.samples import CHANGE_LOG_HEADER, write_tables

STORED_TABLES = {
    "products": [
        (4, "lamp", 100.0, 1, None, None, True, 0, 5),
        (9, "rope", 5.0, 1, None, None, True, 0, 0),
    ],
    "car_makers": [(7, "Ace"), (3, "Ace")],
    "car_models": [(7, "Old", 300.0, None)],
    "car_specs": [(5, "Saloon", 20.0, 2.0, *[None] * 9), (8, "Unpriced", *[None] * 11)],
}
MODELS = [
    {"Manufacturer": "Ace", "Model": "New", "Sales_in_thousands": "100"},
    {"Manufacturer": "Bolt", "Model": "First"},
    {"Manufacturer": "Lost", "Sales_in_thousands": "n/a"},
]
CAR_FILES = {
    "car_files/_models.json": json.dumps(MODELS),
    "car_files/specs.csv": "header\nEstate,30,1.8,140,,,190,,,,,\nshort,record",
}


@pytest.fixture
def adopt(spark, tmp_path):
    """Return a factory that initializes a job's store from `STORED_TABLES`.

    The factory returns the store and a function that writes input files and runs the job.
    """

    def init_store(job):
        output_dir = str(tmp_path / "out")
        assert (
            cli.main(
                [
                    "adopt",
                    write_tables(tmp_path, STORED_TABLES),
                    output_dir,
                    "--jobs",
                    job,
                ]
            )
            == 0
        )

        def load_batch(files):
            for name, text in files.items():
                (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
                (tmp_path / "in" / name).write_text(text)
            paths = str(tmp_path / "in"), output_dir
            return cli.main(["run", *paths, "--jobs", job, "--append", "--force"])

        return get_job_store(spark, output_dir, job), load_batch

    return init_store


def test_update_counters_accumulate_and_deleted_product_ids_are_not_reused(adopt):
    store, load_batch = adopt("products_job")
    assert (
        load_batch(
            {
                "product_files/log.csv": CHANGE_LOG_HEADER
                + "rope,remove,\nlamp,price_abs,10"
            }
        )
        == 0
    )
    updated_log = {
        "product_files/log.csv": CHANGE_LOG_HEADER
        + "lamp,price_percent,0.5\nsoap,price_abs,2"
    }
    assert load_batch(updated_log | {"product_files/_stock.text": "name::soap"}) == 0

    version = store.current()
    products_df = version.table("product").select(
        "product_id", "price", "update_counter"
    )
    assert collect_sorted_rows(products_df) == [(4, 165.0, 7), (10, 2.0, 1)]
    assert read_report_jsonl(version, "top_updated") == [[["lamp", 7], ["soap", 1]]]


def test_car_append_is_atomic_and_idempotent(adopt, monkeypatch):
    store, load_batch = adopt("cars_job")

    def get_row_counts():
        return [store.current().table(name).count() for name in cars.TABLES]

    def simulate_failure(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(cars, "write_reports", simulate_failure)
        assert load_batch(CAR_FILES) == 1
    assert get_row_counts() == [2, 1, 1, 2, 2]
    assert load_batch(CAR_FILES) == load_batch(CAR_FILES) == 0
    assert get_row_counts() == [3, 3, 2, 3, 3]

    version = store.current()
    models_df = version.table("model").select("maker_id", "model_name")
    assert collect_sorted_rows(models_df) == [(3, "New"), (7, "Old"), (8, "First")]
    assert collect_sorted_rows(version.table("model_quarantine").select("reason")) == [
        ("bad_number",)
    ]
    assert collect_sorted_rows(version.table("spec_quarantine").select("reason")) == [
        ("field_count",)
    ]
    assert [car["car_id"] for car in read_report_jsonl(version, "top_priced")[0]] == [
        9,
        5,
    ]
    combined_maker_row = {"Manufacturer": "Ace", "Average_Sales_in_thousands": 200.0}
    assert combined_maker_row in read_report_jsonl(version, "maker_sales")


def test_adopt_rejects_non_empty_store(adopt, tmp_path, capsys):
    store, _ = adopt("book_sales_job")
    assert cli.main(["adopt", str(tmp_path), str(tmp_path / "out")]) == 1
    assert (
        "holds tables already" in capsys.readouterr().err
        and store.current().number == 1
    )
