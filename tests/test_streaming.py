"""Test streaming queries for per-batch correctness, late data and recovery from simulated crashes."""

import random
import re
from collections import defaultdict
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyshed import paths
from tallyshed.sinks.store import Version
from tallyshed.streaming import products, sales, songs
from tests import sequential
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import (
    SCHEMAS,
    make_archive_rows,
    make_arrow_table,
    make_zeroed_price_case,
    make_df,
    make_random_change_log,
    make_random_products,
)


class Inbox:
    """A Parquet input directory used as the streaming source for one table."""

    def __init__(self, spark, folder, table_name):
        folder.mkdir()
        self.folder = folder
        self.table = table_name
        self.files = 0
        self.stream = spark.readStream.schema(SCHEMAS[table_name]).parquet(str(folder))

    def deliver(self, rows, start_query):
        self.files += 1
        pq.write_table(
            make_arrow_table(self.table, rows), self.folder / f"{self.files}.parquet"
        )
        start_query(self.stream).awaitTermination()


@pytest.fixture
def inbox(spark, tmp_path):
    return partial(Inbox, spark, tmp_path / "inbox")


@pytest.fixture(params=["before publishing", "after publishing"])
def deliver_with_crash(request, monkeypatch):
    """Deliver rows to a query, crash it just before or after publishing, then restart it."""
    original_move = paths.move

    def failing_move(*args):
        if request.param == "after publishing":
            original_move(*args)
        raise OSError("power cut")

    def deliver(source, rows, start_query):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power"
        ):
            patch.setattr(paths, "move", failing_move)
            source.deliver(rows, start_query)
        start_query(source.stream).awaitTermination()

    return deliver


@pytest.fixture
def parts_read(monkeypatch):
    """Record, per table, the partitions whose files are passed to Spark as input."""
    original_table = Version.table
    partitions_by_table = defaultdict(set)

    def table_spy(version, table_name, *args):
        df = original_table(version, table_name, *args)
        for partition in re.findall(r"table_part=(\d+)", " ".join(df.inputFiles())):
            partitions_by_table[table_name].add(int(partition))
        return df

    monkeypatch.setattr(Version, "table", table_spy)
    return partitions_by_table


def test_products_match_sequential_replay_after_each_batch_with_late_changes(
    spark, store, inbox
):
    rng = random.Random(8)
    product_rows = make_random_products(rng, 40)
    change_log = sorted(make_random_change_log(rng, 600))
    late_changes = change_log[3:400:17]
    on_time_changes = [change for change in change_log if change not in late_changes]
    initial_df = make_df(spark, "products", product_rows)
    start_query = partial(
        products.apply_changes, products=initial_df, store=store, bits=4
    )

    source = inbox("product_changes")
    delivered_changes = []
    for batch in (
        on_time_changes[:250],
        on_time_changes[250:] + late_changes[:5],
        late_changes[5:],
    ):
        source.deliver(batch, start_query)
        delivered_changes += batch
        assert_rows_equal(
            store.current().table("product"),
            sequential.replay_change_log(product_rows, delivered_changes),
        )


def test_apply_changes_recovers_from_crash(spark, store, inbox, deliver_with_crash):
    initial_df = make_df(
        spark, "products", [(1, "lamp", 100.0, 1, None, None, True, 0, 0)]
    )
    start_query = partial(products.apply_changes, products=initial_df, store=store)
    source = inbox("product_changes")
    source.deliver([(2, "lamp", "price_percent", "0.5")], start_query)
    deliver_with_crash(
        source,
        [(1, "lamp", "price_abs", "10"), (3, "lamp", "price_abs", "?")],
        start_query,
    )

    read_table = store.current().table
    assert collect_sorted_rows(
        read_table("product").select("price", "update_counter")
    ) == [(165.0, 2)]
    assert collect_sorted_rows(read_table("change_quarantine").select("seq")) == [(3,)]


def test_top_updated_reranks_after_updates_and_removals(spark, store, inbox):
    product_rows = [(n, f"p{n}", 1.0, 1, None, None, True, 0, n) for n in range(1, 14)]
    initial_df = make_df(spark, "products", product_rows)
    start_query = partial(products.report_top_updated, products=initial_df, store=store)
    batches = [
        [(seq, "p1", "available", "true") for seq in range(3)],
        [(seq, "p1", "quantity_add", "") for seq in range(10, 30)],
        [
            (5, "p13", "remove", None),
            (6, "p3", "remove", None),
            (7, "p12", "remove", None),
        ],
    ]
    source = inbox("product_changes")
    delivered_changes = []
    for batch in batches:
        source.deliver(batch, start_query)
        delivered_changes += batch
        top_rows = sorted(
            sequential.replay_change_log(product_rows, delivered_changes),
            key=lambda row: (-row[-1], row[0]),
        )[:10]
        expected = [(rank, *row[:2], row[-1]) for rank, row in enumerate(top_rows, 1)]
        assert collect_sorted_rows(store.current().table("top_updated")) == expected


def test_load_songs_recovers_from_crash(store, inbox, deliver_with_crash):
    first_row, *remaining_rows = make_archive_rows(
        ("blocks", "song::a"), ("blocks", "song::b"), ("msgpack", b"")
    )
    source = inbox("song_files")
    start_query = partial(songs.load_songs, store=store)
    source.deliver([first_row], start_query)
    deliver_with_crash(source, remaining_rows, start_query)
    assert collect_sorted_rows(store.current().table("song").select("song")) == [
        ("a",),
        ("b",),
    ]
    assert collect_sorted_rows(
        store.current().table("song_quarantine").select("file_id")
    ) == [(3,)]


def test_genre_price_report_recovers_from_crash(
    spark, store, inbox, deliver_with_crash
):
    books_df = make_df(spark, "title string, genre string", [("a", "saga")] * 2)
    source = inbox("book_sales")
    start_query = partial(sales.report_genre_prices, books=books_df, store=store)
    source.deliver([("a", 10, None, None)], start_query)
    deliver_with_crash(
        source, [("a", 30, None, None), ("b", 5, None, None)], start_query
    )
    report_df = store.current().table("genre_prices")
    assert collect_sorted_rows(
        report_df.select("genre", "sale_count", "avg_price")
    ) == [("saga", 4, 20.0)]


def test_sale_arriving_years_late_updates_daily_revenue_despite_crash(
    store, inbox, deliver_with_crash
):
    source = inbox("book_sales")
    start_query = partial(sales.tally_daily_takings, store=store)
    source.deliver(
        [("a", 1, None, "1/5/2021"), ("a", None, "web", "1/5/2023")], start_query
    )
    deliver_with_crash(source, [("a", 10, None, "01/05/2021")], start_query)
    source.deliver([("a", 100, None, "1/05/2021")], start_query)
    revenue_df = store.current().table("daily_takings")
    assert collect_sorted_rows(revenue_df.drop("sale_day")) == [
        (None, 3, 111),
        ("web", 1, None),
    ]


def test_undated_sales_are_quarantined_once(spark, tmp_path, inbox):
    source = inbox("book_sales")
    start_query = partial(sales.quarantine_undated, folder=str(tmp_path))
    source.deliver(
        [("a", 1, "web", "1/5/2021"), ("b", 1, "web", "2/30/2021")], start_query
    )
    source.deliver([("c", 1, "web", None)], start_query)
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/sales").select("title")
    ) == [("b",), ("c",)]


def test_late_change_reduces_price_to_exactly_zero(spark, store, inbox):
    product_rows, change_log = make_zeroed_price_case()
    start_query = partial(
        products.apply_changes,
        products=make_df(spark, "products", product_rows),
        store=store,
    )
    source = inbox("product_changes")
    for method in ("price_percent", "price_abs"):
        source.deliver(
            [change for change in change_log if change[2] == method], start_query
        )
    assert (
        collect_sorted_rows(store.current().table("product").select("price"))
        == [(0.0,)] * 4
    )


@pytest.mark.parametrize(
    "job, state",
    [
        (
            partial(products.apply_changes, bits=5),
            ["journal", "block_effect", "product"],
        ),
        (products.report_top_updated, ["tally", "product"]),
    ],
)
def test_single_late_change_reads_one_partition_per_state_table(
    spark, store, inbox, parts_read, job, state
):
    product_rows = [(n, f"p{n}", 1.0, 1, None, None, True, 0, 0) for n in range(40)]
    start_query = partial(
        job, products=make_df(spark, "products", product_rows), store=store, buckets=4
    )
    source = inbox("product_changes")
    source.deliver(
        [(2 * n, f"p{n % 40}", "price_abs", "1") for n in range(100)], start_query
    )
    assert len(parts_read["product"]) == 4

    parts_read.clear()
    source.deliver([(33, "p7", "price_percent", "1")], start_query)
    assert {
        name: len(partitions) for name, partitions in parts_read.items()
    } == dict.fromkeys(state, 1)


def test_single_sale_reads_one_catalogue_bucket(spark, store, inbox, parts_read):
    books_df = make_df(
        spark, "title string, genre string", [(f"t{n}", "saga") for n in range(40)]
    )
    start_query = partial(
        sales.report_genre_prices, books=books_df, store=store, buckets=4
    )
    inbox("book_sales").deliver([("t7", 10, None, None)], start_query)
    assert len(parts_read["edition"]) == 1


def test_state_partitions_are_configured_without_modifying_caller_session(
    spark, store, inbox, monkeypatch
):
    monkeypatch.setattr(spark.conf, "set", None)
    start_query = partial(sales.tally_daily_takings, store=store, state_partitions=3)
    inbox("book_sales").deliver([("a", 1, None, "1/5/2021")], start_query)
    state_dirs = paths.list_folder(spark, f"{store.root}/checkpoint/state/0")
    assert sorted(filter(str.isdigit, state_dirs)) == ["0", "1", "2"]
