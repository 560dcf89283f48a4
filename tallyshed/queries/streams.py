"""Queries that backfill the streaming jobs from the stored tables.

Each table is replayed in batches that include late-arriving rows, and the job is stopped and
resumed between batches. Each query returns the job's final stored output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyshed.queries.support import create_store
from tallyshed.sources.tables import read_table, read_tables
from tallyshed.streaming.products import apply_changes, report_top_updated
from tallyshed.streaming.replay import replay
from tallyshed.streaming.sales import (
    quarantine_undated,
    report_genre_prices,
    tally_daily_takings,
)
from tallyshed.streaming.songs import load_songs


def stream_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of out-of-order changes to the product table."""
    products, change_log = read_tables(spark, data_dir, "products", "product_changes")
    store = create_store(spark)
    replay(change_log, [partial(apply_changes, products=products, store=store)])
    return store.current().table("product")


def stream_top_updated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a ranking of the ten most updated products from the change stream."""
    products, change_log = read_tables(spark, data_dir, "products", "product_changes")
    store = create_store(spark)
    replay(change_log, [partial(report_top_updated, products=products, store=store)])
    return store.current().table("top_updated")


def stream_song_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each song file exactly once as it arrives, quarantining invalid records."""
    store = create_store(spark)
    replay(
        read_table(spark, data_dir, "song_files"), [partial(load_songs, store=store)]
    )
    return store.current().table("song")


def stream_genre_price_and_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the genre price report by joining the sales stream to the static catalogue."""
    books, sales = read_tables(spark, data_dir, "books", "book_sales")
    store = create_store(spark)
    replay(sales, [partial(report_genre_prices, books=books, store=store)])
    report = store.current().table("genre_prices")
    return report.select("genre", "sale_count", "avg_price", "min_price", "max_price")


def stream_daily_place_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily revenue per shop, updating past days when late sales arrive."""
    store = create_store(spark)
    query_starters = [
        partial(tally_daily_takings, store=store),
        partial(quarantine_undated, folder=f"{store.root}/quarantine"),
    ]
    replay(read_table(spark, data_dir, "book_sales"), query_starters)
    return store.current().table("daily_takings")
