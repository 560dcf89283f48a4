"""Publish the standard reports on existing tables, each as a single JSON document.

Intended for consumers that parse a whole report at once and expect the suppliers' field names.
All nineteen reports are published in one version, so they always reflect the same data.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyshed.jobs.reporting import Style, format_report
from tallyshed.operators.reports import statistics
from tallyshed.plans import books, cars, changes, products, sales, songs
from tallyshed.sinks.store import Draft
from tallyshed.sources.tables import read_table, read_tables
from tallyshed.workspace import run_concurrently, materialize

STYLE = Style(delivered_names=True, arrays=True)

# Maps document name to (name of the standard report format, report data).
Documents = dict[str, tuple[str, DataFrame]]


def write_documents(draft: Draft, data_dir: str) -> None:
    """Rebuild all documents from the tables in `data_dir`, applying the product change log."""

    def write_document(name: str, report_name: str, df: DataFrame) -> None:
        draft.write(reports={name: format_report(report_name, df, STYLE)})

    def build_and_write(builder: Callable[[SparkSession, str], Documents]) -> None:
        documents = builder(draft.spark, data_dir)
        run_concurrently(
            draft.spark,
            (partial(write_document, name, *documents[name]) for name in documents),
        )

    builders = (
        _build_book_documents,
        _build_song_documents,
        _build_product_documents,
        _build_car_documents,
    )
    run_concurrently(
        draft.spark, (partial(build_and_write, builder) for builder in builders)
    )


def _build_book_documents(spark: SparkSession, data_dir: str) -> Documents:
    books_df, sales_df = read_tables(spark, data_dir, "books", "book_sales")
    well_rated_df = books.top_viewed(books_df, rated_above=books.WELL_RATED_THRESHOLD)
    return {
        "books_top_viewed": ("top_viewed", books.top_viewed(books_df)),
        "books_top_viewed_well_rated": ("well_rated", well_rated_df),
        "book_prices_and_places": (
            "listing",
            sales.join_prices_and_places(books_df, sales_df),
        ),
        "genre_price_and_sales": (
            "genre_prices",
            sales.compute_average_prices(books_df, sales_df),
        ),
        "cheapest_and_dearest_book": (
            "price_extremes",
            sales.price_extremes(books_df, sales_df),
        ),
    }


def _build_song_documents(spark: SparkSession, data_dir: str) -> Documents:
    songs_df = read_table(spark, data_dir, "songs")
    earliest_df = songs.get_first_n(
        songs_df, "release_year", songs.EARLIEST_LIMIT, songs.RECENT_PREDICATE
    )
    return {
        "songs_shortest": (
            "first_songs",
            songs.get_first_n(songs_df, "duration_ms", songs.SHORTEST_LIMIT),
        ),
        "songs_tempo_stats": ("song_stats", statistics(songs_df, "tempo")),
        "songs_genre_frequency": (
            "category_frequency",
            songs.category_frequency(songs_df, "genre"),
        ),
        "songs_earliest_after_2000": ("first_matching_songs", earliest_df),
    }


def _build_product_documents(spark: SparkSession, data_dir: str) -> Documents:
    initial_df, changes_df = read_tables(spark, data_dir, "products", "product_changes")
    report_cols = (
        "product_id",
        "product_name",
        "price",
        "quantity",
        "category",
        "update_counter",
    )
    # Materialize so the change log is applied only once for all four reports.
    products_df = materialize(
        changes.apply_changes(initial_df, changes_df).select(*report_cols), "stock"
    )
    price_stats_df, quantity_stats_df = (
        products.compute_category_stats(products_df, column)
        for column in ("price", "quantity")
    )
    return {
        "products_top_updated": ("top_updated", products.top_updated(products_df)),
        "products_price_by_category": ("price_by_category", price_stats_df),
        "products_quantity_by_category": ("quantity_by_category", quantity_stats_df),
        "products_dear_low_stock": (
            "dear_low_stock",
            products.dear_low_stock(products_df),
        ),
    }


def _build_car_documents(spark: SparkSession, data_dir: str) -> Documents:
    makers_df, models_df, specs_df = read_tables(
        spark, data_dir, "car_makers", "car_models", "car_specs"
    )
    spec_tables = cars.split_specs(specs_df)
    return {
        "cars_best_sellers": ("best_sellers", cars.best_sellers(models_df)),
        "cars_top_priced": ("top_priced", cars.top_priced(spec_tables["detail"])),
        "cars_count_by_type": (
            "type_counts",
            cars.count_by_type(spec_tables["detail"]),
        ),
        "maker_average_sales": (
            "maker_sales",
            cars.maker_average(makers_df, models_df),
        ),
        "cars_largest_engine": (
            "largest_engine",
            cars.largest_engine(spec_tables["detail"]),
        ),
        "cars_long_bodies": ("long_bodies", cars.long_bodies(spec_tables["dimension"])),
    }
