"""Format the standard reports as JSON and publish them."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tallyshed.sinks.json_shapes import (
    to_labelled_json,
    to_json_object,
    to_json_tuple,
    json_array,
    json_lines,
    json_long_array,
    json_unordered_array,
)
from tallyshed.sinks.store import Draft
from tallyshed.sources.feeds import BOOKS, CAR_MODELS, CAR_SPECS, SONGS
from tallyshed.workspace import run_concurrently

Formatter = Callable[[DataFrame], DataFrame]

# Map column names to the labels that downstream consumers expect.
LISTING_LABELS = {"title": "Книга", "price": "Цена", "place": "Место продажи"}
GENRE_LABELS = {
    "genre": "Категория",
    "avg_price": "Средняя цена",
    "sale_count": "Количество продаж",
}
EXTREME_LABELS = {"cheapest": "Самая дешевая книга", "dearest": "Самая дорогая книга"}
STATISTIC_LABELS = {
    "total": "Сумма",
    "min": "Минимум",
    "max": "Максимум",
    "avg": "Среднее",
}
TYPE_COUNT_LABELS = {"car_count": "Count", "vehicle_type": "Vehicle_type"}
MAKER_LABELS = {
    "maker_name": "Manufacturer",
    "avg_sales_in_thousands": "Average_Sales_in_thousands",
}
SOURCE_FIELD_NAMES = {
    "song_id": "id",
    "maker_id": "Manufacturer_id",
    "car_id": "Car_id",
} | {
    field.column: field.key
    for feed in (BOOKS, SONGS, CAR_MODELS, CAR_SPECS)
    for field in feed.fields
}


@dataclass(frozen=True)
class Style:
    """Report formatting options, persisted under the `style` key of the store's `facts`."""

    delivered_names: bool = False
    """Use source field names in row-level reports and write booleans as 0 or 1."""
    arrays: bool = False
    """Write a single JSON array instead of JSON Lines."""


def _make_labelled_formatter(labels: Mapping[str, str]) -> Formatter:
    return lambda rows: json_lines(rows, to_labelled_json(labels))


def _make_tuple_formatter(*columns: str) -> Formatter:
    return lambda rows: json_lines(rows, to_json_tuple(*(columns or rows.columns)))


def _format_statistics(rows: DataFrame) -> DataFrame:
    labels = {name: STATISTIC_LABELS[name.partition("_")[0]] for name in rows.columns}
    return json_lines(rows, to_labelled_json(labels))


def _format_extremes(rows: DataFrame) -> DataFrame:
    struct_cols = (
        struct(
            col(f"{prefix}_title").alias(label),
            col(f"{prefix}_price").alias(LISTING_LABELS["price"]),
        ).alias(label)
        for prefix, label in EXTREME_LABELS.items()
    )
    return json_lines(rows, to_json_object(*struct_cols))


FORMATTERS: dict[str, Formatter] = {
    "top_viewed": json_array,
    "well_rated": json_array,
    "rating_stats": json_lines,
    "genre_frequency": json_long_array,
    "listing": _make_labelled_formatter(LISTING_LABELS),
    "genre_prices": _make_labelled_formatter(GENRE_LABELS),
    "price_extremes": _format_extremes,
    "first_songs": json_array,
    "first_matching_songs": json_array,
    "song_stats": _format_statistics,
    "song_frequency": json_long_array,
    "category_frequency": json_lines,
    "top_updated": lambda rows: json_array(
        rows, to_json_tuple("product_name", "update_counter")
    ),
    "price_by_category": _make_tuple_formatter(),
    "quantity_by_category": _make_tuple_formatter(),
    "dear_low_stock": _make_tuple_formatter("product_name", "price", "quantity"),
    "best_sellers": json_lines,
    "top_priced": json_array,
    "type_counts": _make_labelled_formatter(TYPE_COUNT_LABELS),
    "maker_sales": _make_labelled_formatter(MAKER_LABELS),
    "largest_engine": json_lines,
    "long_bodies": json_lines,
}
# `delivered_names` applies to row-level reports; `arrays` to variable-length JSON Lines reports.
_ROW_LEVEL_REPORTS = {
    *("top_viewed", "well_rated", "first_songs", "first_matching_songs"),
    *("best_sellers", "top_priced", "largest_engine", "long_bodies"),
}
_JSON_LINES_REPORTS = {
    *("listing", "genre_prices", "category_frequency"),
    *("price_by_category", "quantity_by_category", "dear_low_stock"),
    *("best_sellers", "type_counts", "maker_sales", "largest_engine", "long_bodies"),
}


def format_report(name: str, rows: DataFrame, style: Style) -> DataFrame:
    """Format a standard report as lines of JSON text in the given style."""
    if style.delivered_names and name in _ROW_LEVEL_REPORTS:
        bool_casts = {
            column: col(column).cast("int")
            for column, dtype in rows.dtypes
            if dtype == "boolean"
        }
        rows = rows.withColumns(bool_casts).withColumnsRenamed(SOURCE_FIELD_NAMES)
    lines_df = FORMATTERS[name](rows)
    return (
        json_unordered_array(lines_df)
        if style.arrays and name in _JSON_LINES_REPORTS
        else lines_df
    )


def format_report_for_store(draft: Draft, name: str, rows: DataFrame) -> DataFrame:
    """Format a standard report using the store's configured style."""
    return format_report(name, rows, Style(**draft.facts.get("style", {})))


def write_reports(draft: Draft, **results: DataFrame) -> None:
    """Write each result to a table, then build its JSON report from it to avoid recomputation."""

    def write_report(name: str, rows: DataFrame) -> None:
        draft.write(replace={name: rows})
        draft.write(
            reports={name: format_report_for_store(draft, name, draft.table(name))}
        )

    run_concurrently(
        draft.spark, (partial(write_report, *result) for result in results.items())
    )
