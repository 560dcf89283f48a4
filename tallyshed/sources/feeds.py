"""Supplier feed definitions: file kinds, field names, types and defaults."""

from dataclasses import dataclass, replace

from tallyshed.functions.parse import (
    exactly_true,
    integer,
    real,
    true_in_any_case,
    us_date,
)
from tallyshed.operators.conform import Field


@dataclass(frozen=True)
class Feed:
    """The schema and source file formats of one record type.

    Attributes:
        kinds: the file kinds to read.
        fields: the field definitions, in the order used by positional formats.
        others: the kinds read by another feed of the same delivery. A file whose kind is in
            neither `kinds` nor `others` is reported as unreadable.
        required_columns: if given, CSV columns are matched by header name, and a file missing any
            of these is unreadable. Otherwise they are matched by position, skipping the header.
        delimiter: the CSV field delimiter.
        separator: the field separator for `lines` records.
        first_kind: files of this kind come before all others in load order.
    """

    kinds: tuple[str, ...]
    fields: tuple[Field, ...]
    others: tuple[str, ...] = ()
    required_columns: tuple[str, ...] = ()
    delimiter: str = ","
    separator: str = "  "
    first_kind: str | None = None

    @property
    def columns(self) -> list[str]:
        """The names of the typed columns."""
        return [field.column for field in self.fields]


BOOKS = Feed(
    kinds=("msgpack",),
    others=("pickle",),
    fields=(
        Field("title", "title"),
        Field("author", "author"),
        Field("genre", "genre"),
        Field("pages", "page_count", integer),
        Field("published_year", "published_year", integer),
        Field("isbn", "isbn"),
        Field("rating", "rating", real),
        Field("views", "view_count", integer),
    ),
)

SALES = Feed(
    kinds=("pickle",),
    others=("msgpack",),
    fields=(
        Field("title", "title"),
        Field("price", "price", integer),
        Field("place", "place"),
        Field("date", "sale_date"),
    ),
)

SONGS = Feed(
    kinds=("msgpack", "blocks", "lines"),
    first_kind="msgpack",
    fields=(
        Field("artist", "artist", default=""),
        Field("song", "song", default=""),
        Field("duration_ms", "duration_ms", integer, default=0),
        Field("year", "release_year", integer, default=0),
        Field("tempo", "tempo", real, default=0.0),
        Field("genre", "genre", default=""),
        Field("instrumentalness", "instrumentalness", real, default=0.0),
        Field("explicit", "is_explicit", true_in_any_case),
        Field("loudness", "loudness", real, default=0.0),
    ),
)

PRODUCTS = Feed(
    kinds=("blocks",),
    others=("csv",),
    fields=(
        Field("name", "product_name", default="Unknown"),
        Field("price", "price", real, default=0.0),
        Field("quantity", "quantity", integer, default=0),
        Field("category", "category"),
        Field("fromCity", "from_city", default="Unknown"),
        Field("isAvailable", "is_available", exactly_true),
        Field("views", "view_count", integer, default=0),
    ),
)

CHANGES = Feed(
    kinds=("csv",),
    others=("blocks",),
    required_columns=("name", "method"),
    fields=(
        Field("name", "product_name", default=""),
        Field("method", "change_method", default=""),
        Field("param", "param", default=""),
    ),
)

CAR_MODELS = Feed(
    kinds=("json",),
    others=("csv",),
    fields=(
        Field("Manufacturer", "maker_name"),
        Field("Model", "model_name"),
        Field("Sales_in_thousands", "sales_in_thousands", real, empty_is_null=True),
        Field("__year_resale_value", "year_resale_value", real, empty_is_null=True),
    ),
)

# Read only each model's maker, so a malformed numeric field does not cause it to be rejected.
CAR_MAKERS = replace(CAR_MODELS, fields=CAR_MODELS.fields[:1])

CAR_SPECS = Feed(
    kinds=("csv",),
    others=("json",),
    fields=(
        Field("Vehicle_type", "vehicle_type"),
        Field("Price_in_thousands", "price_in_thousands", real, empty_is_null=True),
        Field("Engine_size", "engine_size", real, empty_is_null=True),
        Field("Horsepower", "horsepower", integer, empty_is_null=True),
        Field("Wheelbase", "wheelbase", real, empty_is_null=True),
        Field("Width", "body_width", real, empty_is_null=True),
        Field("Length", "body_length", real, empty_is_null=True),
        Field("Curb_weight", "curb_weight", real, empty_is_null=True),
        Field("Fuel_capacity", "fuel_capacity", real, empty_is_null=True),
        Field("Fuel_efficiency", "fuel_efficiency", real, empty_is_null=True),
        Field("Latest_Launch", "latest_launch", us_date, empty_is_null=True),
        Field("Power_perf_factor", "power_perf_factor", real, empty_is_null=True),
    ),
)

# The feeds that share each delivery.
DELIVERIES = {
    "book_files": (BOOKS, SALES),
    "song_files": (SONGS,),
    "product_files": (PRODUCTS, CHANGES),
    "car_files": (CAR_MODELS, CAR_SPECS),
}
