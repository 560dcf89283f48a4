"""Read the stored Parquet tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

ARCHIVE_SCHEMA = "file_id bigint, file_name string, file_kind string, payload binary"
SALES_SCHEMA = "title string, price bigint, place string, sale_date string"

SCHEMAS = {
    "book_files": ARCHIVE_SCHEMA,
    "song_files": ARCHIVE_SCHEMA,
    "product_files": ARCHIVE_SCHEMA,
    "car_files": ARCHIVE_SCHEMA,
    "books": (
        "title string, author string, genre string, page_count bigint, published_year bigint,"
        " isbn string, rating double, view_count bigint"
    ),
    "book_sales": SALES_SCHEMA,
    "shop_sales": SALES_SCHEMA,
    "songs": (
        "song_id bigint, artist string, song string, duration_ms bigint, release_year bigint,"
        " tempo double, genre string, instrumentalness double, is_explicit boolean, loudness double"
    ),
    "products": (
        "product_id bigint, product_name string, price double, quantity bigint, category string,"
        " from_city string, is_available boolean, view_count bigint, update_counter bigint"
    ),
    "product_changes": "seq bigint, product_name string, change_method string, param string",
    "car_makers": "maker_id bigint, maker_name string",
    "car_models": (
        "maker_id bigint, model_name string, sales_in_thousands double, year_resale_value double"
    ),
    "car_specs": (
        "car_id bigint, vehicle_type string, price_in_thousands double, engine_size double,"
        " horsepower bigint, wheelbase double, body_width double, body_length double,"
        " curb_weight double, fuel_capacity double, fuel_efficiency double, latest_launch date,"
        " power_perf_factor double"
    ),
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple tables from `data_dir` and return them in the given order."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]
