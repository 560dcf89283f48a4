"""Queries that write tables to a store or export them as JSON, then read the output back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline, struct

from tallyshed.jobs.products import create_products
from tallyshed.operators.reports import statistics
from tallyshed.plans.cars import split_specs
from tallyshed.queries.support import (
    read_archived_delivery,
    create_store,
    publish,
    publish_table,
)
from tallyshed.sinks.json_shapes import (
    to_json_object,
    to_json_tuple,
    json_lines,
    parse_tuples,
)
from tallyshed.sinks.store import Draft
from tallyshed.sources.feeds import BOOKS
from tallyshed.sources.loading import load
from tallyshed.sources.tables import read_table


def create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a product table from the stored products, with `update_counter` defaulting to 0."""
    store = create_store(spark)
    publish(store, create_products)
    products = read_table(spark, data_dir, "products").drop("update_counter")
    return publish(store, Draft.write, append={"product": products}).table("product")


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the schema and rows of a wide car specification table with the car details."""
    store = create_store(spark)
    wide_specs = publish_table(store, "car", read_table(spark, data_dir, "car_specs"))
    return publish_table(store, "car", split_specs(wide_specs)["detail"])


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivered books to a copy of the catalogue without deduplicating."""
    store = create_store(spark)
    publish_table(store, "book", read_table(spark, data_dir, "books"))
    load_result = load(read_archived_delivery(spark, data_dir, "book_files"), BOOKS)
    tables = {"book": load_result.accepted, "book_quarantine": load_result.rejected}
    return publish(store, Draft.write, append=tables).table("book")


def write_json_records(
    spark: SparkSession, data_dir: str, table: str = "books"
) -> DataFrame:
    """Export a table as one JSON object per row, preserving nulls, and parse the export."""
    df = read_table(spark, data_dir, table)
    return _publish_export(json_lines(df)).select(
        inline(array(from_json("value", df.schema)))
    )


def write_json_tuples(
    spark: SparkSession, data_dir: str, table: str = "car_specs"
) -> DataFrame:
    """Export a table as one positional JSON array per row, and parse the export."""
    df = read_table(spark, data_dir, table)
    lines = _publish_export(json_lines(df, to_json_tuple(*df.columns)))
    return parse_tuples(lines, df.schema).drop("value")


def write_json_object(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export book page count statistics as one nested JSON object, and parse the export."""
    stats = statistics(read_table(spark, data_dir, "books"), "page_count", "pages")
    nested_stats = stats.select(struct("*").alias("pages"))
    lines = _publish_export(json_lines(nested_stats, to_json_object("pages")))
    return lines.withColumn("report", from_json("value", nested_stats.schema)).select(
        "report.pages.*"
    )


def _publish_export(lines: DataFrame) -> DataFrame:
    store = create_store(lines.sparkSession)
    return publish(store, Draft.write, reports={"export": lines}).report("export")
