"""Product reports, before and after applying the change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyshed.jobs import products as jobs
from tallyshed.operators import reports
from tallyshed.plans import products as plans
from tallyshed.plans.changes import apply_changes, apply_non_price_changes
from tallyshed.queries.support import create_store, publish, publish_report
from tallyshed.sinks.json_shapes import parse_tuples
from tallyshed.sources.tables import read_table, read_tables


def products_top_updated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most updated products after applying the log and write them as JSON."""
    products_df = apply_non_price_changes(*_read_products_and_log(spark, data_dir))
    return publish_report("top_updated", plans.top_updated(products_df))


def products_price_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics by category after applying the log and write them as JSON."""
    products_df = apply_changes(*_read_products_and_log(spark, data_dir))
    return publish_report(
        "price_by_category", plans.compute_category_stats(products_df, "price")
    )


def products_quantity_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock statistics by category after applying the log and write them as JSON."""
    products_df = apply_non_price_changes(*_read_products_and_log(spark, data_dir))
    return publish_report(
        "quantity_by_category", plans.compute_category_stats(products_df, "quantity")
    )


def products_dear_low_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expensive, low-stock products after applying the log and write them as JSON."""
    products_df = apply_changes(*_read_products_and_log(spark, data_dir))
    return publish_report("dear_low_stock", plans.dear_low_stock(products_df))


def inventory_value_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the log and roll up available stock value by category and city, with subtotals."""
    return plans.compute_inventory_value(
        apply_changes(*_read_products_and_log(spark, data_dir))
    )


def products_tuple_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all products as positional JSON arrays, then read back and parse the output."""
    products_df = read_table(spark, data_dir, "products")
    lines_df = publish(create_store(spark), jobs.export_products, products_df).report(
        "product_export"
    )
    parsed_df = parse_tuples(lines_df, products_df.select(*jobs.EXPORT_COLUMNS).schema)
    return parsed_df.withColumnRenamed("value", "json_text")


def filter_conjunction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expensive, low-stock products before any changes are applied."""
    return plans.dear_low_stock(read_table(spark, data_dir, "products"))


def group_stats_real(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price statistics by category before any changes are applied."""
    return plans.compute_category_stats(
        read_table(spark, data_dir, "products"), "price"
    )


def group_stats_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock statistics by category before any changes; only the mean is a float."""
    return plans.compute_category_stats(
        read_table(spark, data_dir, "products"), "quantity"
    )


def group_count(
    spark: SparkSession, data_dir: str, column: str = "from_city"
) -> DataFrame:
    """Count products grouped by `column` (city of origin by default)."""
    counts_df = reports.frequency(
        read_table(spark, data_dir, "products"), column, column
    )
    return counts_df.select(col("frequency").alias("product_count"), column)


def top_k_desc(
    spark: SparkSession, data_dir: str, by: str = "view_count", limit: int = 76
) -> DataFrame:
    """Return the top `limit` products in descending order of `by` (view count by default)."""
    products_df = read_table(spark, data_dir, "products")
    return reports.top_k(products_df, by, limit, descending=True, ties=["product_id"])


def filtered_top_k_desc(
    spark: SparkSession, data_dir: str, by: str = "view_count", limit: int = 76
) -> DataFrame:
    """Return the top unavailable products (most viewed by default) to prioritise restocking."""
    unavailable_df = read_table(spark, data_dir, "products").filter(
        ~col("is_available")
    )
    return reports.top_k(
        unavailable_df, by, limit, descending=True, ties=["product_id"]
    )


def top_updated(
    spark: SparkSession, data_dir: str, limit: int = plans.TOP_UPDATED_LIMIT
) -> DataFrame:
    """Return the most updated products, with all columns, after applying the log."""
    products_df = apply_changes(*_read_products_and_log(spark, data_dir))
    return reports.top_k(
        products_df, "update_counter", limit, descending=True, ties=["product_id"]
    )


def _read_products_and_log(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "products", "product_changes")
