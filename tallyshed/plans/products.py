"""Reports on a product table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, lit, when, zeroifnull

from tallyshed.operators.reports import statistics, top_k

# Default limit and thresholds for the standard reports.
TOP_UPDATED_LIMIT = 10
HIGH_PRICE_THRESHOLD = 50000
LOW_STOCK_THRESHOLD = 50


def top_updated(products: DataFrame, limit: int = TOP_UPDATED_LIMIT) -> DataFrame:
    """Return the products with the highest `update_counter`, breaking ties by lowest id."""
    counters = products.select("product_id", "product_name", "update_counter")
    return top_k(
        counters, "update_counter", limit, descending=True, ties=["product_id"]
    )


def compute_category_stats(products: DataFrame, column: str) -> DataFrame:
    """Compute the sum, min, max and mean of a column, and the product count, per category."""
    stats = statistics(products, column, column, by={"category": "category"})
    return stats.withColumnRenamed("row_count", "product_count")


def dear_low_stock(
    products: DataFrame,
    price_threshold: float = HIGH_PRICE_THRESHOLD,
    stock_threshold: int = LOW_STOCK_THRESHOLD,
) -> DataFrame:
    """Return the products strictly above the price threshold and below the stock threshold."""
    filtered = products.filter(
        (col("price") > price_threshold) & (col("quantity") < stock_threshold)
    )
    return filtered.select("product_id", "product_name", "price", "quantity")


def compute_inventory_value(products: DataFrame) -> DataFrame:
    """Compute the value of sellable stock per category and city, per category, and in total."""
    is_sellable = col("is_available") & (col("price") > 0) & (col("quantity") > 0)
    city_totals = (
        products.filter(is_sellable)
        .groupBy("category", "from_city")
        .agg(
            count("*").alias("product_count"),
            F.sum("quantity").alias("units"),
            F.sum(col("price") * col("quantity")).alias("stock_value"),
        )
    )
    sums = [zeroifnull(F.sum(name)).alias(name) for name in city_totals.columns[2:]]
    grain = (
        when(grouping("from_city") == 0, "city").otherwise("category").alias("grain")
    )
    grouping_sets = [["category", "from_city"], ["category"]]
    subtotals = city_totals.groupingSets(grouping_sets, "category", "from_city").agg(
        grain, *sums
    )
    # A rollup of empty input has no grand total row, so aggregate the total separately.
    grand_total = city_totals.agg(lit("total").alias("grain"), *sums)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "grain", *city_totals.columns
    )
