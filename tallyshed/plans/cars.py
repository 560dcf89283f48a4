"""Car data normalisation and reports on the resulting tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    equal_null,
    isnotnull,
    isnull,
    lit,
    try_divide,
)

from tallyshed.operators.dimensions import join_dimension, split_table
from tallyshed.operators.reports import frequency, rows_at_max, top_k, top_k_per_group

# Row limit and thresholds for the standard reports.
TOP_PRICED_LIMIT = 5
BEST_SELLER_THRESHOLD = 200
LONG_BODY_THRESHOLD = 180

# Columns of each narrow specification table, and those that must be non-null in `detail`.
SPEC_TABLES = {
    "detail": ("vehicle_type", "price_in_thousands", "engine_size", "horsepower"),
    "dimension": ("wheelbase", "body_width", "body_length", "curb_weight"),
    "performance": (
        "fuel_capacity",
        "fuel_efficiency",
        "latest_launch",
        "power_perf_factor",
    ),
}
REQUIRED_COLUMNS = {"detail": ("price_in_thousands", "engine_size")}


def split_specs(specs_df: DataFrame) -> dict[str, DataFrame]:
    """Split specifications into detail, dimension and performance tables keyed by `car_id`."""
    typed_df = specs_df.withColumn("horsepower", col("horsepower").cast("double"))
    return split_table(typed_df, "car_id", SPEC_TABLES, REQUIRED_COLUMNS)


def rejoin_specs(
    detail_df: DataFrame, dimension_df: DataFrame, performance_df: DataFrame
) -> DataFrame:
    """Denormalise the specification tables, with `in_details` flagging cars with a detail row."""
    flagged_df = detail_df.withColumn("in_details", lit(True))
    wide_df = dimension_df.join(performance_df, "car_id").join(
        flagged_df, "car_id", "left"
    )
    columns = (name for names in SPEC_TABLES.values() for name in names)
    return wide_df.fillna({"in_details": False}).select(
        "car_id", "in_details", *columns
    )


def best_sellers(
    models_df: DataFrame, threshold: float = BEST_SELLER_THRESHOLD
) -> DataFrame:
    """Return models with sales strictly above `threshold`, in thousands of units."""
    return models_df.filter(col("sales_in_thousands") > threshold)


def top_priced(detail_df: DataFrame, limit: int = TOP_PRICED_LIMIT) -> DataFrame:
    """Return the most expensive cars, breaking ties by lowest `car_id`."""
    return top_k(
        detail_df, "price_in_thousands", limit, descending=True, ties=["car_id"]
    )


def count_by_type(detail_df: DataFrame) -> DataFrame:
    """Count cars per vehicle type."""
    counts_df = frequency(detail_df, "vehicle_type", "vehicle_type")
    return counts_df.select(col("frequency").alias("car_count"), "vehicle_type")


def largest_engine(detail_df: DataFrame) -> DataFrame:
    """Return all cars tied for the largest engine size."""
    return rows_at_max(detail_df, "engine_size")


def long_bodies(
    dimension_df: DataFrame, threshold: float = LONG_BODY_THRESHOLD
) -> DataFrame:
    """Return cars with a body length strictly above `threshold`, in inches."""
    return dimension_df.filter(col("body_length") > threshold)


def maker_average(
    makers_df: DataFrame, models_df: DataFrame, column: str = "sales_in_thousands"
) -> DataFrame:
    """Average a model column per maker name, combining ids that share a name.

    Models are pre-aggregated by maker id, so both sides of the join have one row per maker.
    """
    totals_df = models_df.groupBy("maker_id").agg(
        F.sum(column).alias("sum"), count(column).alias("size")
    )
    mean = try_divide(F.sum("sum"), F.sum("size")).alias(f"avg_{column}")
    return totals_df.join(makers_df, "maker_id").groupBy("maker_name").agg(mean)


def maker_top_models(
    makers_df: DataFrame, models_df: DataFrame, limit: int = 5
) -> DataFrame:
    """Return each maker's best-selling models, with their share of the maker's unit sales."""
    units = F.round(col("sales_in_thousands") * 1000).cast("bigint").alias("units")
    sales_df = models_df.filter(isnotnull("sales_in_thousands")).select(
        "maker_id", "model_name", units
    )
    matched_df = join_dimension(
        sales_df, makers_df.withColumn("known", lit(True)), "maker_id"
    ).filter("known")

    model_totals = matched_df.groupBy("maker_name", "model_name").agg(
        F.sum("units").alias("units")
    )
    maker_totals = model_totals.groupBy(col("maker_name").alias("maker")).agg(
        F.sum("units").alias("all")
    )
    top_df = top_k_per_group(
        model_totals, "maker_name", [desc("units"), "model_name"], limit
    )
    share = try_divide("units", "all").alias("maker_share")
    return top_df.join(maker_totals, equal_null("maker_name", "maker")).select(
        "maker_name", "rank_no", "model_name", "units", share
    )


def unmatched_maker_sales(makers_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Return model counts and sales for maker ids missing from `makers_df`, including null."""
    total_sales = F.sum("sales_in_thousands").alias("sales_in_thousands")
    totals_df = models_df.groupBy("maker_id").agg(
        count("*").alias("model_count"), total_sales
    )
    maker_ids = makers_df.select("maker_id", lit(True).alias("known"))
    return (
        totals_df.join(maker_ids, "maker_id", "left")
        .filter(isnull("known"))
        .drop("known")
    )
