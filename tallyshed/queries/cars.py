"""Reporting and normalisation queries for the stored car tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, lit

from tallyshed.jobs import cars as jobs
from tallyshed.operators import dimensions
from tallyshed.operators.numbering import with_row_ids
from tallyshed.operators.reports import relabel
from tallyshed.plans import cars as plans
from tallyshed.queries.support import (
    read_archived_delivery,
    create_store,
    publish,
    publish_report,
)
from tallyshed.sinks.store import Draft
from tallyshed.sources.feeds import CAR_MAKERS
from tallyshed.sources.loading import POSITION_COLUMNS
from tallyshed.sources.records import select_feed_files, read_fields
from tallyshed.sources.tables import read_table, read_tables

# Maps car model columns to the supplier's column names.
SUPPLIER_LABELS = {
    "maker_id": "Manufacturer_id",
    "model_name": "Model",
    "sales_in_thousands": "Sales_in_thousands",
    "year_resale_value": "__year_resale_value",
}


def cars_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return car models with more than 200,000 units sold and write them as JSON."""
    models_df = read_table(spark, data_dir, "car_models")
    return publish_report("best_sellers", plans.best_sellers(models_df))


def cars_top_priced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most expensive cars and write them as a JSON array."""
    return publish_report(
        "top_priced", plans.top_priced(_read_and_split_specs(spark, data_dir)["detail"])
    )


def cars_count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cars with a price and engine size by vehicle type and write the counts as JSON."""
    return publish_report(
        "type_counts",
        plans.count_by_type(_read_and_split_specs(spark, data_dir)["detail"]),
    )


def cars_largest_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all priced cars tied for the largest engine size and write them as JSON."""
    return publish_report(
        "largest_engine",
        plans.largest_engine(_read_and_split_specs(spark, data_dir)["detail"]),
    )


def cars_long_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimensions of cars longer than 180 inches and write them as JSON."""
    return publish_report(
        "long_bodies",
        plans.long_bodies(_read_and_split_specs(spark, data_dir)["dimension"]),
    )


def maker_average_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average model sales by manufacturer name and write the result as JSON."""
    return publish_report(
        "maker_sales", plans.maker_average(*_read_makers_and_models(spark, data_dir))
    )


def maker_top_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manufacturer's five best-selling models with their share of its sales."""
    return plans.maker_top_models(*_read_makers_and_models(spark, data_dir))


def models_without_maker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise models excluded from manufacturer reports by a null or unmatched `maker_id`."""
    return plans.unmatched_maker_sales(*_read_makers_and_models(spark, data_dir))


def car_specs_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the specifications as three narrow tables keyed by `car_id`, then rejoin them."""
    read_published_table = publish(
        create_store(spark), Draft.write, replace=_read_and_split_specs(spark, data_dir)
    ).table
    return plans.rejoin_specs(
        read_published_table("detail"),
        read_published_table("dimension"),
        read_published_table("performance"),
    )


def maker_id_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored manufacturer ID for each delivered car model, or null if unmatched."""
    files_df = select_feed_files(
        read_archived_delivery(spark, data_dir, "car_files"), CAR_MAKERS
    )
    models_df = read_fields(files_df, CAR_MAKERS).filter(isnull("reason"))
    maker_names_df = models_df.select(*POSITION_COLUMNS, "maker_name")
    makers_df = read_table(spark, data_dir, "car_makers")
    return dimensions.lookup_key(maker_names_df, makers_df, "maker_id", "maker_name")


def maker_dimension_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a delivery's new manufacturers to the dimension table, preserving existing IDs."""
    existing_makers_df = read_table(spark, data_dir, "car_makers")
    delivery = read_archived_delivery(spark, data_dir, "car_files")
    return publish(
        create_store(spark), jobs.extend_makers, existing_makers_df, delivery
    ).table("maker")


def join_dimension_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average model resale value by manufacturer name."""
    return plans.maker_average(
        *_read_makers_and_models(spark, data_dir), "year_resale_value"
    )


def relabel_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return car models with columns renamed to match the supplier's schema."""
    return relabel(read_table(spark, data_dir, "car_models"), SUPPLIER_LABELS)


def assign_row_ids(spark: SparkSession, data_dir: str, first: int = 1) -> DataFrame:
    """Assign consecutive `model_id` surrogate keys to car models, ordered by all columns."""
    models_df = read_table(spark, data_dir, "car_models")
    return with_row_ids(models_df, "model_id", models_df.columns, first)


def split_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each car's non-null values in each of the three narrow tables that contains it."""
    count_dfs = []
    for table_name, table_df in _read_and_split_specs(spark, data_dir).items():
        non_null_count = sum(
            isnotnull(column).cast("bigint") for column in plans.SPEC_TABLES[table_name]
        )
        count_dfs.append(table_df.select(lit(table_name), "car_id", non_null_count))
    return reduce(DataFrame.union, count_dfs).toDF(
        "target_table", "car_id", "value_count"
    )


def _read_and_split_specs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return plans.split_specs(read_table(spark, data_dir, "car_specs"))


def _read_makers_and_models(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "car_makers", "car_models")
