"""Reports and data quality checks for the stored sales and their join with the book catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyshed.functions.parse import us_date
from tallyshed.jobs.reporting import FORMATTERS, LISTING_LABELS
from tallyshed.operators import reports
from tallyshed.plans import sales as plans
from tallyshed.plans import title_checks
from tallyshed.queries.support import (
    create_store,
    publish,
    publish_report,
    publish_table,
)
from tallyshed.sinks.store import Draft
from tallyshed.sources.tables import read_table, read_tables


def book_prices_and_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the price and place of every catalogue book sale as JSON, then read it back."""
    listing_df = plans.join_prices_and_places(*_read_books_and_sales(spark, data_dir))
    formatted_reports = {"listing": FORMATTERS["listing"](listing_df)}
    report_dir = publish(
        create_store(spark), Draft.write, reports=formatted_reports
    ).report_folder("listing")
    report_schema = reports.relabel(listing_df, LISTING_LABELS).schema
    return spark.read.json(report_dir, report_schema, mode="FAILFAST").toDF(
        *LISTING_LABELS
    )


def genre_price_and_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average sale price and sale count by genre and write them as JSON."""
    return publish_report(
        "genre_prices",
        plans.compute_average_prices(*_read_books_and_sales(spark, data_dir)),
    )


def cheapest_and_dearest_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest- and highest-priced books sold and write them as a nested JSON object."""
    extremes_df = plans.price_extremes(*_read_books_and_sales(spark, data_dir))
    return publish_report("price_extremes", extremes_df)


def books_never_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalogue rows with no matching sales."""
    return plans.find_unsold_books(*_read_books_and_sales(spark, data_dir))


def sales_without_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sold titles missing from the catalogue and therefore excluded from joined reports."""
    return title_checks.find_unmatched_titles(*_read_books_and_sales(spark, data_dir))


def title_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles whose duplicate catalogue rows inflate reported sales through join fan-out."""
    return title_checks.find_join_fanout(*_read_books_and_sales(spark, data_dir))


def sales_title_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a catalogue title for each sold title with a spelling variant or typo."""
    return title_checks.suggest_titles(*_read_books_and_sales(spark, data_dir))


def sales_assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive, deterministic IDs to sales in date order and write them as a table."""
    sales_with_ids_df = plans.assign_sale_ids(read_table(spark, data_dir, "book_sales"))
    return publish_table(create_store(spark), "sale", sales_with_ids_df)


def genre_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue by genre, with month-over-month change and a running total."""
    return plans.compute_genre_monthly_revenue(*_read_books_and_sales(spark, data_dir))


def place_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's top ten catalogue titles by revenue."""
    return plans.place_top_titles(*_read_books_and_sales(spark, data_dir))


def author_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the catalogue and sales by author without double-counting duplicate titles."""
    return plans.summarise_authors(*_read_books_and_sales(spark, data_dir))


def sale_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales priced above ten times or below one tenth of their title's median price."""
    return plans.find_price_outliers(read_table(spark, data_dir, "book_sales"))


def approx_titles_per_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct titles sold per shop and overall."""
    return plans.estimate_titles_per_place(read_table(spark, data_dir, "book_sales"))


def approx_genre_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 25th, 50th, 75th, 90th and 99th percentiles of sale price by genre."""
    return plans.compute_genre_price_quantiles(*_read_books_and_sales(spark, data_dir))


def join_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the ISBN of every matching catalogue edition."""
    return plans.join_prices_and_places(*_read_books_and_sales(spark, data_dir), "isbn")


def join_group_avg_count(
    spark: SparkSession, data_dir: str, by: str = "author"
) -> DataFrame:
    """Compute the average sale price and sale count by a book column (author by default)."""
    return plans.compute_average_prices(*_read_books_and_sales(spark, data_dir), by)


def join_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest- and highest-priced catalogue books sold by each shop."""
    return plans.price_extremes(*_read_books_and_sales(spark, data_dir), "place")


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the shop, title and price of every sale, omitting the date."""
    return read_table(spark, data_dir, "book_sales").select("place", "title", "price")


def global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, minimum, maximum and mean of all sale prices."""
    return reports.statistics(
        read_table(spark, data_dir, "book_sales"), "price", "price"
    )


def frequency_ranked(
    spark: SparkSession, data_dir: str, column: str = "title"
) -> DataFrame:
    """Rank the values of `column` (title by default) by sale count."""
    return reports.ranked_frequency(
        read_table(spark, data_dir, "book_sales"), column, column
    )


def parse_us_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct sale date string with its count and parsed date (null if invalid)."""
    date_counts_df = reports.frequency(
        read_table(spark, data_dir, "book_sales"), "sale_date", "sale_date"
    )
    return date_counts_df.withColumn("sale_day", us_date(col("sale_date")))


def _read_books_and_sales(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "books", "book_sales")
