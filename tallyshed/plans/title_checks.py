"""Referential integrity checks on title, the unenforced join key between sales and books."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyshed.operators.spellings import suggest_spellings
from tallyshed.plans.sales import count_editions, filter_by_catalogue, aggregate_sales


def find_unmatched_titles(books: DataFrame, sales: DataFrame) -> DataFrame:
    """Find sold titles missing from the catalogue, including null, with the totals the join drops."""
    return filter_by_catalogue(aggregate_sales(sales, "title"), books, listed=False)


def find_join_fanout(books: DataFrame, sales: DataFrame) -> DataFrame:
    """Find sold titles with multiple catalogue rows and count the extra join rows they produce."""
    duplicate_titles = (
        count_editions(books, "genre")
        .groupBy("title")
        .agg(F.sum("book_rows").alias("book_rows"), count("*").alias("genre_count"))
        .filter(col("book_rows") > 1)
    )
    return duplicate_titles.join(aggregate_sales(sales, "title"), "title").select(
        "title",
        "book_rows",
        col("sale_count").alias("sale_rows"),
        "genre_count",
        ((col("book_rows") - 1) * col("sale_count")).alias("surplus_pairs"),
    )


def suggest_titles(books: DataFrame, sales: DataFrame) -> DataFrame:
    """Suggest a catalogue title for each unmatched sold title that is a spelling variant or typo."""
    unmatched = (
        find_unmatched_titles(books, sales).filter(col("title") != "").drop("revenue")
    )
    return suggest_spellings(unmatched, count_editions(books), "title", "book_title")
