"""Reports on the stored book catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyshed.functions import text
from tallyshed.operators import dimensions, reports
from tallyshed.plans import books as plans
from tallyshed.queries.support import publish_report
from tallyshed.sources.tables import read_table


def books_top_viewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 76 most viewed books and write them as a JSON array."""
    return publish_report(
        "top_viewed", plans.top_viewed(read_table(spark, data_dir, "books"))
    )


def books_top_viewed_well_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 76 most viewed books rated above 4 and write them as a JSON array."""
    books = read_table(spark, data_dir, "books")
    return publish_report(
        "well_rated", plans.top_viewed(books, rated_above=plans.WELL_RATED_THRESHOLD)
    )


def books_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, minimum, maximum and mean of book ratings."""
    return plans.rating_stats(read_table(spark, data_dir, "books"))


def books_genre_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres by book count."""
    return plans.genre_frequency(read_table(spark, data_dir, "books"))


def book_work_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group titles into works by shared ISBNs, since neither title nor ISBN is a unique key."""
    return plans.group_titles_into_works(read_table(spark, data_dir, "books"))


def filter_compare(
    spark: SparkSession, data_dir: str, bound: float = plans.WELL_RATED_THRESHOLD
) -> DataFrame:
    """Return all books rated strictly above `bound`."""
    return read_table(spark, data_dir, "books").filter(col("rating") > bound)


def rows_at_max(
    spark: SparkSession, data_dir: str, column: str = "rating"
) -> DataFrame:
    """Return all books tied for the maximum value of `column` (rating by default)."""
    return reports.rows_at_max(read_table(spark, data_dir, "books"), column)


def distinct_values(
    spark: SparkSession, data_dir: str, column: str = "author"
) -> DataFrame:
    """Return the distinct values of a book column (author by default), including null."""
    return read_table(spark, data_dir, "books").select(column).distinct()


def build_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an author dimension with surrogate keys from 1 in code point order, nulls first."""
    return dimensions.build_dimension(
        read_table(spark, data_dir, "books"), "author_id", "author"
    )


def empty_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty strings with null in the catalogue's title, author, genre and ISBN columns."""
    books = read_table(spark, data_dir, "books")
    string_columns = [name for name, data_type in books.dtypes if data_type == "string"]
    return books.withColumns(
        {name: text.empty_to_null(col(name)) for name in string_columns}
    )
