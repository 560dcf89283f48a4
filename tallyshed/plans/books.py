"""Book catalogue reports and upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
)

from tallyshed.operators.components import connected_components
from tallyshed.operators.reports import ranked_frequency, statistics, top_k
from tallyshed.operators.skew import lookup_join
from tallyshed.sources.feeds import BOOKS
from tallyshed.workspace import materialize

# Row limit and rating threshold for the standard reports.
TOP_VIEWED_LIMIT = 76
WELL_RATED_THRESHOLD = 4


def top_viewed(
    books: DataFrame,
    limit: int = TOP_VIEWED_LIMIT,
    rated_above: float | None = None,
    ties: Sequence[str] = tuple(BOOKS.columns),
) -> DataFrame:
    """Return the most viewed books, optionally among those rated strictly above `rated_above`."""
    predicate = None if rated_above is None else col("rating") > rated_above
    ranked_df = top_k(
        books, "view_count", limit, descending=True, ties=ties, where=predicate
    )
    return ranked_df.select("rank_no", *BOOKS.columns)


def rating_stats(books: DataFrame) -> DataFrame:
    """Compute the sum, min, max and mean of the ratings."""
    return statistics(books, "rating", "rating")


def genre_frequency(books: DataFrame) -> DataFrame:
    """Rank genres by book count."""
    return ranked_frequency(books, "genre", "genre")


def merge_by_isbn(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Upsert a loaded batch into the catalogue, marking each row `kept`, `updated` or `inserted`.

    The latest source record for an ISBN replaces all target rows with that ISBN. Source records
    without an ISBN are dropped.
    """
    latest_book = max_by(struct(*BOOKS.columns), struct("file_id", "record_no")).alias(
        "book"
    )
    latest_df = source_df.filter(col("isbn") != "").groupBy("isbn").agg(latest_book)
    existing_isbns = target_df.select(
        "isbn", lit("updated").alias("outcome")
    ).distinct()
    upserts_df = latest_df.join(existing_isbns, "isbn", "left").select(
        "book.*", coalesce("outcome", lit("inserted")).alias("outcome")
    )
    unchanged_df = lookup_join(
        target_df.select(*BOOKS.columns),
        latest_df.select("isbn"),
        ["isbn"],
        "left_anti",
    )
    return unchanged_df.withColumn("outcome", lit("kept")).unionByName(upserts_df)


def group_titles_into_works(books: DataFrame) -> DataFrame:
    """Group titles into works, the connected components of titles linked by shared ISBNs."""
    titled_df = books.filter(col("title") != "")
    editions_df = titled_df.filter(col("isbn") != "").select("title", "isbn")
    # Linking each title to its ISBN's first title takes one edge per title, not one per pair.
    shared_isbns = (
        editions_df.groupBy("isbn")
        .agg(F.min("title").alias("first_title"), F.max("title").alias("last_title"))
        .filter(col("first_title") != col("last_title"))
    )
    edges_df = lookup_join(editions_df, shared_isbns, ["isbn"]).filter(
        col("title") != col("first_title")
    )
    components_df = connected_components(
        edges_df.select("title", "first_title").distinct()
    )

    titles_df = materialize(
        titled_df.groupBy("title")
        .agg(count("*").alias("own_rows"))
        .join(components_df.toDF("title", "component"), "title", "left"),
        "titles",
    )
    linked_df = titles_df.filter(isnotnull("component"))
    works_df = linked_df.groupBy("component").agg(
        F.min("title").alias("work_title"),
        count("*").alias("title_count"),
        F.sum("own_rows").alias("book_rows"),
    )
    grouped_df = lookup_join(linked_df, works_df, ["component"], spread_by="title")
    singletons_df = titles_df.filter(isnull("component")).select(
        "title", "title", lit(1), "own_rows"
    )
    return grouped_df.select("title", "work_title", "title_count", "book_rows").union(
        singletons_df
    )
