"""Ingestion and reporting jobs for the book catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from tallyshed.jobs.reporting import write_reports
from tallyshed.plans import books as plans
from tallyshed.sinks.json_shapes import to_json_object
from tallyshed.sinks.store import Draft
from tallyshed.sources.feeds import BOOKS
from tallyshed.sources.loading import POSITION_COLUMNS, load


def replace_books(draft: Draft, delivery: DataFrame) -> None:
    """Overwrite the `book` table with the incoming books."""
    load_result = load(delivery, BOOKS)
    draft.write(
        replace={"book": load_result.accepted, "book_quarantine": load_result.rejected}
    )


def merge_books(draft: Draft, stored: DataFrame, delivery: DataFrame) -> None:
    """Upsert incoming books into the existing catalogue by ISBN and write the result to `book`."""
    load_result = load(delivery, BOOKS)
    missing_isbn_df = load_result.accepted.filter(
        isnull("isbn") | (col("isbn") == "")
    ).select(
        *POSITION_COLUMNS,
        lit("no_isbn").alias("reason"),
        to_json_object(*BOOKS.columns).alias("record")
    )
    draft.write(
        replace={
            "book": plans.merge_by_isbn(stored, load_result.accepted),
            "book_quarantine": load_result.rejected.unionByName(
                missing_isbn_df, allowMissingColumns=True
            ),
        }
    )


def run(
    draft: Draft,
    delivery: DataFrame,
    limit: int = plans.TOP_VIEWED_LIMIT,
    rated_above: float = plans.WELL_RATED_THRESHOLD,
) -> None:
    """Overwrite the catalogue and write its four reports, breaking ties by earliest load order."""
    replace_books(draft, delivery)
    books_df = draft.table("book")
    write_reports(
        draft,
        top_viewed=plans.top_viewed(books_df, limit, ties=POSITION_COLUMNS),
        well_rated=plans.top_viewed(
            books_df, limit, rated_above, ties=POSITION_COLUMNS
        ),
        rating_stats=plans.rating_stats(books_df),
        genre_frequency=plans.genre_frequency(books_df),
    )
