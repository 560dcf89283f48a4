"""Ingestion and reporting jobs for book sales."""

from pyspark.sql import DataFrame

from tallyshed.jobs.ledger import build_ledger_rows, find_unprocessed_files
from tallyshed.jobs.reporting import format_report_for_store, write_reports
from tallyshed.plans import sales as plans
from tallyshed.sinks.store import Draft
from tallyshed.sources.feeds import BOOKS, SALES
from tallyshed.sources.loading import load
from tallyshed.sources.records import select_feed_files
from tallyshed.sources.tables import SCHEMAS
from tallyshed.workspace import run_concurrently


def adopt(draft: Draft, sales: DataFrame) -> None:
    """Bootstrap the `sale` table from existing sales data."""
    draft.write(replace={"sale": sales})


def append_sales(draft: Draft, delivery: DataFrame, trusted: bool = False) -> None:
    """Append new or changed files to `sale`, tracking processed files in the `sale_file` ledger."""
    draft.create("sale", SCHEMAS["book_sales"])
    options = f"{trusted=}"
    new_files = find_unprocessed_files(
        draft, "sale_file", select_feed_files(delivery, SALES), options
    )
    loaded = load(new_files, SALES, trusted=trusted)
    draft.write(
        append={
            "sale": loaded.accepted,
            "sale_file": build_ledger_rows(new_files, loaded.rejected, options),
            "sale_quarantine": loaded.rejected,
        }
    )


def run(draft: Draft, delivery: DataFrame, trusted: bool = False) -> None:
    """Ingest new sales, then report on all stored sales joined to the delivered catalogue."""
    catalogue, _ = run_concurrently(
        draft.spark,
        [lambda: load(delivery, BOOKS), lambda: append_sales(draft, delivery, trusted)],
    )
    books = catalogue.accepted
    sales = draft.table("sale")

    def write_listing() -> None:
        # The listing is as large as the join, so write it to JSON without an intermediate table.
        listing = format_report_for_store(
            draft, "listing", plans.join_prices_and_places(books, sales)
        )
        draft.write(
            replace={"book_quarantine": catalogue.rejected},
            reports={"listing": listing},
        )

    def write_summaries() -> None:
        totals = plans.compute_joined_totals(
            plans.count_editions(books, "genre"), sales
        )
        extremes = plans.price_extremes(books, sales)
        write_reports(draft, genre_prices=totals, price_extremes=extremes)

    run_concurrently(draft.spark, [write_listing, write_summaries])
