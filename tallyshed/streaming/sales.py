"""Incrementally update sales reports from a stream of sales."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallyshed.functions.parse import us_date
from tallyshed.jobs.reporting import write_reports
from tallyshed.plans import sales as plans
from tallyshed.sinks.store import Draft, Store
from tallyshed.streaming.batches import (
    get_bucket_expr,
    publish_batches,
    create_stream_writer,
    with_state_partitions,
)

# Kept low: state is small (one row per shop and day) and every batch checkpoints every partition.
STATE_PARTITIONS = 8


def report_genre_prices(
    sales: DataFrame,
    books: DataFrame,
    store: Store,
    every: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Incrementally update `genre_prices` using a catalogue snapshot from the store's first use.

    Each batch is aggregated by title before joining the catalogue, which a stream-static join could
    not do, and its totals are merged into the stored totals. The catalogue is hash partitioned by
    title into `buckets`, so a batch reads only the buckets containing its titles.
    """
    if not store.current().number:
        editions_df = plans.count_editions(books, "genre")
        empty_sales_df = store.spark.createDataFrame([], sales.schema)
        template_df = plans.compute_joined_totals(editions_df, empty_sales_df)
        with store.publishing() as draft:
            draft.create("genre_prices", template_df.schema)
            draft.create(
                "edition",
                editions_df.schema,
                part=get_bucket_expr("title", store, buckets),
            )
            draft.write(append={"edition": editions_df})

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        [title_buckets] = batch_df.agg(draft.parts_touched("edition")).first()
        batch_totals_df = plans.compute_joined_totals(
            draft.table("edition", title_buckets), batch_df
        )
        updated_totals_df = plans.merge_totals(
            draft.table("genre_prices").unionByName(batch_totals_df)
        )
        write_reports(draft, genre_prices=updated_totals_df)

    return publish_batches(sales, store, process_batch, every)


def tally_daily_takings(
    sales: DataFrame,
    store: Store,
    every: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Aggregate sales by shop and day, and upsert the results into `daily_takings`.

    No watermark is set, so late sales always update their daily total. State holds one row per
    shop and day, so it does not grow with the number of sales.
    """
    valid_sales_df = plans.filter_valid_dates(
        with_state_partitions(sales, state_partitions)
    )
    daily_totals_df = plans.aggregate_sales(valid_sales_df, "place", "sale_day")
    if not store.current().number:
        with store.publishing() as draft:
            draft.create(
                "daily_takings", daily_totals_df.schema, key=["place", "sale_day"]
            )

    def process_batch(draft: Draft, updated_totals_df: DataFrame) -> None:
        draft.write(upsert={"daily_takings": updated_totals_df})

    return publish_batches(
        daily_totals_df, store, process_batch, every, output_mode="update"
    )


def quarantine_undated(
    sales: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append sales without a valid date, which `tally_daily_takings` skips, to `<folder>/sales`."""
    undated_df = sales.filter(us_date(col("sale_date")).isNull())
    return create_stream_writer(undated_df, f"{folder}/checkpoint", every).start(
        f"{folder}/sales", "parquet"
    )
