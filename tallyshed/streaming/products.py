"""Incrementally update product tables and reports from changes that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright
from pyspark.sql.streaming import StreamingQuery

from tallyshed.jobs.products import create_products
from tallyshed.jobs.reporting import write_reports
from tallyshed.operators.running import BLOCK_BITS, Span
from tallyshed.operators.skew import Splits, find_hot_keys
from tallyshed.plans import changes
from tallyshed.plans.changes import NAME_COLUMN
from tallyshed.plans.products import top_updated
from tallyshed.sinks.store import Draft, Store, Version
from tallyshed.streaming.batches import get_bucket_expr, publish_batches
from tallyshed.workspace import run_concurrently, materialize

# Blocks are assigned to journal partitions round-robin, capping the directories a batch can create.
JOURNAL_PARTITIONS = 1024


def apply_changes(
    log: DataFrame,
    products: DataFrame,
    store: Store,
    every: str | None = None,
    bits: int = BLOCK_BITS,
    buckets: int | None = None,
) -> StreamingQuery:
    """Maintain the `product` table as `products` with all received changes applied in `seq` order.

    A late price change affects every subsequent change, so changes cannot be applied in arrival
    order. The store keeps a journal and one merged effect per product name and `seq` block. Each
    batch recomputes only the affected blocks, merges the blocks for the affected names, and upserts
    only those products. Effects and products are hash partitioned by name into `buckets`, so a
    batch reads only the relevant journal blocks and buckets.
    """
    if not store.current().number:
        with store.publishing(block_bits=bits) as draft:
            template_df = changes.merge_by_block(changes.compute_effects(log))
            bucket_expr = get_bucket_expr(NAME_COLUMN, store, buckets)
            draft.create(
                "journal", log.schema, part=f"pmod(seq >> {bits}, {JOURNAL_PARTITIONS})"
            )
            draft.create(
                "block_effect",
                template_df.schema,
                key=[NAME_COLUMN, "seq"],
                part=bucket_expr,
            )
            _write_initial_products(draft, products, bucket_expr)
    initial_version, splits = _get_initial_version(store)

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        bits = draft.facts["block_bits"]
        partition_aggs = map(draft.parts_touched, ("journal", "product"))
        min_seq, max_seq, journal_partitions, name_buckets = batch_df.agg(
            F.min("seq"), F.max("seq"), *partition_aggs
        ).first()
        span = Span(min_seq or 0, max_seq or 0).in_blocks(bits)
        block_bounds = [span.low, span.high, *draft.facts.get("blocks_seen", [])]
        draft.facts["blocks_seen"] = [min(block_bounds), max(block_bounds)]

        # The range predicate lets Parquet skip unrelated blocks in the same partitions.
        in_block_range = col("seq").between(
            span.low << bits, (span.high + 1 << bits) - 1
        )
        journal_df = draft.table("journal", journal_partitions).filter(in_block_range)
        draft.write(
            append={
                "journal": batch_df,
                "change_quarantine": changes.find_bad_params(batch_df),
            },
            upsert={
                "block_effect": _recompute_changed_blocks(journal_df, batch_df, bits)
            },
        )
        effects_df = draft.table("block_effect", name_buckets)
        matched_effects_df = effects_df.join(
            batch_df.select(NAME_COLUMN).distinct(), NAME_COLUMN, "left_semi"
        )
        net_effects_df = changes.merge_by_name(
            matched_effects_df, Span(min(block_bounds), max(block_bounds)), bits
        )
        updated_products_df = changes.with_final_values(
            initial_version.table("product", name_buckets),
            net_effects_df,
            "inner",
            splits,
        )
        draft.write(upsert={"product": updated_products_df})

    return publish_batches(log, store, process_batch, every)


def report_top_updated(
    log: DataFrame,
    products: DataFrame,
    store: Store,
    every: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Incrementally update the `top_updated` report.

    Update counters never decrease, so the only candidates are the previous top products and those
    changed by the batch. Only the `buckets` containing the changed names are read. A full re-rank
    is needed only when a top product is deleted.
    """
    if not store.current().number:
        with store.publishing() as draft:
            template_df = changes.aggregate_non_price_effects(
                changes.compute_effects(log)
            )
            bucket_expr = get_bucket_expr(NAME_COLUMN, store, buckets)
            draft.create(
                "tally", template_df.schema, key=[NAME_COLUMN], part=bucket_expr
            )
            run_concurrently(
                store.spark,
                [
                    lambda: _write_initial_products(draft, products, bucket_expr),
                    lambda: write_reports(draft, top_updated=top_updated(products)),
                ],
            )
    initial_version, splits = _get_initial_version(store)

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        batch_totals_df = materialize(
            changes.aggregate_non_price_effects(changes.compute_effects(batch_df)),
            "fresh",
        )
        [name_buckets] = batch_totals_df.agg(draft.parts_touched("tally")).first()
        previous_totals_df = draft.table("tally", name_buckets).join(
            batch_totals_df, NAME_COLUMN, "left_semi"
        )
        updated_totals_df = materialize(
            changes.aggregate_non_price_effects(
                previous_totals_df.unionByName(batch_totals_df)
            ),
            "touched",
        )
        draft.write(upsert={"tally": updated_totals_df})

        previous_top_df = draft.table("top_updated").drop("rank_no")
        if previous_top_df.join(
            updated_totals_df.filter("removed"), NAME_COLUMN, "left_semi"
        ).isEmpty():
            initial_products_df = initial_version.table("product", name_buckets)
            updated_products_df = changes.with_final_values(
                initial_products_df, updated_totals_df, "inner", splits
            ).filter("NOT deleted")
            unchanged_df = previous_top_df.join(
                updated_totals_df, NAME_COLUMN, "left_anti"
            )
            candidates_df = updated_products_df.select(
                *previous_top_df.columns
            ).unionByName(unchanged_df)
        else:
            candidates_df = changes.apply_net_changes(
                initial_version.table("product"), draft.table("tally"), splits
            )
        write_reports(draft, top_updated=top_updated(candidates_df))

    return publish_batches(log, store, process_batch, every)


def _write_initial_products(
    draft: Draft, products: DataFrame, partition_expr: str
) -> None:
    create_products(draft, partition_expr)
    draft.write(append={"product": products})
    draft.facts["hot_names"] = list(find_hot_keys(products, [NAME_COLUMN]).items())


def _get_initial_version(store: Store) -> tuple[Version, Splits]:
    """Return the initial product snapshot and its hot key splits, which restarts must also use."""
    initial_version = store.version(1)
    return initial_version, dict(initial_version.facts["hot_names"])


def _recompute_changed_blocks(
    journal_df: DataFrame, batch_df: DataFrame, bits: int
) -> DataFrame:
    """Recompute the effect of each (name, block) in the batch, including previously seen changes."""
    block = shiftright("seq", bits).alias("block")
    changed_blocks_df = batch_df.select(NAME_COLUMN, block).distinct()
    previous_changes_df = (
        journal_df.select("*", block)
        .join(changed_blocks_df, [NAME_COLUMN, "block"], "left_semi")
        .drop("block")
    )
    return changes.merge_by_block(
        changes.compute_effects(previous_changes_df.unionByName(batch_df)), bits
    )
