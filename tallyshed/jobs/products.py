"""Jobs for loading products, applying their change log and writing reports."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from tallyshed.jobs.ledger import (
    build_ledger_rows,
    load_with_next_ids,
    get_next_id,
    find_unprocessed_files,
)
from tallyshed.jobs.reporting import write_reports
from tallyshed.operators.numbering import with_row_ids
from tallyshed.plans import changes, log_checks
from tallyshed.plans import products as plans
from tallyshed.sinks.json_shapes import to_json_tuple, json_lines
from tallyshed.sinks.store import Draft, Store
from tallyshed.sources.feeds import CHANGES, PRODUCTS
from tallyshed.sources.loading import load
from tallyshed.sources.tables import SCHEMAS
from tallyshed.workspace import run_concurrently, materialize

EXPORT_COLUMNS = (
    "product_id",
    "product_name",
    "price",
    "quantity",
    "category",
    "is_available",
)


class InvalidChangeError(ValueError):
    """Raised in strict mode when a change has a malformed param or a fractional quantity."""


def create_products(draft: Draft, part: str | None = None) -> None:
    """Create the `product` table if it does not exist, with `update_counter` defaulting to 0."""
    defaults = {"update_counter": 0}
    draft.create(
        "product", SCHEMAS["products"], defaults=defaults, key=["product_id"], part=part
    )


def adopt(draft: Draft, products: DataFrame) -> None:
    """Bootstrap `product` from existing products, preserving their ids and update counters."""
    create_products(draft)
    draft.write(replace={"product": products})
    get_next_id(draft, "product", "product_id")


def replace_products(draft: Draft, delivery: DataFrame) -> None:
    """Truncate and reload `product` from the delivery, assigning ids from 1 in load order."""
    load_result = load(delivery, PRODUCTS, "product_id")
    create_products(draft)
    draft.truncate("product")
    draft.facts.pop("next_product_id", None)
    draft.write(
        append={"product": load_result.accepted},
        replace={"product_quarantine": load_result.rejected},
    )


def replace_change_log(draft: Draft, delivery: DataFrame, delimiter: str = ",") -> None:
    """Overwrite the `change` table with the incoming changes, assigning `seq` in load order."""
    load_result = load(delivery, replace(CHANGES, delimiter=delimiter), "seq")
    draft.write(
        replace={"change": load_result.accepted, "log_quarantine": load_result.rejected}
    )


def validate_change_params(log: DataFrame) -> None:
    """Raise `InvalidChangeError` for the first change with an invalid param, if any."""
    if invalid_row := changes.find_bad_params(log).orderBy("seq").first():
        raise InvalidChangeError(
            f"change {invalid_row.seq}: {invalid_row.param!r} is no param for {invalid_row.change_method}"
        )


def apply_log(
    draft: Draft, products: DataFrame, log: DataFrame, strict: bool = False
) -> None:
    """Apply the log to `products`, overwrite `product` and quarantine changes with invalid params.

    In strict mode, an invalid param raises `InvalidChangeError` before anything is written.
    """
    if strict:
        validate_change_params(log)
    draft.write(
        replace={
            "product": changes.apply_changes(products, log),
            "change_quarantine": changes.find_bad_params(log),
        }
    )


def apply_batch(
    store: Store, initial_df: DataFrame, batch_df: DataFrame, batch_no: int
) -> None:
    """Apply a batch of changes to `product` (or `initial_df` if absent) and publish a new version.

    Each version records its batch number and `seq` high-water mark, which makes this idempotent:
    replayed batches are skipped, as are changes in a new batch at or below the high-water mark.
    """
    metadata = store.current().facts
    if "batch_no" in metadata and batch_no <= metadata["batch_no"]:
        return
    high_water_mark = metadata.get("last_seq")
    if high_water_mark is not None:
        batch_df = batch_df.filter(col("seq") > high_water_mark)
    last_seq = batch_df.agg(coalesce(F.max("seq"), lit(high_water_mark))).first()[0]
    with store.publishing(batch_no=batch_no, last_seq=last_seq) as draft:
        apply_log(
            draft,
            draft.table("product") if "product" in draft.tables else initial_df,
            batch_df,
        )


def split_into_batches(log: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the log into `num_batches` consecutive `seq` ranges whose sizes differ by at most 1."""
    ranked_df = with_row_ids(log.select("seq"), "rank", ["seq"], first=0)
    batch_expr = expr(f"{num_batches} * rank div {max(1, ranked_df.count())}")
    bounds = ranked_df.groupBy(batch_expr).agg(F.min("seq"), F.max("seq")).collect()
    predicates = {
        batch_no: col("seq").between(min_seq, max_seq)
        for batch_no, min_seq, max_seq in bounds
    }
    return [
        log.filter(predicates.get(batch_no, lit(False)))
        for batch_no in range(num_batches)
    ]


def audit_log(
    draft: Draft, products: DataFrame, log: DataFrame, strict: bool = False
) -> None:
    """Dry-run a log, writing counts to `change_outcome` and unapplied changes to `idle_change`."""
    if strict:
        validate_change_params(log)
    outcomes_df = materialize(log_checks.dry_run(products, log), "outcomes")
    unapplied_df = outcomes_df.filter(col("outcome") != "applied").drop("rows_touched")
    counts_df = log_checks.count_outcomes(outcomes_df)
    draft.write(replace={"change_outcome": counts_df, "idle_change": unapplied_df})


def export_products(draft: Draft, products: DataFrame) -> None:
    """Write `product_export`: one positional JSON array of `EXPORT_COLUMNS` per product."""
    draft.write(
        reports={"product_export": json_lines(products, to_json_tuple(*EXPORT_COLUMNS))}
    )


def run(
    draft: Draft,
    delivery: DataFrame,
    delimiter: str = ",",
    strict: bool = False,
    append: bool = False,
) -> None:
    """Load the products, apply the incoming change log and write the four reports.

    Defaults to a full refresh. With `append`, products from unprocessed files are added to the
    existing ones, and unprocessed logs are applied to all. Reruns never apply a change twice.
    """
    if not append:
        quarantine_tables = (
            "product_quarantine",
            "log_quarantine",
            "change_quarantine",
        )
        draft.drop("product", "change", "product_file", *quarantine_tables)
    change_feed = replace(CHANGES, delimiter=delimiter)
    options = f"{delimiter=}"
    new_files_df = find_unprocessed_files(draft, "product_file", delivery, options)
    product_result, change_result = run_concurrently(
        draft.spark,
        [
            lambda: load_with_next_ids(
                draft, "product", new_files_df, PRODUCTS, "product_id"
            ),
            lambda: load_with_next_ids(
                draft, "change", new_files_df, change_feed, "seq"
            ),
        ],
    )
    if strict:
        validate_change_params(change_result.accepted)
    create_products(draft)
    new_products_df = product_result.accepted.select(
        "product_id", *PRODUCTS.columns, lit(0).alias("update_counter")
    )
    updated_df = changes.apply_changes(
        draft.table("product").unionByName(new_products_df), change_result.accepted
    )
    appends_by_table = {
        "change": change_result.accepted,
        "product_file": build_ledger_rows(
            new_files_df, product_result.rejected.union(change_result.rejected), options
        ),
        "product_quarantine": product_result.rejected,
        "log_quarantine": change_result.rejected,
        "change_quarantine": changes.find_bad_params(change_result.accepted),
    }
    draft.write(replace={"product": updated_df}, append=appends_by_table)
    products_df = draft.table("product")
    write_reports(
        draft,
        top_updated=plans.top_updated(products_df),
        price_by_category=plans.compute_category_stats(products_df, "price"),
        quantity_by_category=plans.compute_category_stats(products_df, "quantity"),
        dear_low_stock=plans.dear_low_stock(products_df),
    )
