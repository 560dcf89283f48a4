"""Apply, validate and replay the stored change log. See `plans.changes` for the rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tallyshed.functions import parse
from tallyshed.jobs import products as jobs
from tallyshed.operators import dimensions
from tallyshed.plans import changes, log_checks, product_history
from tallyshed.queries.support import create_store, publish, publish_table
from tallyshed.sinks.store import Store
from tallyshed.sources.tables import read_table, read_tables


def products_apply_changes(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Apply the full change log, publish a new product snapshot and quarantine invalid changes.

    If `strict` is set, an invalid change fails the run before anything is written.
    """
    products_df, log_df = _read_products_and_log(spark, data_dir)
    return publish(
        create_store(spark), jobs.apply_log, products_df, log_df, strict
    ).table("product")


def products_snapshot_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the log in four batches with a restart after the second, and return all snapshots.

    The second run recovers its state from the store alone and receives all four batches.
    """
    products_df, log_df = _read_products_and_log(spark, data_dir)
    batches = jobs.split_into_batches(log_df, 4)
    store_root = create_store(spark).root
    for run_batches in (batches[:2], batches):
        store = Store(spark, store_root)
        for batch_no, batch_df in enumerate(run_batches, 1):
            jobs.apply_batch(store, products_df, batch_df, batch_no)

    columns = ("product_id", "price", "quantity", "is_available", "update_counter")
    return store.history("product").select("version_no", *columns)


def products_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return before and after values for every product that the log updates or deletes."""
    return changes.build_change_feed(*_read_products_and_log(spark, data_dir))


def change_log_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one net change per product name, equivalent to the full log on any snapshot."""
    return _publish_compacted_log(spark, data_dir).drop("price_step")


def products_apply_compacted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stored compacted log to the products; the result matches a full log replay."""
    net_changes_df = changes.from_compacted_log(_publish_compacted_log(spark, data_dir))
    return changes.apply_net_changes(
        read_table(spark, data_dir, "products"), net_changes_df
    )


def change_log_audit(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Dry-run the log, count changes by outcome and write those that would not be applied.

    If `strict` is set, any invalid `param` fails the run.
    """
    products_df, log_df = _read_products_and_log(spark, data_dir)
    return publish(
        create_store(spark), jobs.audit_log, products_df, log_df, strict
    ).table("change_outcome")


def change_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest product names for changes left unmatched by spelling variants or typos."""
    return log_checks.suggest_names(*_read_products_and_log(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price before and after every price change."""
    return product_history.price_history(*_read_products_and_log(spark, data_dir))


def product_stock_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose stock ever goes negative, with the `seq` of the first shortfall."""
    return product_history.stock_shortfalls(*_read_products_and_log(spark, data_dir))


def product_availability_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's intervals of constant availability for point-in-time lookups."""
    return product_history.availability_periods(
        *_read_products_and_log(spark, data_dir)
    )


def approx_most_changed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product names accounting for at least 0.5% of the log, with approximate counts."""
    return log_checks.find_most_changed_names(
        read_table(spark, data_dir, "product_changes")
    )


def apply_change_log(
    spark: SparkSession, data_dir: str, up_to: int | None = None
) -> DataFrame:
    """Preview the products after the full log, or as of sequence `up_to`, without writing."""
    products_df, log_df = _read_products_and_log(spark, data_dir)
    filtered_log_df = log_df if up_to is None else log_df.filter(col("seq") <= up_to)
    return changes.apply_changes(products_df, filtered_log_df)


def count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final update counter of every product not deleted by the log."""
    products_df = changes.apply_non_price_changes(
        *_read_products_and_log(spark, data_dir)
    )
    return products_df.select("product_id", "product_name", "update_counter")


def change_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only availability changes and return each product's latest availability flag."""
    return _apply_single_method(spark, data_dir, "available", "is_available")


def change_price_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only percentage price changes, which compound, and return each product's price."""
    return _apply_single_method(spark, data_dir, "price_percent", "price")


def change_price_abs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only absolute price changes, which are additive, and return each product's price."""
    return _apply_single_method(spark, data_dir, "price_abs", "price")


def change_quantity_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only stock increments and return each product's quantity."""
    return _apply_single_method(spark, data_dir, "quantity_add", "quantity")


def change_quantity_sub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only stock decrements and return each product's quantity, which may be negative."""
    return _apply_single_method(spark, data_dir, "quantity_sub", "quantity")


def change_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only deletes and return the remaining products."""
    return _apply_single_method(spark, data_dir, "remove", "product_name")


def cast_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each change's `param` as an integer and as a float, with null where parsing fails."""
    param_col = col("param")
    return read_table(spark, data_dir, "product_changes").select(
        "seq",
        param_col,
        parse.integer(param_col).alias("as_integer"),
        parse.real(param_col).alias("as_real"),
    )


def lookup_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change with the lowest product ID matching its name, or null if unmatched."""
    products_df, log_df = _read_products_and_log(spark, data_dir)
    lookup_df = products_df.filter(isnotnull(changes.NAME_COLUMN))
    return dimensions.lookup_key(
        log_df.select("seq", changes.NAME_COLUMN),
        lookup_df,
        "product_id",
        changes.NAME_COLUMN,
    )


def _apply_single_method(
    spark: SparkSession, data_dir: str, method: str, column: str
) -> DataFrame:
    products_df, log_df = _read_products_and_log(spark, data_dir)
    updated_df = changes.apply_changes(
        products_df, log_df.filter(col("change_method") == method)
    )
    return updated_df.select("product_id", column, "update_counter")


def _read_products_and_log(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "products", "product_changes")


def _publish_compacted_log(spark: SparkSession, data_dir: str) -> DataFrame:
    compacted_df = changes.compact_log(read_table(spark, data_dir, "product_changes"))
    return publish_table(create_store(spark), "net_change", compacted_df)
