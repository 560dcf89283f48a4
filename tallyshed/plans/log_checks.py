"""Data quality checks to run on a change log before it is applied."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    when,
    zeroifnull,
)

from tallyshed.operators.frequent import frequent_items
from tallyshed.operators.skew import lookup_join
from tallyshed.operators.spellings import suggest_spellings
from tallyshed.plans.changes import NAME_COLUMN, REMOVE, parse_changes


def dry_run(products: DataFrame, log: DataFrame) -> DataFrame:
    """Annotate each change with the `outcome` and `rows_touched` that applying it would produce."""
    removals = log.filter(col("change_method") == REMOVE).select(NAME_COLUMN, "seq")
    name_stats = (
        products.select(NAME_COLUMN, "product_id")
        .unionByName(removals, allowMissingColumns=True)
        .groupBy(NAME_COLUMN)
        .agg(count("product_id").alias("matches"), F.min("seq").alias("removed_at"))
    )
    outcome = coalesce(
        "fault",
        when(zeroifnull("matches") == 0, "no_product"),
        when(col("removed_at") < col("seq"), "after_remove").otherwise("applied"),
    )
    rows_touched = when(outcome == "applied", col("matches")).otherwise(0)
    joined = parse_changes(
        lookup_join(log, name_stats, [NAME_COLUMN], "left", spread_by="seq")
    )
    return joined.select(
        *log.columns, outcome.alias("outcome"), rows_touched.alias("rows_touched")
    )


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    """Aggregate `dry_run` results by method and outcome."""
    return outcomes.groupBy("change_method", "outcome").agg(
        count("*").alias("change_count"),
        F.min("seq").alias("first_seq"),
        F.sum("rows_touched").alias("rows_touched"),
    )


def find_most_changed_names(log: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the most frequently changed product names (heavy hitters).

    Returns every name with at least `min_share` of the named changes, and none with less than
    0.8 * `min_share`. A fixed-size frequent-items sketch does this in one pass without shuffling
    by name. Its count error is below a tenth of `min_share` of all rows for any distribution.
    """
    candidates = frequent_items(
        log, col(NAME_COLUMN), int(1.25 / min_share) + 1, tracked=int(50 / min_share)
    )
    heavy_hitters = candidates.filter(col("count") >= 0.9 * min_share * col("size"))
    return heavy_hitters.select(
        col("item").alias(NAME_COLUMN), col("count").alias("change_estimate")
    )


def suggest_names(products: DataFrame, log: DataFrame) -> DataFrame:
    """Suggest a product name for each unmatched log name that is a spelling variant or typo."""
    product_counts = (
        products.filter(isnotnull(NAME_COLUMN))
        .groupBy(NAME_COLUMN)
        .agg(count("*").alias("products"))
    )
    change_counts = (
        log.filter(col(NAME_COLUMN) != "")
        .groupBy(NAME_COLUMN)
        .agg(count("*").alias("change_count"))
    )
    unmatched = (
        change_counts.join(product_counts, NAME_COLUMN, "left")
        .filter(isnull("products"))
        .drop("products")
    )
    return suggest_spellings(unmatched, product_counts, NAME_COLUMN, "stocked_name")
