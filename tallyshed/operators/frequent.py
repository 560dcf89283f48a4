"""Approximate most frequent values of a column, using fixed-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, inline, lit, spark_partition_id

# Sketches are pre-merged into this many groups so that no single task has to merge them all.
MERGE_GROUPS = 512


def frequent_items(df: DataFrame, value: Column, k: int, tracked: int) -> DataFrame:
    """Return up to `k` rows of (item, count, size), where `size` is the number of non-null values.

    Runs in one pass without shuffling input rows. For any distribution, the count error is at most
    3 * size / tracked, and the sketch retains every item whose count exceeds twice that bound.
    """
    merge_group = (spark_partition_id() % MERGE_GROUPS).alias("group")
    sketch = expr(f"approx_top_k_accumulate(item, {tracked})").alias("sketch")
    top_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {tracked}), {k})"
    )
    return (
        df.filter(value.isNotNull())
        .select(value.alias("item"), merge_group)
        .groupBy("group")
        .agg(sketch, count("*").alias("size"))
        # Combining zero sketches fails; grouping by a constant skips the combine on empty input.
        .groupBy(lit("all"))
        .agg(top_items.alias("top"), F.sum("size").alias("size"))
        .select(inline("top"), "size")
    )
