"""Exact per-group quantiles of an integer column, computed from a histogram."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, when

from tallyshed.operators.running import Span, total, with_preceding_aggregates
from tallyshed.operators.skew import find_hot_keys, lookup_join
from tallyshed.workspace import materialize


def values_at_ranks(
    df: DataFrame,
    group_col: str,
    value_col: str,
    ranks: Mapping[str, Callable[[Column], Column]],
    weight: Column | None = None,
) -> DataFrame:
    """Return one row per group with its `size` and the value at each named rank in `ranks`.

    Ranks are 1-based, ascending, and given as functions of the group size. Null values are
    ignored, and each row counts `weight` times. Unlike `percentile`, this never holds all of a
    group's values in one task's memory.
    """
    count = F.count("*") if weight is None else F.sum(weight)
    non_null_df = df.filter(col(value_col).isNotNull())
    histogram_df = materialize(
        non_null_df.groupBy(group_col, value_col).agg(count.alias("weight")),
        "histogram",
    )
    sizes_df = histogram_df.groupBy(group_col).agg(F.sum("weight").alias("size"))

    measures = {"below": total(col("weight"))}
    cumulative_df = with_preceding_aggregates(
        histogram_df, [group_col], value_col, measures, Span.of(histogram_df, value_col)
    )
    joined_df = lookup_join(
        cumulative_df,
        sizes_df,
        [group_col],
        null_safe=True,
        spread_by=value_col,
        splits=find_hot_keys(histogram_df, [group_col]),
    )
    agg_exprs = [
        F.max(when(col("below") < rank_fn(col("size")), col(value_col))).alias(name)
        for name, rank_fn in ranks.items()
    ]
    return joined_df.groupBy(group_col, "size").agg(*agg_exprs)


def medians(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Return each group's `median`, averaging the two middle values if the count is even."""
    middle_ranks = {
        "lower": lambda size: shiftright(size + 1, 1),
        "upper": lambda size: shiftright(size, 1) + 1,
    }
    median = (col("lower").cast("double") + col("upper")) / 2
    return values_at_ranks(df, group_col, value_col, middle_ranks).select(
        group_col, median.alias("median")
    )
