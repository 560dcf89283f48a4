"""Assign consecutive row ids without moving all rows to a single partition."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from tallyshed.workspace import materialize


def with_row_ids(
    df: DataFrame, id_col: str, order_by: Sequence[Column | str], first: int = 1
) -> DataFrame:
    """Prepend a column of consecutive ids starting at `first`, in the given sort order.

    Tied rows get consecutive ids. The input partition id is the last sort key, so a large run of
    identical rows can be spread over as many tasks as it came from.
    """
    sorted_df = df.withColumn("_origin", spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    return with_presorted_row_ids(sorted_df.drop("_origin"), id_col, first)


def with_presorted_row_ids(
    df: DataFrame, id_col: str, first: int = 1, among: Column | None = None
) -> DataFrame:
    """Assign ids to rows already sorted across and within partitions, without shuffling them.

    Rows are materialized with their position in the partition, so ids are stable across task
    retries. One count per partition is collected to compute that partition's id offset.

    If `among` is given, only matching rows get an id; they must be contiguous in each partition.
    """
    needs_id = lit(True) if among is None else among
    position_cols = {
        "_partition": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    staged_df = materialize(df.withColumns(position_cols), "numbered")
    partition_stats = (
        staged_df.filter(needs_id)
        .groupBy("_partition")
        .agg(F.min("_place"), count("*"))
    )

    offsets, next_id = [], first
    for partition_id, first_position, row_count in sorted(partition_stats.collect()):
        offsets += [0] * (partition_id - len(offsets)) + [next_id - first_position]
        next_id += row_count

    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), "_partition")
    return staged_df.select(
        when(needs_id, offset + col("_place")).alias(id_col), *df.columns
    )


def get_max_id(df: DataFrame, id_col: str) -> int:
    """Return the maximum id in the table, or 0 if it is empty."""
    return df.agg(F.max(id_col)).first()[0] or 0
