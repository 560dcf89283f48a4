"""Distribute a delivery's files across tasks, in load order and balanced by size.

Each file is read in full by one task, so parallelism is limited by the number of files.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, when

from tallyshed.operators.running import Span, total, with_preceding_aggregates
from tallyshed.sources.feeds import Feed

BYTES_PER_TASK = 64 << 20
FEWEST_BYTES_PER_TASK = 512 << 10
# Estimated cost of opening a file, as the number of bytes that could be parsed in the same time.
BYTES_PER_OPEN = 4 << 10


def load_order(feed: Feed) -> list[Column | str]:
    """Return the sort keys that define the load order of a feed's files."""
    return [_is_not_first_kind(feed), "file_id"]


def distribute_files(files: DataFrame, feed: Feed, ordered: bool) -> DataFrame:
    """Balance files across partitions. If `ordered`, partitions follow the load order."""
    cost = col("byte_count") + BYTES_PER_OPEN
    total_cost, first_kind_cost, min_id, max_id = files.agg(
        F.sum(cost),
        F.sum(when(_is_not_first_kind(feed), 0).otherwise(cost)),
        F.min("file_id"),
        F.max("file_id"),
    ).first()
    if total_cost is None:
        return files

    parallelism = files.sparkSession.sparkContext.defaultParallelism
    task_size = min(
        BYTES_PER_TASK, max(FEWEST_BYTES_PER_TASK, math.ceil(total_cost / parallelism))
    )
    num_partitions = math.ceil(total_cost / task_size)
    if "payload" in files.columns:
        # Shuffling these rows moves their payloads, and a large table's splits are already even.
        if ordered or num_partitions <= parallelism:
            files = files.repartitionByRange(
                num_partitions, _is_not_first_kind(feed), "file_id"
            )
        return files

    flagged = files.withColumn("follows", _is_not_first_kind(feed))
    span = Span(min_id, max_id)
    offsets_df = with_preceding_aggregates(
        flagged, ["follows"], "file_id", {"ahead": total(cost)}, span
    )
    cost_offset = col("ahead") + when(col("follows"), first_kind_cost).otherwise(0)
    return offsets_df.repartitionById(
        num_partitions, floor(cost_offset / task_size).cast("int")
    )


def _is_not_first_kind(feed: Feed) -> Column:
    return col("file_kind") != (feed.first_kind or "")
