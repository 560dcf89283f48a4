"""Salted equi-joins for skewed join keys.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle, which excludes the most common case here: joining rows to an aggregate. These joins detect
hot keys first and salt only those, so other keys cost the same as in a plain join. The choice of
hot keys affects only partitioning, never the result.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tallyshed.operators.frequent import frequent_items
from tallyshed.workspace import get_shuffle_task_count

# Each split of a hot key is a quarter of a task's rows, so two splits can safely share a task.
SPLITS_PER_TASK = 4
MAX_HOT_KEYS = 1000
# Below this many rows, hashing is too uneven for salting to help.
MIN_ROWS_PER_SPLIT = 50

Splits = Mapping[int, int]
"""Maps each hot key's 64-bit hash to its number of splits (salt buckets)."""


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> Splits:
    """Find keys too large for one task, using a fixed-size sketch and without shuffling rows."""
    total_splits = SPLITS_PER_TASK * get_shuffle_task_count(df.sparkSession)
    max_keys = min(total_splits, MAX_HOT_KEYS)
    frequent_df = frequent_items(df, xxhash64(*on), max_keys, tracked=16 * max_keys)
    splits = {
        key_hash: min(
            math.ceil(total_splits * count / total_rows), count // MIN_ROWS_PER_SPLIT
        )
        for key_hash, count, total_rows in frequent_df.collect()
    }
    return {
        key_hash: num_splits
        for key_hash, num_splits in splits.items()
        if num_splits > 1
    }


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    spread_by: str | None = None,
    splits: Splits | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table of any size with few rows per key.

    Args:
        how: `inner`, `left`, `left_semi` or `left_anti`.
        null_safe: whether null join keys match each other.
        spread_by: the column hashed to compute the salt, which should vary within a key. If
            omitted, all columns are hashed, which prevents column pruning.
        splits: a result of `find_hot_keys`, if already known or cheaper to get from another table.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    splits = find_hot_keys(df, on) if splits is None else splits
    join_keys = list(on)
    if splits:
        df = add_salt(df, on, splits, "_salt", spread_by)
        lookup_df = replicate_for_salts(lookup_df, on, splits, "_salt")
        join_keys.append("_salt")
    lookup_aliases = {key: f"_lookup_{key}" for key in join_keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) if null_safe else col(key) == col(alias)
        for key, alias in lookup_aliases.items()
    ]
    joined_df = df.join(
        lookup_df.withColumnsRenamed(lookup_aliases), join_conditions, how
    )
    return joined_df.drop("_salt", *lookup_aliases.values())


def many_to_many_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join two tables with duplicate keys on both sides, returning every matching pair.

    Cost scales with output size, so keys are weighted by match count. Each hot key is split into a
    grid of near-square tiles to minimise row replication. Both inputs are read twice. Reports that
    only aggregate the matches should pre-aggregate each side instead.
    """
    num_tasks = get_shuffle_task_count(left_df.sparkSession)
    left_splits, right_splits = _allocate_join_splits(
        left_df, right_df, on, SPLITS_PER_TASK * num_tasks
    )
    left_df = replicate_for_salts(
        add_salt(left_df, on, left_splits, "_row"), on, right_splits, "_column"
    )
    right_df = replicate_for_salts(
        add_salt(right_df, on, right_splits, "_column"), on, left_splits, "_row"
    )

    # Assign each key's tiles to tasks round-robin, which balances better than hashing. The fixed
    # partition count also stops AQE from coalescing partitions with small input but large output.
    tile_id = col("_row") * _split_count_expr(on, right_splits) + col("_column")
    task_id = pmod(pmod(F.hash(*on), lit(num_tasks)) + tile_id, lit(num_tasks))
    left_df, right_df = (
        df.withColumn("_task", task_id).repartitionById(num_tasks, "_task")
        for df in (left_df, right_df)
    )
    # Force a sort-merge join: size estimates ignore replicated rows, so broadcasting is unsafe.
    tile_cols = ["_task", "_row", "_column"]
    return left_df.join(right_df.hint("merge"), [*tile_cols, *on]).drop(*tile_cols)


def _allocate_join_splits(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], total_tiles: int
) -> tuple[Splits, Splits]:
    """Return (left, right) splits, allocating tiles to hot keys by their share of all matches."""
    left_counts = left_df.groupBy(*on).agg(F.count("*").alias("height"))
    right_counts = right_df.groupBy(*on).agg(F.count("*").alias("width"))
    key_counts = left_counts.join(right_counts, list(on))
    match_count = col("height").cast("double") * col("width")
    share = match_count / key_counts.agg(F.sum(match_count)).scalar()
    hot_keys = (
        key_counts.select(xxhash64(*on), "height", "width", share.alias("share"))
        .orderBy(desc("share"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    left_splits, right_splits = {}, {}
    for key_hash, left_rows, right_rows, key_share in hot_keys:
        tiles = max(1, int(total_tiles * key_share))
        min_rows, max_rows = sorted((left_rows, right_rows))
        small_side_splits = max(
            1,
            min(
                math.isqrt(tiles * min_rows // max_rows), min_rows // MIN_ROWS_PER_SPLIT
            ),
        )
        num_left, num_right = (
            (small_side_splits, tiles // small_side_splits)
            if left_rows < right_rows
            else (tiles // small_side_splits, small_side_splits)
        )
        if num_left > 1:
            left_splits[key_hash] = num_left
        if num_right > 1:
            right_splits[key_hash] = num_right
    return left_splits, right_splits


def _split_count_expr(on: Sequence[str], splits: Splits) -> Column:
    if not splits:
        return lit(1)
    # Check set membership first because a Spark map lookup is a linear scan.
    hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in on)})"
    hashes = ", ".join(f"{key_hash}L" for key_hash in splits)
    entries = ", ".join(
        f"{key_hash}L, {num_splits}" for key_hash, num_splits in splits.items()
    )
    return expr(f"if({hash_sql} IN ({hashes}), map({entries})[{hash_sql}], 1)")


def add_salt(
    df: DataFrame,
    on: Sequence[str],
    splits: Splits,
    salt_col: str,
    spread_by: str | None = None,
) -> DataFrame:
    """Add a salt column that distributes each hot key's rows across its splits."""
    # The salt must be deterministic so that a retried task sends each row to the same partition.
    hash_cols = [spread_by] if spread_by else [*df.columns, spark_partition_id()]
    return df.withColumn(
        salt_col, pmod(F.hash(*hash_cols), _split_count_expr(on, splits))
    )


def replicate_for_salts(
    df: DataFrame, on: Sequence[str], splits: Splits, salt_col: str
) -> DataFrame:
    """Add a salt column, replicating each row once per salt value of its key."""
    return df.withColumn(
        salt_col, explode(sequence(lit(0), _split_count_expr(on, splits) - 1))
    )
