"""Partition candidate sets into tiles of bounded size for the similarity join.

Candidates come from prefix filtering: the rarest common shingle of two matching sets appears early
in both. Each set is therefore indexed by its prefix shingles and routed to their buckets. A
shingle's bucket (`home`) is the lowest set id in its posting list, so shingles with similar lists
share a bucket and a set is shuffled once for all of them.

An oversized bucket is split into slices, and a tile pairs two slices. Such skew mostly comes from
one large cluster of near-duplicates, which need no pairwise comparison. Sets within half the
maximum distance of the cluster's consensus set form its *core*, and they all match each other
because Jaccard distance satisfies the triangle inequality.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyshed.llm import skip_join
from tallyshed.operators.skew import Splits, find_hot_keys, lookup_join
from tallyshed.workspace import materialize, get_shuffle_task_count

# Approximate slice capacity in shingles. Each set also counts for a fixed overhead.
SHINGLES_PER_SLICE = 1 << 19
_SHINGLES_PER_SET = 256
_THINNEST_SLICE = 1 / 32


def find_links(
    sets: DataFrame, weights: DataFrame, threshold_pct: int, slice_size: int
) -> DataFrame:
    """Find similar sets and return rows of (set_id, root, links).

    `root` is a set in the same connected component, and `links` is the total weight of the matches.
    A set may have several rows, whose `links` should be summed.

    Args:
        sets: rows of (set_id, size, shared), with the shared shingles in one global order.
        weights: rows of (set_id, weight) for the sets to include.
    """
    load = least((col("n_shared") + _SHINGLES_PER_SET) / slice_size, lit(1))
    routes = materialize(
        _route_sets(sets, weights, threshold_pct).withColumn("load", load), "routes"
    )
    hot_keys = find_hot_keys(routes, ["home"])
    cores = _compute_cores(sets, routes, hot_keys, threshold_pct)
    totals = cores.groupBy("core").agg(
        F.min("set_id").alias("root"), F.sum("weight").alias("all")
    )
    core_links = lookup_join(cores, totals, ["core"], spread_by="set_id").selectExpr(
        "set_id", "root", "all - weight AS links"
    )

    # Assign each bucket's tiles to tasks round-robin, which balances better than hash partitioning.
    num_tasks = get_shuffle_task_count(sets.sparkSession)
    tile_keys = ["task", "home", "low", "high"]
    task_id = expr(
        f"int(pmod(hash(home) + high * (high + 1) div 2 + low, {num_tasks}))"
    )
    tile_links = (
        tiled(routes.join(cores.drop("weight"), "set_id", "left"), hot_keys)
        .join(sets.hint("merge"), "set_id")
        .withColumn("other", explode(sequence("first_other", "last_other")))
        .withColumns(
            {"low": least("slice", "other"), "high": greatest("slice", "other")}
        )
        .withColumn("task", task_id)
        .select(
            *tile_keys, "slice", "core", "set_id", "weight", "size", "shared", "posted"
        )
        .repartitionById(num_tasks, "task")
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda table: skip_join.join_tile(table, threshold_pct),
            skip_join.RESULT_SCHEMA,
        )
    )
    return materialize(tile_links.union(core_links.filter("links > 0")), "links")


def tiled(routes: DataFrame, busy: Splits) -> DataFrame:
    """Assign each route a `slice` of its bucket and the range of slices to compare it with.

    A bucket's first slices are reserved for its largest core and are not compared with each other.
    Slices are made smaller if a tile would otherwise exceed one task's share of the total work.
    """
    is_core = isnotnull("core")
    loads = routes.groupBy("home", "core").agg(F.sum("load").alias("load"))
    main_core = F.max(when(is_core, struct("load", "core")))
    bucket_loads = loads.groupBy("home").agg(
        main_core["core"].alias("main_core"),
        zeroifnull(main_core["load"]).alias("inner"),
        (F.sum("load") - zeroifnull(main_core["load"])).alias("outer"),
    )
    inner = col("inner")
    outer = col("outer")
    in_main_core = col("core") == col("main_core")
    bucket_loads = materialize(bucket_loads.filter(outer > 0), "crowds")
    total_cost = bucket_loads.agg(F.sum(outer * (inner + outer / 2))).first()[0] or 0
    slice_load = min(
        1,
        max(
            _THINNEST_SLICE,
            math.sqrt(total_cost / get_shuffle_task_count(routes.sparkSession)),
        ),
    )
    slice_counts = bucket_loads.withColumns(
        {n: ceil(col(n) / slice_load) for n in ("inner", "outer")}
    )
    set_hash = xxhash64("set_id")
    slice_columns = {
        "slice": when(in_main_core, pmod(set_hash, inner)).otherwise(
            inner + pmod(set_hash, outer)
        ),
        "first_other": when(in_main_core, inner).otherwise(0),
        "last_other": inner + outer - 1,
    }
    joined = lookup_join(
        routes, slice_counts, ["home"], spread_by="set_id", splits=busy
    )
    return joined.withColumns(slice_columns)


def _route_sets(sets: DataFrame, weights: DataFrame, threshold_pct: int) -> DataFrame:
    """Return a row per set and bucket (`home`), with its indexed shingle positions in `posted`."""
    prefixes = sets.selectExpr(
        "set_id",
        "size",
        "bigint(size(shared)) AS n_shared",
        f"slice(shared, 1, int(size(shared) - ({threshold_pct} * size + 99) div 100 + 1)) AS prefix",
    )
    postings = materialize(prefixes.join(weights, "set_id"), "prefixes").select(
        "set_id",
        "size",
        "n_shared",
        "weight",
        posexplode("prefix").alias("at", "shingle"),
    )
    # At least one set must have the shingle early enough to be the smaller set of a matching pair.
    is_early = (col("n_shared") - col("at")) * (
        100 + threshold_pct
    ) >= 2 * threshold_pct * col("size")
    can_match = (count("*") > 1) & bool_or(is_early)
    buckets = postings.groupBy("shingle").agg(
        when(can_match, F.min("set_id")).alias("home")
    )
    return (
        lookup_join(
            postings, buckets.dropna().hint("merge"), ["shingle"], spread_by="set_id"
        )
        .groupBy("set_id", "home", "weight", "n_shared")
        .agg(collect_list("at").alias("posted"))
    )


def _compute_cores(
    sets: DataFrame, routes: DataFrame, busy: Splits, threshold_pct: int
) -> DataFrame:
    """Return (set_id, weight, core) for sets close to the consensus of their largest bucket."""
    large_buckets = (
        routes.groupBy("home").agg(F.sum("load").alias("crowd")).filter("crowd > 1")
    )
    skewed_routes = lookup_join(
        routes, large_buckets, ["home"], spread_by="set_id", splits=busy
    )
    largest_bucket = F.max(struct("crowd", "home"))["home"].alias("home")
    clusters = materialize(
        skewed_routes.groupBy("set_id", "weight").agg(largest_bucket), "families"
    )
    if clusters.isEmpty():
        return clusters.withColumnRenamed("home", "core").limit(0)

    members = materialize(clusters.join(sets, "set_id"), "members")
    cluster_sizes = clusters.groupBy("home").agg(count("*").alias("members"))
    by_shingle = members.select("home", explode("shared").alias("shingle")).groupBy(
        "home", "shingle"
    )
    consensus = (
        lookup_join(
            by_shingle.count(),
            cluster_sizes,
            ["home"],
            spread_by="shingle",
            splits=busy,
        )
        .filter(2 * col("count") > col("members"))
        .groupBy("home")
        .agg(sort_array(collect_list("shingle")).alias("consensus"))
    )
    overlap = size(array_intersect("shared", "consensus")).cast("bigint")
    combined_size = col("size") + size("consensus")
    return materialize(
        lookup_join(
            members, consensus, ["home"], spread_by="set_id", splits=busy
        ).filter(
            (300 + threshold_pct) * overlap >= (100 + threshold_pct) * combined_size
        )
        # Use the consensus hash as the id, so a cluster spanning several buckets has one core.
        .select("set_id", "weight", xxhash64("consensus").alias("core")),
        "cores",
    )
