"""Recommend titles to many small shops using nearest-neighbour collaborative filtering.

Independent shops are too diverse for the few segments used by `recommendations`. Here, similarity
is based on the titles two shops have in common, with rarer titles weighted more heavily.

The neighbour search is exact. Each shop is first paired with the top sellers of each of its titles:
all sellers for most titles, and a fixed number for popular (`wide`) titles. This yields a lower
bound on the similarity of its nearest neighbours (`floor`) and an upper bound on what the skipped
matches can add to any similarity (`slack`). If `slack` is below `floor`, the candidates include all
nearest neighbours, and popular titles only need to be scored for candidates that can still reach
`floor`. The cost of this phase scales with the size of the sales data.

The remaining shops fall back to a block-partitioned search over all sellers. If many shops sell
only the same few titles, that search is quadratic and the number of tiles grows accordingly.

Places and titles are encoded as integer IDs, assigned in name order so that ties break by name.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    nth_value,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tallyshed.learning.recommendations import PER_SHOP
from tallyshed.operators.dimensions import join_dimension
from tallyshed.operators.numbering import get_max_id, with_row_ids
from tallyshed.operators.reports import top_k_per_group
from tallyshed.operators.skew import find_hot_keys, replicate_for_salts, add_salt
from tallyshed.plans.sales import filter_by_catalogue, aggregate_sales
from tallyshed.workspace import materialize, get_shuffle_task_count

NUM_NEIGHBOURS = 30
VOTES_PER_NEIGHBOUR = 100
MEETINGS_PER_TILE = 2_000_000
# Round sums so that floating-point summation order does not affect ties.
_ROUNDING_DIGITS = 12
# Relax lower bounds by more than the rounding error so that tied candidates are not pruned.
_ROUNDING_TOLERANCE = 10.0 ** (1 - _ROUNDING_DIGITS)


def recommend_by_neighbours(
    books: DataFrame,
    sales: DataFrame,
    limit: int = PER_SHOP,
    neighbours: int = NUM_NEIGHBOURS,
    votes: int = VOTES_PER_NEIGHBOUR,
) -> DataFrame:
    """Recommend up to `limit` catalogue titles that each named shop has not sold, ranked by `score`.

    Each of a shop's nearest `neighbours` contributes its top `votes` titles by sales. Shops with no
    titles in common with any other shop get no recommendations.
    """
    interactions, shops, titles = _build_interactions(books, sales)
    scores = _score_titles(
        interactions, _find_nearest_neighbours(interactions, neighbours), votes
    )
    recommendations = materialize(
        top_k_per_group(scores, "place", [desc("score"), "title"], limit), "offers"
    )
    with_names = join_dimension(
        recommendations, titles, "title", spread_by="place"
    ).join(shops, "place")
    return with_names.sortWithinPartitions("place", "rank_no").select(
        col("place_name").alias("place"),
        "rank_no",
        col("title_name").alias("title"),
        "score",
    )


def _build_interactions(
    books: DataFrame, sales: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return ID-encoded (place, title) interactions and the place and title name lookups.

    Each interaction has a `weight`, the shop's total weight (`size`) and the title's shop count
    (`sellers`). `share` is the weight divided by `size`, and `pull` is the weight divided by
    `sellers`. Similarity is the dot product of a shop's `pull` and a neighbour's `share`.
    """
    counts = aggregate_sales(sales.filter(isnotnull("place")), "place", "title")
    select_exprs = (
        "place AS place_name",
        "title AS title_name",
        "log1p(sale_count) AS weight",
    )
    weighted_sales = materialize(counts.selectExpr(*select_exprs), "sold")

    seller_counts = weighted_sales.groupBy(col("title_name").alias("title")).agg(
        count("*").alias("sellers")
    )
    catalogue_titles = filter_by_catalogue(seller_counts, books).withColumnRenamed(
        "title", "title_name"
    )
    titles = _index_names(catalogue_titles, "title")
    with_title_ids = join_dimension(
        weighted_sales, titles, "title_name", spread_by="place_name"
    ).drop("title_name")
    catalogue_sales = materialize(with_title_ids.filter(isnotnull("title")), "listed")

    shops = _index_names(
        catalogue_sales.groupBy("place_name").agg(F.sum("weight").alias("size")),
        "place",
    )
    interactions = join_dimension(
        catalogue_sales, shops, "place_name", spread_by="title"
    ).drop("place_name")
    ratios = {
        "share": col("weight") / col("size"),
        "pull": col("weight") / col("sellers"),
    }
    return (
        materialize(interactions, "shelves").withColumns(ratios),
        shops.drop("size"),
        titles.drop("sellers"),
    )


def _index_names(names: DataFrame, id_col: str) -> DataFrame:
    """Assign IDs in `<id_col>_name` order, as 32-bit integers if they fit, to halve ID array size."""
    indexed = with_row_ids(names, id_col, [f"{id_col}_name"])
    id_type = "int" if get_max_id(indexed, id_col) < 2**31 else "bigint"
    return indexed.withColumn(id_col, col(id_col).cast(id_type))


def _score_titles(interactions: DataFrame, nearest: DataFrame, votes: int) -> DataFrame:
    """Score the top titles of each shop's neighbours, excluding titles the shop has already sold."""
    neighbour_titles = interactions.select(
        col("place").alias("neighbour"), "title", "weight", "sellers"
    )
    sort_order = [desc("weight"), desc("sellers"), "title"]
    top_titles = top_k_per_group(neighbour_titles, "neighbour", sort_order, votes)
    title_weights = materialize(
        _collect_title_weights(top_titles, "neighbour"), "ballots"
    )
    neighbour_votes, num_partitions = _fan_out_join(
        nearest, title_weights, "neighbour", "place", width=size("titles")
    )

    # Union in each shop's own titles with a null `likeness`, which marks them for exclusion.
    page = pmod("title", ceil(col("size") / VOTES_PER_NEIGHBOUR)).alias("page")
    sold_titles = _collect_title_weights(interactions, "place", page).drop("page")
    exploded_votes = (
        neighbour_votes.drop("neighbour")
        .unionByName(sold_titles, allowMissingColumns=True)
        .repartition(num_partitions, "place")
        .selectExpr(
            "place",
            "likeness",
            "inline(arrays_zip(titles, weights)) AS (title, weight)",
        )
    )
    scores = exploded_votes.groupBy("place", "title").agg(
        F.round(F.sum(col("likeness") * col("weight")), _ROUNDING_DIGITS).alias(
            "score"
        ),
        bool_or(isnull("likeness")).alias("sold"),
    )
    return scores.filter("NOT sold").drop("sold")


def _collect_title_weights(df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Collect each group's `titles` and `weights` as flat arrays, cheaper to shuffle than structs."""
    entries = sort_array(collect_list(struct("weight", "title"))).alias("entries")
    array_cols = {"titles": col("entries.title"), "weights": col("entries.weight")}
    return df.groupBy(*group_cols).agg(entries).withColumns(array_cols).drop("entries")


def _find_nearest_neighbours(interactions: DataFrame, neighbours: int) -> DataFrame:
    """Find each shop's nearest neighbours.

    Normalising by shop size prevents a shop that sells everything from being similar to all others.
    """
    # Add one as a shop may be a top seller itself, then double to separate `slack` from `floor`.
    sellers_per_title = 2 * (neighbours + 1)
    interactions = interactions.withColumn("wide", col("sellers") > sellers_per_title)
    neighbour_titles = interactions.select(
        "title", col("place").alias("neighbour"), "share", "size"
    )
    ranked = top_k_per_group(
        neighbour_titles, "title", [desc("share"), "neighbour"], sellers_per_title
    )
    top_sellers = materialize(ranked.withColumnRenamed("size", "their_size"), "keenest")
    share_bounds = top_sellers.groupBy("title").agg(
        F.max("share").alias("top_share"), F.min("share").alias("last_share")
    )
    share_bounds = materialize(share_bounds, "spans")

    candidates = _find_candidate_neighbours(
        interactions, top_sellers, share_bounds, neighbours
    )
    shop_bounds = candidates.groupBy("place", "slack").agg(
        F.max("floor").alias("floor")
    )
    fallback_shops = materialize(
        shop_bounds.filter("slack > 0 AND slack >= floor").drop("slack"), "unsure"
    )
    pairs = _compute_candidate_similarity(
        candidates.join(fallback_shops, "place", "left_anti"),
        interactions.filter("wide"),
    )
    if not fallback_shops.isEmpty():
        search_titles = _build_search_titles(
            interactions.join(fallback_shops, "place"), share_bounds
        )
        pairs = pairs.unionByName(
            _search_similar_shops(search_titles, interactions, neighbours)
        )
    nearest = top_k_per_group(
        pairs, "place", [desc("likeness"), "neighbour"], neighbours
    )
    return materialize(nearest.drop("rank_no"), "neighbours")


def _find_candidate_neighbours(
    interactions: DataFrame,
    top_sellers: DataFrame,
    share_bounds: DataFrame,
    neighbours: int,
) -> DataFrame:
    """Find top sellers of a shop's titles whose partial similarity plus `slack` reaches `floor`.

    `part` is the similarity from titles that are not `wide`. `larger` is true if the neighbour is
    the larger shop.
    """
    popular_titles = join_dimension(
        interactions.filter("wide"), share_bounds, "title", spread_by="place"
    )
    # A neighbour's shares sum to 1, so their contribution is also bounded by the maximum `pull`.
    slack = least(F.sum(col("pull") * col("last_share")), F.max("pull"))
    shop_slack = materialize(
        popular_titles.groupBy("place").agg(slack.alias("slack")), "slacks"
    )
    with_slack = join_dimension(
        interactions.drop("share"), shop_slack, "place", spread_by="title"
    ).fillna({"slack": 0.0})
    matches, num_partitions = _fan_out_join(
        with_slack, top_sellers, "title", "place", keys=interactions
    )

    # Bucket the candidates of very large shops. Any bucket's lower bound also holds for the shop.
    num_buckets = ceil(col("size") * (neighbours + 1) / MEETINGS_PER_TILE)
    contributions = matches.filter("place != neighbour").select(
        "place",
        "slack",
        "wide",
        pmod("neighbour", num_buckets).alias("lot"),
        (col("their_size") > col("size")).alias("larger"),
        (col("pull") * col("share")).alias("part"),
        "neighbour",
    )
    long_tail_contribution = when(col("wide"), 0).otherwise(col("part"))
    partial_scores = (
        contributions.repartition(num_partitions, "place", "lot")
        .groupBy("place", "lot", "neighbour", "slack", "larger")
        .agg(F.sum("part").alias("found"), F.sum(long_tail_contribution).alias("part"))
    )
    # The frame ends at the current row, so rows before the k-th get a zero bound and are all kept.
    bucket_window = Window.partitionBy("place", "lot").orderBy(desc("found"))
    kth_score = nth_value("found", max(neighbours, 1))
    lower_bound = zeroifnull(
        kth_score.over(bucket_window.rowsBetween(Window.unboundedPreceding, 0))
        - _ROUNDING_TOLERANCE
    )
    candidates = partial_scores.withColumn("floor", lower_bound).filter(
        "found + slack >= floor"
    )
    return materialize(candidates.drop("lot", "found"), "leads")


def _compute_candidate_similarity(
    candidates: DataFrame, popular_titles: DataFrame
) -> DataFrame:
    """Compute the exact similarity (`likeness`) of each candidate pair.

    The smaller shop's popular titles are looked up in the larger shop.
    """

    def choose_by_size(if_larger: str, otherwise: str) -> Column:
        return when(col("larger"), col(if_larger)).otherwise(col(otherwise))

    pair_keys = ["place", "neighbour"]
    shop_titles = popular_titles.select(
        col("place").alias("shop"), "title", "pull", "share"
    )
    incomplete_pairs = candidates.filter("slack > 0").select(
        *pair_keys, "larger", choose_by_size(*pair_keys).alias("shop")
    )
    pair_titles, num_partitions = _fan_out_join(incomplete_pairs, shop_titles, "shop")
    larger_shop = choose_by_size("neighbour", "place")
    factor = choose_by_size("pull", "share")
    probes = pair_titles.select(
        *pair_keys, "larger", larger_shop.alias("shop"), factor.alias("factor"), "title"
    )
    contributions = _sort_merge_join(
        probes, shop_titles, ["shop", "title"], num_partitions
    ).select(
        *pair_keys, (col("factor") * choose_by_size("share", "pull")).alias("part")
    )
    similarity = F.round(F.sum("part"), _ROUNDING_DIGITS).alias("likeness")
    return (
        contributions.unionByName(candidates.select(*contributions.columns))
        .groupBy(*pair_keys)
        .agg(similarity)
    )


def _build_search_titles(interactions: DataFrame, share_bounds: DataFrame) -> DataFrame:
    """Compute the `deferred` flag and pruning thresholds for each (place, title) to be searched.

    Popular titles are deferred if their combined contribution cannot reach `floor`. `needed` is the
    minimum similarity a nearest neighbour must have from the other titles alone. A seller whose
    share of a title is below `least_share` cannot reach `floor`, regardless of its other titles.
    """
    shop_window = Window.partitionBy("place")
    lower_bound = col("floor")
    max_score = col("pull") * col("top_share")
    # Defer less than half of the lower bound, so that few pairs survive to be scored in full.
    is_deferred = (
        F.sum(max_score).over(shop_window.orderBy(desc("sellers"), "title"))
        < lower_bound / 2
    )
    min_similarity = lower_bound - F.sum(
        when(col("deferred"), max_score).otherwise(0)
    ).over(shop_window)
    min_share = (lower_bound - (F.sum(max_score).over(shop_window) - max_score)) / col(
        "pull"
    )
    flagged = join_dimension(
        interactions, share_bounds, "title", spread_by="place"
    ).withColumn("deferred", is_deferred)
    thresholds = min_similarity.alias("needed"), min_share.alias("least_share")
    return materialize(
        flagged.select("place", "title", "pull", "deferred", *thresholds), "tastes"
    )


def _find_eligible_sellers(
    search_titles: DataFrame, interactions: DataFrame
) -> DataFrame:
    """Return sellers of the search titles whose share meets at least one shop's threshold."""
    min_shares = materialize(
        search_titles.groupBy("title").agg(F.min("least_share").alias("enough")),
        "wanted",
    )
    neighbour_titles = interactions.select(
        col("place").alias("neighbour"), "title", "share"
    )
    sellers = join_dimension(
        neighbour_titles, min_shares, "title", spread_by="neighbour"
    ).filter("share >= enough")
    return materialize(sellers.drop("enough"), "sellers")


def _search_similar_shops(
    search_titles: DataFrame, interactions: DataFrame, neighbours: int
) -> DataFrame:
    """Search all sellers of the titles and compute `likeness` for those that can reach `floor`."""
    probe_titles = search_titles.filter("NOT deferred")
    deferred_titles = search_titles.filter("deferred")
    probe_sellers = _find_eligible_sellers(probe_titles, interactions)
    deferred_sellers = _find_eligible_sellers(deferred_titles, interactions)

    # Near-square tiles minimise replication. With few query shops, sellers aren't replicated at all.
    num_tiles = _estimate_join_partitions(probe_titles, probe_sellers, "title")
    height = search_titles.agg(
        count("*") + neighbours * count_distinct("place")
    ).first()[0]
    width = probe_sellers.count() + deferred_sellers.count()
    grid_rows = min(num_tiles, max(1, math.isqrt(num_tiles * height // width)))
    grid_cols = math.ceil(num_tiles / grid_rows)

    def partition_by_tile(df: DataFrame, shop_col: str, *columns: str) -> DataFrame:
        # Replicate places along grid rows and neighbours along columns, so each pair is in one tile.
        num_buckets, num_replicas = (
            (grid_rows, grid_cols) if shop_col == "place" else (grid_cols, grid_rows)
        )
        bucket = pmod(F.hash(shop_col), lit(num_buckets))
        replica = col("copy")
        tile = (
            bucket * grid_cols + replica
            if shop_col == "place"
            else replica * grid_cols + bucket
        )
        replicated = df.withColumn(
            "copy", explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        tiled = replicated.select(tile.alias("tile"), shop_col, "title", *columns)
        # Spark's size estimates ignore the replication, so prevent it from choosing a broadcast join.
        return tiled.repartitionById(grid_rows * grid_cols, "tile").hint("merge")

    pair_keys = ["tile", "place", "neighbour"]
    tiled_sellers = partition_by_tile(probe_sellers, "neighbour", "share")
    matches = partition_by_tile(probe_titles, "place", "pull", "needed").join(
        tiled_sellers, ["tile", "title"]
    )
    partial_scores = (
        matches.filter("place != neighbour")
        .groupBy(*pair_keys, "needed")
        .agg(_similarity_expr().alias("found"))
    )
    with_deferred = (
        partial_scores.filter("found >= needed")
        .join(
            partition_by_tile(deferred_titles, "place", "pull"),
            ["tile", "place"],
            "left",
        )
        .join(
            partition_by_tile(deferred_sellers, "neighbour", "share"),
            ["tile", "neighbour", "title"],
            "left",
        )
    )
    similarity = F.round(
        F.max("found") + zeroifnull(_similarity_expr()), _ROUNDING_DIGITS
    )
    return (
        with_deferred.groupBy(*pair_keys).agg(similarity.alias("likeness")).drop("tile")
    )


def _fan_out_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    spread_by: str | None = None,
    *,
    keys: DataFrame | None = None,
    width: Column | int = 1,
) -> tuple[DataFrame, int]:
    """Run a salted one-to-many join, and return the result and the partition count it needs.

    Args:
        keys: a DataFrame with the same `join_key` values as `df` that is cheaper to compute.
        width: the number of rows that each lookup row will be exploded into.
    """
    keys = df if keys is None else keys
    num_partitions = _estimate_join_partitions(keys, lookup, join_key, width)
    hot_keys = find_hot_keys(keys, [join_key])
    salted = add_salt(df, [join_key], hot_keys, "salt", spread_by)
    matches = _sort_merge_join(
        salted,
        replicate_for_salts(lookup, [join_key], hot_keys, "salt"),
        [join_key, "salt"],
        num_partitions,
    )
    return matches.drop("salt"), num_partitions


def _sort_merge_join(
    df: DataFrame, lookup: DataFrame, join_keys: list[str], num_partitions: int
) -> DataFrame:
    # An explicit count stops AQE from coalescing partitions with small input but large output.
    return df.repartition(num_partitions, *join_keys).join(
        lookup.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )


def _estimate_join_partitions(
    df: DataFrame, lookup: DataFrame, join_key: str, width: Column | int = 1
) -> int:
    """Estimate the partition count needed to aggregate and rank the join output in memory."""
    left_counts = df.groupBy(join_key).agg(count("*").alias("height"))
    right_counts = lookup.groupBy(join_key).agg(F.sum(lit(width)).alias("width"))
    match_count = (
        left_counts.join(right_counts, join_key)
        .agg(F.sum(col("height") * col("width")))
        .first()[0]
        or 0
    )
    return max(
        get_shuffle_task_count(df.sparkSession),
        math.ceil(match_count / MEETINGS_PER_TILE),
    )


def _similarity_expr() -> Column:
    return F.sum(col("pull") * col("share"))
