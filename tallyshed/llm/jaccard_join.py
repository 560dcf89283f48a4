"""An exact self-join of documents by the Jaccard similarity of their word shingles.

Texts are ASCII-lowercased and split on ASCII whitespace. Each document is represented by its set of
distinct shingles of `shingle_size` words. A shorter text has one shingle; a null or blank text has
none and matches nothing. Two rows are linked if their Jaccard similarity is at least
`threshold_pct` percent. Each row is a separate document, even if it is repeated or has a null id.

Matching pairs are never materialized. Equivalent documents are collapsed into one weighted set (see
`shingles`). Candidate sets are co-located by `tiles`, where `skip_join` compares them and returns
link counts and a spanning forest with the same connected components as the similarity graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyshed.llm.columns import pack_row, text_or_empty, unpack_row
from tallyshed.llm.shingles import profile_shingles
from tallyshed.llm.sieve import flag_candidate_keys
from tallyshed.llm.tiles import SHINGLES_PER_SLICE, find_links
from tallyshed.operators.components import connected_components
from tallyshed.operators.skew import lookup_join
from tallyshed.workspace import materialize


def cluster_near_duplicates(
    docs_df: DataFrame,
    shingle_size: int = 5,
    threshold_pct: int = 80,
    slice_size: int = SHINGLES_PER_SLICE,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each document.

    `n_links` counts the other rows linked to the document. `component_id` is the minimum id in its
    connected component, including its own, and is null only if all those ids are null.
    `slice_size` does not affect the result.
    """
    clusters_df = _build_clusters(docs_df, shingle_size, threshold_pct, slice_size)
    return clusters_df.select(
        "doc_id", col("size").alias("n_shingles"), "component_id", "n_links"
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_size: int = 5, threshold_pct: int = 80
) -> DataFrame:
    """Keep one unmodified row per component, choosing the smallest id. Null ids rank last."""
    linked_df = _build_clusters(
        docs_df, shingle_size, threshold_pct, SHINGLES_PER_SLICE
    ).filter("n_links > 0")
    doc_key = struct("doc_id", "text_hash").alias("identity")
    members_df = materialize(
        linked_df.select(doc_key, "component").distinct(), "members"
    )

    packed_df = pack_row(
        docs_df, "doc_id", xxhash64(text_or_empty()).alias("text_hash")
    )
    packed_df = flag_candidate_keys(
        packed_df, col("text_hash"), members_df.select("identity.text_hash")
    )
    sort_key = struct(
        isnull("doc_id").alias("no_id"), "doc_id", monotonically_increasing_id()
    )
    candidates_df = packed_df.filter("suspect").select(
        "row", doc_key, sort_key.alias("claim")
    )
    candidates_df = materialize(candidates_df, "suspects")
    candidate_keys_df = candidates_df.select("identity", "claim").join(
        members_df, "identity", "left"
    )
    singleton_key = when(isnull("component"), col("claim"))
    representatives_df = candidate_keys_df.groupBy("component", singleton_key).agg(
        F.min("claim").alias("claim")
    )
    deduplicated_df = candidates_df.join(
        representatives_df, "claim", "left_semi"
    ).select("row")
    return unpack_row(
        packed_df.filter(~col("suspect")).select("row").union(deduplicated_df)
    )


def _build_clusters(
    docs_df: DataFrame, shingle_size: int, threshold_pct: int, slice_size: int
) -> DataFrame:
    if shingle_size < 1 or not 0 < threshold_pct <= 100:
        raise ValueError("width must be positive and percent from 1 to 100")
    profiles_df, sets_df = profile_shingles(docs_df, shingle_size, threshold_pct)
    nonempty_df = profiles_df.filter("size > 0")
    groups_df = nonempty_df.groupBy("kind").agg(
        count("*").alias("weight"),
        F.min("doc_id").alias("first_id"),
        F.min("set_id").alias("set_id"),
    )
    groups_df = materialize(groups_df, "kinds")
    links_df = find_links(
        sets_df, groups_df.select("set_id", "weight"), threshold_pct, slice_size
    )
    summaries_df = materialize(_summarize_group_links(groups_df, links_df), "outcomes")
    singleton_exprs = ("0L AS n_links", "NULL AS component", "doc_id AS component_id")
    empty_docs_df = profiles_df.filter("size = 0").selectExpr(
        "doc_id", "text_hash", "size", *singleton_exprs
    )
    return _expand_to_documents(nonempty_df, summaries_df, threshold_pct).unionByName(
        empty_docs_df
    )


def _summarize_group_links(groups_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Return the cross-group link count, component and component's minimum id for each `kind`."""
    forest_df = links_df.filter("set_id != root").select("set_id", "root").distinct()
    labels_df = connected_components(forest_df).toDF("set_id", "label")
    link_counts_df = links_df.groupBy("set_id").agg(F.sum("links").alias("links"))
    linked_df = materialize(
        groups_df.join(link_counts_df, "set_id").join(labels_df, "set_id"),
        "linked-kinds",
    )
    min_ids_df = linked_df.groupBy("label").agg(F.min("first_id").alias("first_id"))
    joined_df = lookup_join(
        linked_df.drop("first_id"), min_ids_df, ["label"], spread_by="set_id"
    )
    joined_df = joined_df.select(
        "kind", "links", "label", col("first_id").alias("least_id")
    )
    return groups_df.join(joined_df, "kind", "left").select(
        "kind",
        "weight",
        zeroifnull("links").alias("links"),
        coalesce(col("label").cast("string").cast("binary"), "kind").alias("component"),
        coalesce("least_id", "first_id").alias("first_id"),
    )


def _expand_to_documents(
    profiles_df: DataFrame, summaries_df: DataFrame, threshold_pct: int
) -> DataFrame:
    """Join each group's summary back to its documents.

    Distinct sets within a group (`kind`) overlap only in the group's shared shingles. If that
    overlap is below the threshold, its documents link only to identical sets and to other groups.
    """
    below_threshold = col("n_shared") * (100 + threshold_pct) < 2 * threshold_pct * col(
        "size"
    )
    docs_df = profiles_df.select(
        "doc_id", "text_hash", "size", "n_shared", "kind", "own_set", "place"
    )
    identical_sets = docs_df.filter(below_threshold).groupBy("own_set")
    identical_sets = identical_sets.agg(
        count("*").alias("equals"), F.min("doc_id").alias("equal_id")
    )
    docs_df = lookup_join(
        docs_df.filter(below_threshold), identical_sets, ["own_set"], spread_by="place"
    ).unionByName(docs_df.filter(~below_threshold), allowMissingColumns=True)
    is_isolated = below_threshold & (col("links") == 0)
    return lookup_join(docs_df, summaries_df, ["kind"], spread_by="place").select(
        "doc_id",
        "text_hash",
        "size",
        (col("links") + coalesce("equals", "weight") - 1).alias("n_links"),
        when(is_isolated, col("own_set"))
        .otherwise(col("component"))
        .alias("component"),
        when(is_isolated, col("equal_id"))
        .otherwise(col("first_id"))
        .alias("component_id"),
    )
