"""Connected components by randomized contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
pass merges every node into its neighbor with the lowest hash, shrinking the graph by a constant
fraction. The number of passes is therefore logarithmic in component size, even for a long chain,
and the total cost is a small multiple of the first pass. The initial passes use the lowest node id
instead of the lowest hash, which immediately resolves the common case of shallow components.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from tallyshed.operators.skew import Splits, find_hot_keys, lookup_join
from tallyshed.workspace import run_concurrently, materialize

ORDERED_PASSES = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge table with a representative node of its `component`."""
    spark = edges.sparkSession
    edges = materialize(edges.toDF("node", "other"), "edges")
    passes: list[tuple[DataFrame, Splits]] = []
    while not passes or not edges.isEmpty():
        symmetric_edges = edges.union(edges.select("other", "node"))
        leaders = _select_leaders(symmetric_edges, seed=len(passes))
        leaders, hot_keys = run_concurrently(
            spark,
            [
                lambda: materialize(leaders, "leaders"),
                lambda: find_hot_keys(symmetric_edges, ["node"]),
            ],
        )
        passes.append((leaders, hot_keys))
        edges = materialize(_contract_edges(edges, leaders, hot_keys), "edges")

    labels = passes.pop()[0].toDF("node", "component")
    for leaders, hot_keys in reversed(passes):
        leader_labels = labels.toDF("leader", "component")
        labels = lookup_join(
            leaders,
            leader_labels,
            ["leader"],
            "left",
            spread_by="node",
            splits=hot_keys,
        )
        labels = labels.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return labels


def _select_leaders(symmetric_edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        priority = lit(0) if seed < ORDERED_PASSES else xxhash64(lit(seed), node_col)
        return struct(priority.alias("draw"), col(node_col).alias("node"))

    min_key = least(F.min(sort_key("other")), sort_key("node"))
    return symmetric_edges.groupBy("node").agg(min_key["node"].alias("leader"))


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, hot_keys: Splits
) -> DataFrame:
    for _ in ("one end", "the other end"):
        joined = lookup_join(edges, leaders, ["node"], splits=hot_keys)
        edges = joined.select(col("other").alias("node"), col("leader").alias("other"))
    sorted_endpoints = [
        least("node", "other").alias("node"),
        greatest("node", "other").alias("other"),
    ]
    return (
        edges.filter(col("node") != col("other")).select(*sorted_endpoints).distinct()
    )
