"""Score hosts by propagating trust and distrust through the link graph.

Good hosts seldom link to bad ones. Trust therefore propagates from trusted seeds along the links
(Gyöngyi, Garcia-Molina and Pedersen, "Combating web spam with TrustRank", 2004), and distrust
propagates from blocked seeds along the reversed links (Krishnan and Raj, "Web spam detection
with anti-trust rank", 2006). Both are personalized PageRank, computed in the same Spark jobs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from tallyshed.operators.skew import (
    find_hot_keys,
    lookup_join,
    replicate_for_salts,
    add_salt,
)
from tallyshed.workspace import materialize, get_shuffle_task_count

_NODE_KEY_COLUMNS = ["forward", "host"]
_STEPS_PER_STAGE = 5


def propagate_trust(
    links: DataFrame, seeds_df: DataFrame, damping: float = 0.85, steps: int = 20
) -> DataFrame:
    """Compute `trust` and `distrust` for each `host` within `steps` hops of a seed.

    Each score is normalized to a mean of 1 over these hosts, or is 0 everywhere if it has no seeds.
    A random walk that reaches a dangling node restarts at the seeds.

    Args:
        links: edges as (host, target). Duplicate edges count once; self-loops and edges with a
            null endpoint are ignored.
        seeds_df: rows of (host, trusted, blocked), where the last two are seed weights. Weights
            are summed per host, ignoring null and non-positive values.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    seed_weights_df = seeds_df.selectExpr(
        "host",
        "stack(2, true, double(trusted), false, double(blocked)) AS (forward, mass)",
    )
    ranks_df = _run_power_iteration(
        _build_transitions(links),
        seed_weights_df.filter("host IS NOT NULL AND mass > 0"),
        damping,
        steps,
    )

    directions = {"trust": col("forward"), "distrust": ~col("forward")}
    agg_exprs = [
        F.sum(when(condition, col("mass")).otherwise(0)).alias(name)
        for name, condition in directions.items()
    ]
    scores_df = materialize(ranks_df.groupBy("host").agg(*agg_exprs), "visits")
    means = scores_df.agg(*(avg(name).alias(name) for name in directions)).first()
    return scores_df.withColumns(
        {name: col(name) / (means[name] or 1.0) for name in directions}
    )


def host_verdict(ratio: float = 1.0, min_distrust: float = 1.0) -> Column:
    """Return `block` if distrust >= `min_distrust` and distrust > `ratio` * trust, else `allow`.

    `min_distrust`, which defaults to the mean, prevents a negligible distrust score from blocking a
    host with zero trust. A host without scores is allowed.
    """
    is_distrusted = (col("distrust") >= min_distrust) & (
        col("distrust") > ratio * col("trust")
    )
    return when(is_distrusted, "block").otherwise("allow")


def _build_transitions(links: DataFrame) -> DataFrame:
    """Return each edge in both directions, with its source's out-degree in that direction."""
    edges_df = (
        links.filter(col("host") != col("target")).select("host", "target").distinct()
    )
    bidirectional_df = materialize(edges_df, "links").selectExpr(
        "stack(2, true, host, target, false, target, host) AS (forward, host, target)"
    )
    degrees_df = bidirectional_df.groupBy(*_NODE_KEY_COLUMNS).agg(
        count("*").alias("degree")
    )
    return materialize(
        lookup_join(
            bidirectional_df, degrees_df, _NODE_KEY_COLUMNS, spread_by="target"
        ),
        "moves",
    )


def _run_power_iteration(
    transitions_df: DataFrame, seeds_df: DataFrame, damping: float, steps: int
) -> DataFrame:
    """Run power iteration. Edges are shuffled and sorted once; each step shuffles only scores."""

    def sum_mass_by_node(df: DataFrame) -> DataFrame:
        return df.groupBy(*_NODE_KEY_COLUMNS).agg(F.sum("mass").alias("mass"))

    hot_keys = find_hot_keys(transitions_df, _NODE_KEY_COLUMNS)
    # Without hot keys the join is unsalted, so it needs no shuffle beyond the aggregation's.
    join_keys = [*_NODE_KEY_COLUMNS, "salt"] if hot_keys else _NODE_KEY_COLUMNS
    salted_df = add_salt(transitions_df, _NODE_KEY_COLUMNS, hot_keys, "salt", "target")
    salted_df = salted_df.repartition(
        get_shuffle_task_count(transitions_df.sparkSession), *join_keys
    ).sortWithinPartitions(*join_keys)
    ranks_df = seeds_df = materialize(sum_mass_by_node(seeds_df), "masses")
    salted_df.persist()
    try:
        for remaining_steps in reversed(range(steps)):
            joined_df = salted_df.join(
                replicate_for_salts(ranks_df, _NODE_KEY_COLUMNS, hot_keys, "salt").hint(
                    "merge"
                ),
                join_keys,
            )
            contribution = damping * col("mass") / col("degree")
            ranks_df = sum_mass_by_node(
                seeds_df.union(joined_df.select("forward", "target", contribution))
            )
            if remaining_steps % _STEPS_PER_STAGE == 0:
                ranks_df = materialize(ranks_df, "masses")
    finally:
        salted_df.unpersist()
    return ranks_df
