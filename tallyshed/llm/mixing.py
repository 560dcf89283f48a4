"""Sample a corpus to target mixture weights using hierarchical token budgets.

Each level of the tree is a column, such as domain, language or source. Each node splits its token
budget among its children by weight. A child that cannot fill its allocation contributes its full
capacity, and the shortfall is redistributed to its siblings. Only the shortfall that they cannot
cover is redistributed to the parent's siblings.

Each leaf samples from a sequence of epochs, each a seeded shuffle of all its documents, and takes
the shortest prefix of that sequence that meets its budget.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    regexp_count,
    sequence,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallyshed.llm.columns import (
    WORD_PATTERN,
    deterministic_rand,
    pack_row,
    text_or_empty,
    unpack_row,
)
from tallyshed.operators.dimensions import join_dimension
from tallyshed.operators.running import Span, total, with_preceding_aggregates
from tallyshed.workspace import materialize, get_shuffle_task_count

_RANDOM_SPAN = Span(0, 2**63 - 1)


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture tree: a grouping column and the relative weights of sibling nodes.

    Weights are keyed by node name or by full path, a tuple of names starting at the top level.
    Path keys take precedence. Null is a valid name, keyed as None. A weight of 0 excludes a node.
    """

    by: Column | str
    weights: Mapping[str | None | tuple[str | None, ...], float] = field(
        default_factory=dict
    )
    otherwise: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf
            for weight in (*self.weights.values(), self.otherwise)
        ):
            raise ValueError("weights must be finite and not negative")

    def name(self) -> Column:
        """Return a document's node name at this level."""
        return (col(self.by) if isinstance(self.by, str) else self.by).cast("string")

    def weight(self, path: Column) -> Column:
        """Return the weight of the node at `path`, an array of node names."""

        def matches(key: str | None | tuple) -> Column:
            if isinstance(key, tuple):
                return path == lit(list(key)).cast("array<string>")
            return element_at(path, -1).eqNullSafe(key)

        keys = sorted(self.weights, key=lambda key: not isinstance(key, tuple))
        weight_exprs = [when(matches(key), float(self.weights[key])) for key in keys]
        return coalesce(*weight_exprs, lit(float(self.otherwise)))


@dataclass(frozen=True)
class Mixture:
    """Per-leaf token budgets and the documents sampled to fill them."""

    budgets: DataFrame
    """One row per leaf with its `path`, the tokens `available` per epoch and its `budget`."""
    _uses: DataFrame

    def documents(self) -> DataFrame:
        """Return the sampled rows unchanged, once for each epoch in which they appear."""
        return unpack_row(self._uses)

    def schedule(self) -> DataFrame:
        """Return the sampled rows with their leaf `path`, `n_tokens` and zero-based `epoch`."""
        return unpack_row(self._uses, "path", "n_tokens", "epoch")


def estimate_token_count() -> Column:
    """Estimate a document's token count as its word count plus one EOS token."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)) + 1


def build_mixture(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    *,
    budget: int | None = None,
    share: float = 1.0,
    most_epochs: int = 4,
    tokens: Column | None = None,
    seed: int = 0,
) -> Mixture:
    """Sample documents so that token counts match the weights as closely as the corpus allows.

    A leaf exceeds its budget by less than one document. Rows with the same id and text share a
    sort key within an epoch and are sampled together. If the corpus is too small for the budget,
    every document with nonzero weight is used `most_epochs` times. The result is independent of
    partitioning.

    Args:
        budget: target token count. Defaults to `share` times the corpus token count.
        most_epochs: maximum number of times a document may be used.
        tokens: per-document token count. Defaults to `estimate_token_count`. Null and negative
            values are treated as 0.
    """
    if not levels or most_epochs < 1 or share < 0 or (budget or 0) < 0:
        raise ValueError(
            "a mixture needs a level, an epoch and a budget that is not negative"
        )
    n_tokens = greatest(
        estimate_token_count() if tokens is None else tokens, lit(0)
    ).cast("bigint")
    rows = pack_row(
        docs,
        array(*(level.name() for level in levels)).alias("path"),
        n_tokens.alias("n_tokens"),
        xxhash64("doc_id", text_or_empty()).alias("identity"),
    ).withColumn("spread", F.hash("identity", spark_partition_id()))
    doc_sizes = rows.groupBy("path", "identity").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    doc_sizes = materialize(doc_sizes, "sizes")
    leaves = materialize(
        doc_sizes.groupBy("path").agg(F.sum("n_tokens").alias("available")), "leaves"
    )
    if budget is None:
        budget = round(share * (leaves.agg(F.sum("available")).first()[0] or 0))
    budgets = materialize(
        leaves.join(allocate_budget(leaves, levels, budget, most_epochs), "path"),
        "budgets",
    )

    sort_key = deterministic_rand(seed, "whole_epochs", "identity")
    num_epochs = col("whole_epochs") + when(sort_key <= col("last_place"), 1).otherwise(
        0
    )
    epochs = when(num_epochs > 0, sequence(lit(0), num_epochs - 1))
    joined = join_dimension(
        rows,
        _compute_epoch_cutoffs(doc_sizes, budgets, sort_key),
        "path",
        spread_by="spread",
    )
    return Mixture(budgets, joined.withColumn("epoch", explode(epochs)))


def allocate_budget(
    leaves: DataFrame, levels: Sequence[MixtureLevel], budget: int, most_epochs: int
) -> DataFrame:
    """Allocate a token budget top-down to (path, available) leaves, returning (path, budget)."""
    allocations = None
    for depth, level in enumerate(levels, start=1):
        nodes = (
            leaves.groupBy(F.slice("path", 1, depth).alias("node"))
            .agg(F.sum(_capacity(levels, most_epochs)).alias("capacity"))
            .withColumn("weight", level.weight(col("node")))
            .withColumn("path", F.slice("node", 1, depth - 1))
        )
        with_parent_budget = (
            nodes.join(allocations, "path")
            if depth > 1
            else nodes.withColumn("budget", lit(budget))
        )
        allocations = _allocate_among_siblings(with_parent_budget).toDF(
            "path", "budget"
        )
    return allocations


def _capacity(levels: Sequence[MixtureLevel], most_epochs: int) -> Column:
    weights = [
        level.weight(F.slice("path", 1, depth)) for depth, level in enumerate(levels, 1)
    ]
    is_included = array_min(array(*weights)) > 0
    return when(is_included, col("available") * most_epochs).otherwise(0)


def _allocate_among_siblings(nodes: DataFrame) -> DataFrame:
    """Split each parent's `budget` among its children by water-filling.

    Allocations are integers that sum to the `budget`, or to the total `capacity` if that is lower.
    Siblings are ordered by capacity-to-weight ratio. A node is saturated (`dry`) if its capacity
    is at most its weighted share of the budget remaining after the preceding siblings.
    """
    capacity, weight, budget = map(col, ("capacity", "weight", "budget"))
    sibling_window = Window.partitionBy("path")
    sort_keys = [try_divide(capacity, weight), col("node")]
    prefix_window = sibling_window.orderBy(*sort_keys)
    suffix_window = sibling_window.orderBy(*(key.desc() for key in sort_keys))

    remaining = budget - F.sum(capacity).over(prefix_window) + capacity
    saturation_expr = (capacity == 0) | (
        capacity * F.sum(weight).over(suffix_window) <= remaining * weight
    )
    is_saturated = col("dry")
    active_weight = when(~is_saturated, weight)
    residual = budget - F.sum(when(is_saturated, capacity).otherwise(0)).over(
        sibling_window
    )
    cumulative = F.round(
        residual
        * F.sum(active_weight).over(prefix_window)
        / F.sum(active_weight).over(sibling_window)
    )
    allocation = col("reached") - zeroifnull(lag("reached").over(prefix_window))
    return (
        nodes.withColumn("dry", saturation_expr)
        .withColumn("reached", cumulative.cast("bigint"))
        .select(
            "node", when(is_saturated, capacity).otherwise(least(allocation, capacity))
        )
    )


def _compute_epoch_cutoffs(
    doc_sizes: DataFrame, budgets: DataFrame, sort_key: Column
) -> DataFrame:
    """Compute each leaf's `whole_epochs` and the cutoff `last_place` of any final partial epoch."""
    plans = budgets.select(
        "path",
        expr("int(budget div greatest(available, 1))").alias("whole_epochs"),
        expr("budget % greatest(available, 1)").alias("remainder"),
    )
    candidates = (
        join_dimension(doc_sizes, plans, "path")
        .filter("remainder > 0")
        .withColumn("place", sort_key)
    )
    # Sort keys are uniformly distributed, so even the largest leaf splits into a block per task.
    block_bits = 63 - get_shuffle_task_count(doc_sizes.sparkSession).bit_length()
    aggregates = {"before": total(col("n_tokens"))}
    running_totals = with_preceding_aggregates(
        candidates, ["path"], "place", aggregates, _RANDOM_SPAN, block_bits
    )
    selected = running_totals.filter("before < remainder")
    cutoffs = selected.groupBy("path").agg(F.max("place").alias("last_place"))
    return materialize(plans.join(cutoffs, "path", "left").drop("remainder"), "cuts")
