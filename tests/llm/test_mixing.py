"""Tests for mixture budget allocation and per-leaf sampling against reference implementations."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit, xxhash64

from tallyshed.llm.columns import deterministic_rand
from tallyshed.llm.mixing import MixtureLevel, allocate_budget, build_mixture
from tests.compare import (
    assert_rows_equal,
    get_max_partition_fraction,
    collect_sorted_rows,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    make_random_text,
    with_conflicting_columns,
)

SOURCE_DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"


def budgets(frame, leaves, levels, budget, max_epochs=1):
    rows = [(list(path), size) for path, size in leaves.items()]
    leaves_df = frame(rows, "path array<string>, available bigint")
    return {
        tuple(path): leaf_budget
        for path, leaf_budget in allocate_budget(
            leaves_df, levels, budget, max_epochs
        ).collect()
    }


def test_shortfall_is_redistributed_to_siblings_first(frame):
    levels = [MixtureLevel("a"), MixtureLevel("b")]
    leaves = {("x", "short"): 10, ("x", "rich"): 500, ("y", "p"): 900, ("y", "q"): 900}
    assert list(map(budgets(frame, leaves, levels, 400).get, leaves)) == [
        10,
        190,
        100,
        100,
    ]
    assert list(map(budgets(frame, leaves, levels, 2010).get, leaves)) == [
        10,
        500,
        750,
        750,
    ]
    assert list(map(budgets(frame, leaves, levels, 9999, 2).get, leaves)) == [
        20,
        1000,
        1800,
        1800,
    ]


def test_supports_path_weights_null_names_and_zero_weights(frame):
    levels = [
        MixtureLevel("a", {None: 3}),
        MixtureLevel("b", {"p": 1, ("x", "p"): 4, "off": 0}),
    ]
    leaves = dict.fromkeys(
        [("x", "p"), ("x", "q"), (None, "p"), (None, None), ("z", "off")], 1000
    )
    assert list(map(budgets(frame, leaves, levels, 400).get, leaves)) == [
        80,
        20,
        150,
        150,
        0,
    ]


def test_random_tree_allocation_matches_iterative_redistribution(frame):
    rng = random.Random(2)
    weights = {name: rng.uniform(0.1, 3) for name in "abcde"}
    leaves = {
        tuple(rng.choices("abcde", k=3)): int(9 ** rng.uniform(0, 5)) for _ in range(70)
    }

    def allocate_subtree(node, budget):
        if len(node) == 3:
            return {node: budget}
        capacity, allocated = Counter(), {}
        for path, size in leaves.items():
            if path[: len(node)] == node:
                capacity[path[len(node)]] += size
        while pending := set(capacity) - set(allocated):
            unit_budget = (budget - sum(allocated.values())) / sum(
                weights[name] for name in pending
            )
            capped = {
                name: capacity[name]
                for name in pending
                if capacity[name] < unit_budget * weights[name]
            }
            allocated |= capped or {
                name: unit_budget * weights[name] for name in pending
            }
        return {
            k: v
            for name in allocated
            for k, v in allocate_subtree((*node, name), allocated[name]).items()
        }

    budget = sum(leaves.values()) * 2 // 3
    actual = budgets(frame, leaves, [MixtureLevel("any", weights)] * 3, budget)
    assert (
        actual == pytest.approx(allocate_subtree((), budget), abs=3)
        and sum(actual.values()) == budget
    )


def test_each_leaf_samples_shortest_shuffled_prefix_that_meets_budget(
    frame, no_broadcasts
):
    rows = [
        (
            doc_id,
            make_random_text(doc_id, doc_id % 30),
            "en" if doc_id % 5 else "de",
            f"s{min(doc_id % 7, 2)}",
        )
        for doc_id in range(600)
    ]
    docs = frame(rows, SOURCE_DOCUMENTS_SCHEMA)
    levels = [MixtureLevel("lang"), MixtureLevel("source")]
    mixture = build_mixture(docs, levels, seed=7)
    doc_hash = xxhash64("doc_id", "text")
    sort_keys = docs.select(
        *(deterministic_rand(7, lit(epoch), doc_hash) for epoch in range(4))
    ).collect()

    streams, expected = defaultdict(list), []
    for (doc_id, text, *path), doc_keys in zip(rows, sort_keys):
        streams[tuple(path)] += [
            (*epoch_and_key, doc_id, len(text.split()) + 1)
            for epoch_and_key in enumerate(doc_keys)
        ]
    for path, _, remaining_budget in mixture.budgets.collect():
        for epoch, _, doc_id, size in sorted(streams[tuple(path)]):
            expected += [(doc_id, epoch)] * (remaining_budget > 0)
            remaining_budget -= size
    assert {epoch for _, epoch in expected} == {0, 1, 2, 3}
    assert_rows_equal(mixture.schedule().select("doc_id", "epoch"), expected)
    repartitioned_mixture = build_mixture(docs.repartition(3), levels, seed=7)
    assert_rows_equal(
        repartitioned_mixture.schedule().select("doc_id", "epoch"), expected
    )


def test_preserves_edge_case_rows_and_conflicting_columns(frame):
    docs = with_conflicting_columns(
        frame(
            [(*row, None, None) for row in make_edge_case_documents()],
            SOURCE_DOCUMENTS_SCHEMA,
        )
    )
    mixture = build_mixture(
        docs, [MixtureLevel("lang"), MixtureLevel("path")], share=9, most_epochs=2
    )
    assert mixture.documents().columns[4:] == CONFLICTING_COLUMNS
    assert_rows_equal(mixture.documents(), collect_sorted_rows(docs) * 2)
    assert dict(mixture.schedule().dtypes)["epoch"] == "int"


def test_large_leaf_with_map_column_does_not_skew_partitions(spark, no_broadcasts):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'a b' AS text", "map(1, 2) AS extra"
    )
    sampled = build_mixture(docs, [MixtureLevel("text")], share=0.5).documents()
    assert sampled.count() == 15_000 and get_max_partition_fraction(sampled) < 0.35


def test_handles_empty_input_and_zero_budget_and_rejects_negative_weights(frame):
    assert (
        build_mixture(frame([], SOURCE_DOCUMENTS_SCHEMA), [MixtureLevel("source")])
        .documents()
        .isEmpty()
    )
    assert (
        build_mixture(frame([(1, "a")]), [MixtureLevel("text")], budget=0)
        .documents()
        .isEmpty()
    )
    with pytest.raises(ValueError):
        MixtureLevel("source", {"a": -1})
