"""Test generic operators against brute-force results on data with nulls, duplicates and skew."""

import random
from collections import defaultdict
from itertools import product
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tallyshed.operators import reports
from tallyshed.operators.components import connected_components
from tallyshed.operators.dimensions import join_dimension
from tallyshed.operators.near_match import nearest_by_one_edit
from tallyshed.operators.numbering import with_row_ids
from tallyshed.operators.quantiles import medians
from tallyshed.operators.running import (
    Span,
    max_measure,
    min_measure,
    total,
    with_preceding_aggregates,
)
from tallyshed.operators.skew import lookup_join, many_to_many_join
from tests.compare import (
    assert_rows_equal,
    get_max_partition_fraction,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.samples import make_df


def make_skewed_df(spark, num_rows, hot="'hot'"):
    """Build a (key, id) DataFrame in which one hot key accounts for half of the rows."""
    df = spark.range(num_rows, numPartitions=8)
    return df.selectExpr(f"if(id % 2 = 0, {hot}, string(id % 1001)) AS key", "id")


def test_row_ids_are_dense_and_ordered_across_partitions(spark, no_broadcasts):
    df = make_skewed_df(spark, 3000, hot="NULL")
    numbered_df = with_row_ids(df, "n", ["key", desc("id")], first=10)
    expected = sorted(collect_sorted_rows(df), key=lambda row: (row[0] or "", -row[1]))
    assert collect_sorted_rows(numbered_df) == [
        (n, *row) for n, row in enumerate(expected, 10)
    ]


def test_row_ids_distribute_duplicate_rows_across_partitions(spark, no_broadcasts):
    duplicates_df = spark.range(4000, numPartitions=8).select(
        (col("id") * 0).alias("value")
    )
    numbered_df = with_row_ids(duplicates_df, "n", ["value"])
    assert collect_sorted_rows(numbered_df.select("n")) == [
        (n,) for n in range(1, 4001)
    ]
    assert get_max_partition_fraction(numbered_df) < 0.3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "hot, null_safe", [("'hot'", False), ("NULL", False), ("NULL", True)]
)
def test_salted_lookup_join_matches_plain_join(
    spark, no_broadcasts, how, hot, null_safe
):
    df = make_skewed_df(spark, 600, hot)
    lookup_df = make_df(
        spark, "key string, v bigint", [("hot", 1), ("hot", 2), (None, 3), ("7", 4)]
    )
    renamed_df = lookup_df.withColumnRenamed("key", "other")
    join_condition = (
        df.key.eqNullSafe(renamed_df.other) if null_safe else df.key == renamed_df.other
    )
    expected_df = df.join(renamed_df, join_condition, how).drop("other")
    assert_rows_equal(
        lookup_join(df, lookup_df, ["key"], how, null_safe=null_safe),
        expected_df.collect(),
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark, no_broadcasts):
    df = make_skewed_df(spark, 20_000)
    key_counts_df = df.groupBy("key").count()
    assert get_max_partition_fraction(df.join(key_counts_df, "key")) > 0.5
    assert get_max_partition_fraction(lookup_join(df, key_counts_df, ["key"])) < 0.25


@pytest.mark.parametrize("sizes", [(600, 600), (8, 9000), (9000, 8)])
def test_many_to_many_join_matches_plain_join_and_limits_skew(
    spark, no_broadcasts, sizes
):
    left_df = make_skewed_df(spark, sizes[0])
    right_df = make_skewed_df(spark, sizes[1]).toDF("key", "other")
    joined_df = many_to_many_join(left_df, right_df, ["key"])
    checksum_exprs = count("*"), F.sum(F.hash("key", "id", "other"))
    assert (
        joined_df.agg(*checksum_exprs).first()
        == left_df.join(right_df, "key").agg(*checksum_exprs).first()
    )
    assert get_max_partition_fraction(joined_df) < 0.3
    assert get_physical_plan(joined_df).count(") Exchange") == 2


def test_dimension_is_broadcast_only_below_threshold(spark, setting):
    fact_df = make_skewed_df(spark, 500, hot="NULL")
    dimension_df = make_df(spark, "key string, v bigint", [(None, 1), ("7", 2)])
    setting("spark.sql.autoBroadcastJoinThreshold", "1KB")
    broadcast_df = join_dimension(fact_df, dimension_df, "key")
    setting("spark.sql.autoBroadcastJoinThreshold", "10b")
    shuffled_df = join_dimension(fact_df, dimension_df, "key")
    assert "BroadcastHashJoin" in get_physical_plan(
        broadcast_df
    ) and "Broadcast" not in get_physical_plan(shuffled_df)
    assert (
        collect_sorted_rows(broadcast_df) == collect_sorted_rows(shuffled_df)
        and broadcast_df.count() == 500
    )


@pytest.mark.parametrize(
    "positions, bits", [(range(-200, 200), 3), (range(0, 2**62, 2**40), 16)]
)
def test_preceding_aggregates_propagate_across_all_block_levels(spark, positions, bits):
    rng = random.Random(1)
    rows = [
        (key, position, rng.choice([None, *range(-5, 9)]))
        for key in ("a", None, "")
        for position in rng.sample(positions, 80)
    ]
    df = make_df(spark, "key string, at bigint, value bigint", rows)
    value_col = col("value")
    measures = {
        "sum": total(value_col),
        "low": min_measure(value_col),
        "high": max_measure(value_col),
    }

    result_df = with_preceding_aggregates(
        df, ["key"], "at", measures, Span.of(df, "at"), bits
    )

    def aggregate_preceding(key, position):
        values = [v for k, p, v in rows if k == key and p < position and v is not None]
        return sum(values), min(values, default=None), max(values, default=None)

    assert_rows_equal(
        result_df, [(*row, *aggregate_preceding(*row[:2])) for row in rows]
    )


def test_medians_are_exact(spark):
    rng = random.Random(2)
    values = [None, -(2**40), 0, 1, 1, 2, 70_000, 2**40]
    rows = [
        (rng.choice([None, *"aaaabcdefgh"]), rng.choice(values)) for _ in range(120)
    ]
    values_by_key = defaultdict(list)
    for key, value in rows:
        if value is not None:
            values_by_key[key].append(value)
    result_df = medians(
        make_df(spark, "key string, value bigint", rows), "key", "value"
    )
    assert_rows_equal(
        result_df, [(key, float(median(group))) for key, group in values_by_key.items()]
    )


def test_connected_components_of_long_chain_star_and_small_subgraphs(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((1000, n) for n in range(1001, 1200))]
    edges += [(2000, 2001), (2001, 2000), (2000, 2001), (3000, 3000)]

    nodes_by_component = defaultdict(set)
    for node, component in collect_sorted_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges))
    ):
        nodes_by_component[component].add(node)

    expected = [set(range(300)), set(range(1000, 1200)), {2000, 2001}, {3000}]
    assert [nodes for _, nodes in sorted(nodes_by_component.items())] == expected


def is_within_one_edit(left, right):
    if len(left) > len(right):
        left, right = right, left
    mismatch_index = next(
        (n for n, (a, b) in enumerate(zip(left, right)) if a != b), len(left)
    )
    return (
        left[mismatch_index + (len(left) == len(right)) :]
        == right[mismatch_index + 1 :]
    )


def test_nearest_by_one_edit_matches_brute_force(spark):
    rng = random.Random(4)
    short_texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("a:🙂", repeat=length)
    ]
    long_text = "".join(rng.choices("abя ", k=150))
    edited_texts = [
        long_text[:index] + replacement + long_text[index + num_deleted :]
        for index in range(len(long_text) + 1)
        for replacement, num_deleted in [
            ("x", 0),
            ("x", 1),
            ("", 1),
            ("xx", 1),
            ("", 2),
        ]
    ]
    queries = short_texts + edited_texts
    candidates = [*rng.sample(short_texts, 40), "", long_text]

    result_df = nearest_by_one_edit(
        make_df(spark, "query_id bigint, text string", list(enumerate(queries))),
        make_df(spark, "candidate_id bigint, text string", list(enumerate(candidates))),
    )

    matching_ids = [
        [n for n, text in enumerate(candidates) if is_within_one_edit(q, text)]
        for q in queries
    ]
    assert_rows_equal(
        result_df,
        [(query_id, ids[0]) for query_id, ids in enumerate(matching_ids) if ids],
    )


@pytest.mark.parametrize(
    "predicate", ["id >", "absent > 1", "id + 1", "sum(id) > 1", "absent(id)"]
)
def test_invalid_predicate_fails_fast_and_is_quoted_in_error(spark, predicate):
    with pytest.raises(reports.InvalidExpressionError) as exc_info:
        reports.filter_rows(spark.range(1), predicate)
    assert repr(predicate) in str(exc_info.value)


def test_reports_accept_expressions_and_special_characters_in_column_names(spark):
    df = spark.range(5).toDF("Цена, руб.")
    top_df = reports.top_k(
        df, "`Цена, руб.` % 3", 2, descending=True, ties=["`Цена, руб.`"]
    )
    assert collect_sorted_rows(top_df) == [(1, 2), (2, 1)]
    assert collect_sorted_rows(reports.statistics(df, "Цена, руб.")) == [
        (10, 0, 4, 2.0)
    ]
