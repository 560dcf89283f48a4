"""Test the physical plan properties that determine how queries scale."""

import re

import pytest

from tallyshed.plans import books
from tallyshed.queries.catalogue import all_queries
from tallyshed.sources.tables import read_table
from tests.compare import get_physical_plan

QUERIES = all_queries()


@pytest.fixture
def plan(spark, folders, no_broadcasts):
    return lambda query_name: get_physical_plan(
        QUERIES[query_name](spark, folders["odd"])
    )


def count(node_name, plan_text):
    return len(re.findall(rf"(?m)^\(\d+\) {node_name}\b", plan_text))


def test_top_k_pushes_down_filter_and_avoids_global_sort(spark, folders):
    plan_text = get_physical_plan(
        books.top_viewed(read_table(spark, folders["odd"], "books"), rated_above=4)
    )
    assert "GreaterThan(rating,4.0)" in plan_text
    assert (
        count("TakeOrderedAndProject", plan_text) == 1
        and count("Exchange", plan_text) == 0
    )


def test_join_report_prunes_columns_and_aggregates_before_join(plan):
    plan_text = plan("join_group_avg_count")
    assert set(re.findall("ReadSchema: (.*)", plan_text)) == {
        "struct<title:string,author:string>",
        "struct<title:string,price:bigint>",
    }
    join_subtree = plan_text.split("\n\n")[0].split("SortMergeJoin")[1]
    assert join_subtree.count("HashAggregate") == 4


def test_top_k_per_group_applies_limit_before_shuffle(plan):
    assert re.search(r"row_number\(\), 10, Partial", plan("place_top_titles"))


def test_count_updates_avoids_collect_list(plan):
    assert "collect_list" not in plan("count_updates")


@pytest.mark.parametrize(
    "name",
    [
        "apply_change_log",
        "product_price_history",
        "product_stock_shortfalls",
        "product_availability_periods",
        "join_project",
        "author_sales_summary",
        "sale_price_outliers",
        "sales_title_repair",
        "assign_row_ids",
    ],
)
def test_plan_has_no_broadcast_cross_join_single_partition_or_python_udf(plan, name):
    assert not re.search("Broadcast|Cartesian|SinglePartition|EvalPython", plan(name))
