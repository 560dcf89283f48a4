"""Test change-log processing against a sequential replay. The invalid params are synthetic."""

import random
from collections import Counter

import pytest

from tallyshed.jobs import products as jobs
from tallyshed.plans import changes, log_checks, product_history
from tallyshed.queries import change_log, change_log_sql
from tallyshed.queries.change_log import approx_most_changed_names
from tallyshed.queries.products import inventory_value_rollup
from tallyshed.queries.products_sql import INVENTORY_VALUE_ROLLUP
from tallyshed.sources.tables import read_tables
from tests import sequential
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    sort_rows,
    collect_sorted_rows,
)
from tests.samples import (
    make_zeroed_price_case,
    make_df,
    make_random_change_log,
    make_random_products,
    write_tables,
)


def make_product(product_id, name, price, quantity=0, available=True):
    return product_id, name, price, quantity, None, None, available, 0, 0


def apply_change_log(spark, products, log):
    return changes.apply_changes(
        make_df(spark, "products", products), make_change_log_df(spark, log)
    )


def make_change_log_df(spark, log):
    return make_df(spark, "product_changes", log)


def test_apply_changes_matches_hand_computed_result(spark):
    products = [
        make_product(1, "lamp", 100.0, 10),
        make_product(2, "lamp", 200.0, 5),
        make_product(3, "pear", 8.0, 4, False),
        make_product(4, "soap", 16.0, 1),
        make_product(5, "rope", 32.0, 7),
        make_product(6, "comb", 4.0, 2, False),
        make_product(7, None, 1.0),
    ]
    log = [
        ("lamp", "price_abs", "10"),
        ("lamp", "price_percent", "0.5"),
        ("pear", "quantity_sub", "6"),
        ("pear", "available", "1"),
        ("soap", "remove", "anything"),
        ("soap", "price_abs", "1"),
        ("rope", "price_abs", ""),
        ("rope", "quantity_add", "3.0"),
        ("comb", "rename", "1"),
        ("comb", "quantity_add", "1.5"),
        ("ghost", "price_abs", "5"),
        (None, "remove", None),
    ]
    result_df = apply_change_log(
        spark, products, [(seq, *change) for seq, change in enumerate(log)]
    )
    columns = ("product_id", "price", "quantity", "is_available", "update_counter")
    assert collect_sorted_rows(result_df.select(*columns)) == [
        (1, 165.0, 10, True, 2),
        (2, 315.0, 5, True, 2),
        (3, 8.0, -2, True, 2),
        (5, None, 10, True, 2),
        (6, 4.0, 2, False, 0),
        (7, 1.0, 0, True, 0),
    ]


@pytest.mark.parametrize("first_seq, gap, bits", [(1, 3, 3), (-(2**62), 2**52, 16)])
def test_net_changes_match_replay_at_any_block_depth(
    spark, no_broadcasts, first_seq, gap, bits
):
    rng = random.Random(bits)
    products = make_random_products(rng, 60)
    log = make_random_change_log(rng, 1500, first_seq, gap)
    net_changes_df = changes.compute_net_changes(
        make_change_log_df(spark, log).repartition(7), bits
    )
    result_df = changes.apply_net_changes(
        make_df(spark, "products", products), net_changes_df
    )
    assert_rows_equal(result_df, sequential.replay_change_log(products, log))


def test_short_price_histories_match_replay_within_rounding_error(spark):
    rng = random.Random(5)
    products, log = make_random_products(rng, 60), make_random_change_log(
        rng, 150, gap=5000
    )
    products.append(make_product(999, "cancels", 0.3))
    log += [(-2, "cancels", "price_abs", "-0.1"), (-1, "cancels", "price_abs", "-0.2")]
    expected = [
        row[2] for row in sort_rows(sequential.replay_change_log(products, log))
    ]
    actual = [
        row[2] for row in collect_sorted_rows(apply_change_log(spark, products, log))
    ]
    assert actual == [
        price and pytest.approx(price, 1e-14, 1e-16) for price in expected
    ]


def test_zeroed_price_stays_zero_in_every_report(spark, tmp_path):
    products, log = make_zeroed_price_case()
    data_dir = write_tables(tmp_path, {"products": products, "product_changes": log})
    for query in (
        change_log.products_apply_changes,
        change_log.products_apply_compacted,
    ):
        assert (
            collect_sorted_rows(query(spark, data_dir).select("price")) == [(0.0,)] * 4
        )
    history_df = change_log.product_price_history(spark, data_dir)
    assert collect_sorted_rows(history_df.groupBy("new_price").count()) == [
        (0.0, len(log))
    ]
    assert_matches_sql(
        inventory_value_rollup(spark, data_dir), INVENTORY_VALUE_ROLLUP, data_dir
    )


def test_old_price_exactly_equals_previous_new_price(spark):
    rng = random.Random(3)
    methods = rng.choices(changes.PRICE_METHODS, k=5000)
    log = [
        (seq, "lamp", method, f"{rng.uniform(-0.1, 0.1):.3f}")
        for seq, method in enumerate(methods)
    ]
    products_df = make_df(spark, "products", [make_product(1, "lamp", 19.99)])
    history_df = product_history.price_history(
        products_df, make_change_log_df(spark, log)
    )
    _, old_prices, new_prices = zip(
        *collect_sorted_rows(history_df.select("seq", "old_price", "new_price"))
    )
    assert old_prices == (19.99, *new_prices[:-1])


@pytest.mark.parametrize("bits", [6, 16])
def test_price_overflow_preserves_sign(spark, bits):
    products = [make_product(1, "lamp", 100.0), make_product(2, "lamp", 10.0)]
    price_changes = [
        ("price_percent", "0.1"),
        ("price_abs", "-50"),
        *[("price_percent", "0.1")] * 8000,
    ]
    log = [(seq, "lamp", *change) for seq, change in enumerate(price_changes)]
    net_changes_df = changes.compute_net_changes(make_change_log_df(spark, log), bits)
    result_df = changes.apply_net_changes(
        make_df(spark, "products", products), net_changes_df
    )
    assert_rows_equal(result_df, sequential.replay_change_log(products, log))


@pytest.mark.parametrize(
    "start, middle, rest",
    [(5.0, "", "0.01"), (5.0, "-1", "0.01"), (0.0, "0", "1e30"), (5.0, "-1", "1e9")],
    ids=["voided", "zeroed", "overflowing factor", "zeroed before overflow"],
)
def test_long_price_histories_preserve_nulls_and_zeros(spark, start, middle, rest):
    products = [make_product(1, "lamp", start)]
    log = [
        (seq, "lamp", "price_percent", middle if seq == 9 else rest)
        for seq in range(200)
    ]
    net_changes_df = changes.compute_net_changes(make_change_log_df(spark, log), bits=6)
    result_df = changes.apply_net_changes(
        make_df(spark, "products", products), net_changes_df
    )
    assert_rows_equal(result_df, sequential.replay_change_log(products, log))


@pytest.mark.parametrize(
    "history, sql",
    [
        (product_history.price_history, change_log_sql.PRODUCT_PRICE_HISTORY),
        (product_history.stock_shortfalls, change_log_sql.PRODUCT_STOCK_SHORTFALLS),
        (
            product_history.availability_periods,
            change_log_sql.PRODUCT_AVAILABILITY_PERIODS,
        ),
    ],
    ids=["prices", "stock", "availability"],
)
def test_long_histories_match_reference_sql(
    spark, tmp_path, no_broadcasts, history, sql
):
    rng = random.Random(6)
    params_by_method = {
        "price_percent": ["0.01", "-0.01"],
        "price_abs": ["1.25", "-1"],
        "quantity_add": ["40000", "-39000", "1"],
        "available": ["true", "false", ""],
    }
    methods = rng.choices(list(params_by_method), k=10_000)
    log = [
        (i * 1000, "lamp", method, rng.choice(params_by_method[method]))
        for i, method in enumerate(methods)
    ]
    log += [(9_500_001, "lamp", "price_abs", None), (9_900_001, "lamp", "remove", None)]
    tables = {"products": make_random_products(rng, 12), "product_changes": log}
    data_dir = write_tables(tmp_path, tables)
    assert_matches_sql(history(*read_tables(spark, data_dir, *tables)), sql, data_dir)


def test_invalid_params_are_quarantined_or_fail_strict_mode_before_any_write(
    spark, store, tmp_path
):
    products_df = make_df(spark, "products", [make_product(1, "lamp", 1.0)])
    invalid_changes = [
        (2, "lamp", "price_abs", "abc"),
        (3, "ghost", "quantity_add", "1.5"),
    ]
    log_df = make_change_log_df(spark, [(1, "lamp", "rename", "abc"), *invalid_changes])

    for job in (jobs.apply_log, jobs.audit_log):
        with pytest.raises(
            jobs.InvalidChangeError, match="change 2: 'abc'"
        ), store.publishing() as draft:
            job(draft, products_df, log_df, strict=True)
    assert not list(tmp_path.iterdir())

    with store.publishing() as draft:
        jobs.apply_log(draft, products_df, log_df)
        jobs.audit_log(draft, products_df, log_df)
    read_table = store.current().table
    assert collect_sorted_rows(read_table("change_quarantine")) == [
        (*change, "bad_param") for change in invalid_changes
    ]
    assert collect_sorted_rows(read_table("idle_change").select("seq")) == [
        (1,),
        (2,),
        (3,),
    ]


def test_duplicate_and_overlapping_batches_apply_exactly_once(spark, store):
    products_df = make_df(spark, "products", [make_product(1, "lamp", 1.0)])
    log_df = make_change_log_df(
        spark, [(seq, "lamp", "quantity_add", "1") for seq in range(10)]
    )
    for batch_no, predicate in [
        (1, "seq < 4"),
        (1, "seq < 4"),
        (2, "seq < 7"),
        (3, "seq < 2"),
    ]:
        jobs.apply_batch(store, products_df, log_df.filter(predicate), batch_no)

    quantities_df = store.history("product").select("version_no", "quantity")
    assert collect_sorted_rows(quantities_df) == [(1, 4), (2, 7), (3, 7)]
    assert [
        store.version(version_no).facts["last_seq"] for version_no in (1, 2, 3)
    ] == [3, 6, 6]


def assert_hot_key_estimates(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {
        name for name, count in exact_counts.items() if count >= 0.005 * total
    } <= set(estimates)
    for name, estimate in estimates.items():
        assert (
            exact_counts[name] >= 0.004 * total
            and abs(estimate - exact_counts[name]) <= 0.001 * total
        )


@pytest.mark.parametrize("tables", ["odd", "medium", "empty"])
def test_hot_key_estimates_are_within_error_bounds(spark, folders, tables):
    log = sequential.read_stored_rows(folders[tables], "product_changes")
    exact_counts = Counter(change[1] for change in log if change[1] is not None)
    assert_hot_key_estimates(
        dict(approx_most_changed_names(spark, folders[tables]).collect()), exact_counts
    )


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = "CASE WHEN id % 200 = 0 THEN 'in' WHEN id % 256 = 1 THEN 'out' ELSE string(id) END"
    log_df = spark.range(200_000, numPartitions=4).selectExpr(
        f"{name_expr} AS product_name"
    )
    estimates = dict(log_checks.find_most_changed_names(log_df).collect())
    assert set(estimates) == {"in"} and abs(estimates["in"] - 1000) <= 200
