"""Apply an ordered change log of (seq, product_name, change_method, param) to the product table.

A change applies to every product whose name matches exactly:

    price_percent   multiplies the price by 1 + param
    price_abs       adds param to the price
    quantity_add    adds param to the quantity
    quantity_sub    subtracts param from the quantity, which may go negative
    available       sets the flag from true or false (case-insensitive), or a number
    remove          deletes the product permanently, regardless of position in the log

Every method except `remove` increments `update_counter`. A null or empty param sets the value to
null, and a null price or quantity stays null. Unknown methods, malformed params and fractional
quantities are ignored.

The log is never joined to the products row by row. It is first reduced to one net change per name,
and may be arbitrarily skewed by name. Only prices depend on order, so everything else is an
ordinary aggregate. A price change is a composable step `(p + lead) * factor + offset`. Steps are
aggregated hierarchically by blocks of `seq`; since `seq` is unique, no group ever has more than
2**16 rows.

Steps are composed regardless of history length, so prices differ from a sequential replay by
rounding. Adding before scaling gives exactly 0 when a product's first changes cancel its price. A
later cancellation leaves a rounding error from the prior price, which later percentages scale.
"""

import math
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    nanvl,
    shiftright,
    sort_array,
    struct,
    try_multiply,
    when,
    zeroifnull,
)

from tallyshed.functions import parse
from tallyshed.operators.projection import (
    ProjectionSteps,
    with_pushdown_barrier,
    with_steps,
)
from tallyshed.operators.running import BLOCK_BITS, Span
from tallyshed.operators.skew import Splits, lookup_join

NAME_COLUMN = "product_name"

PRICE_METHODS = ("price_percent", "price_abs")
QUANTITY_METHODS = ("quantity_add", "quantity_sub")
AVAILABLE = "available"
REMOVE = "remove"
METHODS = (*PRICE_METHODS, *QUANTITY_METHODS, AVAILABLE, REMOVE)


def parse_changes(log: DataFrame) -> DataFrame:
    """Add each change's typed param, and its `fault`: `unknown_method`, `bad_param` or null.

    The param is parsed into `price_step`, `quantity_delta` or `is_available`, depending on method.
    """
    parsed = with_pushdown_barrier(log, "number", parse.real(col("param")))
    return with_steps(parsed, _parsing_steps()).drop("number", "amount")


def filter_valid_changes(log: DataFrame) -> DataFrame:
    """Return the parsed changes that have no `fault` and a non-null product name."""
    return (
        parse_changes(log)
        .filter(isnull("fault") & isnotnull(NAME_COLUMN))
        .drop("fault")
    )


def find_bad_params(log: DataFrame) -> DataFrame:
    """Return the changes with a known method but a malformed param or a fractional quantity."""
    invalid = parse_changes(log).filter(col("fault") == "bad_param")
    return invalid.select(*log.columns, col("fault").alias("reason"))


def apply_price_step(price: Column, step: Column) -> Column:
    """Return the price after applying one step."""
    scaled = _safe_multiply(price + step["lead"], step["factor"])
    return nanvl(scaled + step["offset"], scaled)


def followed_by(first: Column, second: Column) -> Column:
    """Compose two price steps into one that applies `first`, then `second`.

    The additive term between their factors is folded into the lead if nothing has been scaled yet.
    The same is done on overflow, since the sign of the sum of two infinite terms can be lost.
    """
    addend = first["offset"] + second["lead"]
    factor = _safe_multiply(first["factor"], second["factor"])
    scaled_addend = _safe_multiply(addend, second["factor"])
    overflows = (greatest(F.abs(factor), F.abs(scaled_addend)) == math.inf) & (
        first["factor"] != 0
    )
    return when(
        (first["factor"] == 1) | overflows & (F.abs(first["factor"]) < math.inf),
        _make_price_step(
            first["lead"] + addend / first["factor"], factor, second["offset"]
        ),
    ).otherwise(
        _make_price_step(
            first["lead"],
            factor,
            nanvl(scaled_addend + second["offset"], scaled_addend),
        )
    )


def compose_price_steps(steps: Column) -> Column:
    """Compose an array of price steps, in order, into a single step."""
    # The cast makes the fields nullable; `aggregate` would otherwise read a null field as 0.
    identity_step = _make_price_step().cast(
        "struct<lead:double,factor:double,offset:double>"
    )
    return aggregate(steps, identity_step, followed_by)


def compute_effects(log: DataFrame) -> DataFrame:
    """Return one effect row per change. Merging effects is associative and preserves the schema."""
    return parse_changes(log.filter(isnotnull(NAME_COLUMN))).select(*_effect_columns())


def merge_by_block(effects: DataFrame, bits: int = BLOCK_BITS) -> DataFrame:
    """Merge effects per name and block of 2**bits positions; `seq` becomes the block number."""
    blocks = effects.groupBy(NAME_COLUMN, shiftright("seq", bits).alias("seq"))
    return blocks.agg(*_non_price_aggregates(), _merged_price_step())


def merge_by_name(effects: DataFrame, span: Span, bits: int = BLOCK_BITS) -> DataFrame:
    """Merge effects into one net change per name, dropping names with no valid changes."""
    while not span.fits(bits):
        effects = merge_by_block(effects, bits)
        span = span.in_blocks(bits)
    merged = effects.groupBy(NAME_COLUMN).agg(
        *_non_price_aggregates(), _merged_price_step()
    )
    return merged.filter(_has_effect())


def aggregate_non_price_effects(effects: DataFrame) -> DataFrame:
    """Compute the net change per name, excluding price, in a single aggregation."""
    return (
        effects.groupBy(NAME_COLUMN).agg(*_non_price_aggregates()).filter(_has_effect())
    )


def compute_net_changes(log: DataFrame, bits: int = BLOCK_BITS) -> DataFrame:
    """Reduce a change log to one net change per product name."""
    return merge_by_name(compute_effects(log), Span.of(log, "seq"), bits)


def compact_log(log: DataFrame) -> DataFrame:
    """Return net changes for storage: a price p becomes `p * price_factor + price_offset`.

    Those two terms can lose precision by cancellation, so `price_step` keeps the more stable form.
    """
    step = coalesce("price_step", _make_price_step())
    offset = apply_price_step(lit(0.0), step)
    columns = {
        "update_count": col("update_count"),
        "price_factor": when(offset.isNotNull(), step["factor"]),
        "price_offset": offset,
        "quantity_delta": _net_quantity_delta(),
        "sets_available": isnotnull("available_seq"),
        "is_available": col("is_available"),
        "price_step": step,
    }
    masked_columns = (
        when(~col("removed"), value).alias(name) for name, value in columns.items()
    )
    return compute_net_changes(log).select(NAME_COLUMN, "removed", *masked_columns)


def from_compacted_log(compacted: DataFrame) -> DataFrame:
    """Convert the output of `compact_log` back to net changes for `apply_net_changes`."""
    return compacted.withColumns(
        {
            "voids_quantity": isnull("quantity_delta"),
            "available_seq": when(col("sets_available"), 0),
        }
    )


def with_final_values(
    products: DataFrame,
    net_changes: DataFrame,
    how: str = "left",
    splits: Splits | None = None,
) -> DataFrame:
    """Return products with their final values, a `deleted` flag and the original row as `before`.

    `net_changes` comes from `compute_net_changes`, or from `aggregate_non_price_effects` if prices
    are not needed. An inner join excludes products with no changes.
    """
    packed = net_changes.select(
        NAME_COLUMN, struct("*", _net_quantity_delta().alias("units")).alias("change")
    )
    joined = lookup_join(
        products, packed, [NAME_COLUMN], how, spread_by="product_id", splits=splits
    )
    final_columns = _final_values(with_price="price_step" in net_changes.columns)
    return joined.withColumns(
        {**final_columns, "before": struct(*products.columns)}
    ).drop("change")


def apply_net_changes(
    products: DataFrame, net_changes: DataFrame, splits: Splits | None = None
) -> DataFrame:
    """Apply net changes to the products and drop the deleted ones."""
    updated = with_final_values(products, net_changes, splits=splits)
    return updated.filter(~col("deleted")).select(*products.columns)


def apply_changes(products: DataFrame, log: DataFrame) -> DataFrame:
    """Return the product table after applying the entire change log."""
    return apply_net_changes(products, compute_net_changes(log))


def apply_non_price_changes(products: DataFrame, log: DataFrame) -> DataFrame:
    """Apply the log like `apply_changes`, but drop the price column so no ordering is needed."""
    return apply_net_changes(
        products.drop("price"), aggregate_non_price_effects(compute_effects(log))
    )


def build_change_feed(products: DataFrame, log: DataFrame) -> DataFrame:
    """Return the old and new values of every product that the log updates or deletes."""
    is_deleted = col("deleted")
    columns = [
        "product_id",
        when(is_deleted, "deleted").otherwise("updated").alias("change_kind"),
    ]
    for name in ("price", "quantity", "is_available"):
        label = name.removeprefix("is_")
        columns.append(col("before")[name].alias(f"old_{label}"))
        columns.append(when(~is_deleted, col(name)).alias(f"new_{label}"))
    return with_final_values(products, compute_net_changes(log), "inner").select(
        *columns
    )


@cache
def _parsing_steps() -> ProjectionSteps:
    method, param, number, amount = map(
        col, ("change_method", "param", "number", "amount")
    )
    sign = when(method == "quantity_sub", -1).otherwise(1)
    quantity_delta = try_multiply(parse.whole_number(param, number), sign)
    typed_params = {
        "amount": when(method.isin(*PRICE_METHODS), number),
        "quantity_delta": when(method.isin(*QUANTITY_METHODS), quantity_delta),
        "is_available": when(method == AVAILABLE, parse.switch(param, number)),
    }
    is_unparsed = amount.isNull() & isnull("quantity_delta") & isnull("is_available")
    fault = when(method.isNull() | ~method.isin(*METHODS), "unknown_method").when(
        (method != REMOVE) & (param != "") & is_unparsed, "bad_param"
    )
    step = when(method == "price_percent", _make_price_step(factor=1 + amount)).when(
        method == "price_abs", _make_price_step(lead=amount)
    )
    return typed_params, {"price_step": step, "fault": fault}


@cache
def _effect_columns() -> tuple[Column | str, ...]:
    method = col("change_method")
    is_valid = isnull("fault")
    is_quantity_change = is_valid & method.isin(*QUANTITY_METHODS)
    return (
        NAME_COLUMN,
        "seq",
        method.eqNullSafe(REMOVE).alias("removed"),
        (is_valid & (method != REMOVE)).cast("bigint").alias("update_count"),
        "quantity_delta",
        (is_quantity_change & isnull("quantity_delta")).alias("voids_quantity"),
        when(is_valid & (method == AVAILABLE), col("seq")).alias("available_seq"),
        "is_available",
        when(is_valid, col("price_step")).alias("price_step"),
    )


@cache
def _final_values(with_price: bool) -> dict[str, Column]:
    """Build the column expressions that apply a product's net `change` (null if it has none)."""

    def if_changed(indicator: Column, column: str, new_value: Column) -> Column:
        return when(indicator.isNull(), col(column)).otherwise(new_value)

    change = col("change")
    final_columns = {
        "quantity": if_changed(change, "quantity", col("quantity") + change["units"]),
        "is_available": if_changed(
            change["available_seq"], "is_available", change["is_available"]
        ),
        "update_counter": col("update_counter") + zeroifnull(change["update_count"]),
        "deleted": change["removed"].eqNullSafe(True),
    }
    if with_price:
        step = change["price_step"]
        final_columns["price"] = if_changed(
            step, "price", apply_price_step(col("price"), step)
        )
    return final_columns


def _make_price_step(
    lead: Column | float = 0.0,
    factor: Column | float = 1.0,
    offset: Column | float = 0.0,
):
    return struct(
        lit(lead).alias("lead"),
        lit(factor).alias("factor"),
        lit(offset).alias("offset"),
    )


def _safe_multiply(value: Column, factor: Column) -> Column:
    # A composed factor can overflow. Treat 0 * infinity as 0 to match a sequential replay.
    return nanvl(value * factor, lit(0.0))


def _has_effect() -> Column:
    return col("removed") | (col("update_count") > 0)


def _net_quantity_delta() -> Column:
    return when(~col("voids_quantity"), zeroifnull("quantity_delta"))


@cache
def _non_price_aggregates() -> tuple[Column, ...]:
    return (
        F.max("removed").alias("removed"),
        F.sum("update_count").alias("update_count"),
        F.sum("quantity_delta").alias("quantity_delta"),
        F.max("voids_quantity").alias("voids_quantity"),
        max_by("is_available", "available_seq").alias("is_available"),
        F.max("available_seq").alias("available_seq"),
    )


@cache
def _merged_price_step() -> Column:
    """Compose the group's price steps in `seq` order, or return null if there are none."""
    steps = collect_list(when(isnotnull("price_step"), struct("seq", "price_step")))
    merged = compose_price_steps(sort_array(steps)["price_step"])
    return when(count("price_step") > 0, merged).alias("price_step")
