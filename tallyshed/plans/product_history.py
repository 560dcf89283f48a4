"""Product histories derived from the change log, up to each product's first removal.

Histories are computed once per name, in bounded blocks, and joined to the products only at the end.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    equal_null,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tallyshed.operators.running import (
    Measure,
    Span,
    max_measure,
    min_measure,
    total,
    with_preceding_aggregates,
)
from tallyshed.operators.skew import lookup_join, many_to_many_join
from tallyshed.plans import changes
from tallyshed.plans.changes import NAME_COLUMN, REMOVE
from tallyshed.workspace import materialize

# Composition is not a built-in aggregate and is quadratic in block size, so keep blocks small.
_COMPOSITION_BITS = 7
_STEPS_PER_RUN = 32


def price_history(products: DataFrame, log: DataFrame) -> DataFrame:
    """Return one row per product and price change, with the old and new price.

    Each name's changes are split into short runs. Composing the preceding runs gives the price at
    each run boundary, and the prices within a run are replayed from there.
    """
    steps = _changes_until_removal(log, changes.PRICE_METHODS, step_no=total(lit(1)))
    entries = collect_list(struct("seq", "change_method", "price_step"))
    runs = materialize(
        steps.filter(col("change_method") != REMOVE)
        .groupBy(NAME_COLUMN, expr(f"step_no div {_STEPS_PER_RUN}").alias("run_no"))
        .agg(sort_array(entries).alias("run")),
        "price-runs",
    )
    measures = {
        "earlier": _composed_step_measure(
            col("run_no"), changes.compose_price_steps(col("run.price_step"))
        )
    }
    span = Span.of(runs, "run_no")
    run_starts = with_preceding_aggregates(
        runs, [NAME_COLUMN], "run_no", measures, span, _COMPOSITION_BITS
    )
    run_starts = materialize(run_starts, "entered-runs")
    run_ends = run_starts.selectExpr(
        NAME_COLUMN, "run_no - 1 AS run_no", "earlier.step AS through"
    )
    runs_with_bounds = run_starts.join(run_ends, [NAME_COLUMN, "run_no"], "left")

    replayed_prices = aggregate(
        "run.price_step",
        array(changes.apply_price_step(col("price"), col("earlier.step"))),
        lambda acc, step: array_append(
            acc, changes.apply_price_step(element_at(acc, -1), step)
        ),
    )
    end_price = changes.apply_price_step(col("price"), col("through"))
    prices = when(isnull("through"), replayed_prices).otherwise(
        array_append(F.slice(replayed_prices, 1, size("run")), end_price)
    )
    return (
        many_to_many_join(
            products.select("product_id", NAME_COLUMN, "price"),
            runs_with_bounds,
            [NAME_COLUMN],
        )
        .select("product_id", "run", prices.alias("prices"))
        .select("product_id", "prices", posexplode("run").alias("place", "change"))
        .select(
            "product_id",
            "change.seq",
            "change.change_method",
            get("prices", "place").alias("old_price"),
            get("prices", col("place") + 1).alias("new_price"),
        )
    )


def stock_shortfalls(products: DataFrame, log: DataFrame) -> DataFrame:
    """Find products whose stock goes negative, with the first `seq`, lowest quantity and count.

    A shortfall occurs whenever the name's cumulative quantity delta, `shift`, is below the product's
    negated initial quantity. Deltas and thresholds are sorted together, and each threshold
    aggregates the deltas below it. This avoids joining products to individual changes.
    """
    delta = col("quantity_delta")
    quantity_changes = _changes_until_removal(
        log,
        changes.QUANTITY_METHODS,
        moved=total(delta),
        voided=total(delta.isNull().cast("int")),
    )
    cumulative_deltas = quantity_changes.filter(col("voided") == 0).select(
        NAME_COLUMN, (col("moved") + delta).alias("shift"), "seq"
    )
    thresholds = products.select(
        NAME_COLUMN, (-col("quantity")).alias("shift"), "product_id"
    )
    delta_stats = materialize(
        cumulative_deltas.unionByName(thresholds, allowMissingColumns=True)
        .dropna(subset=[NAME_COLUMN, "shift"])
        .groupBy(NAME_COLUMN, "shift")
        .agg(
            count("seq").alias("visits"),
            F.min("seq").alias("first_visit"),
            count("product_id").alias("products"),
        ),
        "stock-marks",
    )
    measures = {
        "first_seq": min_measure(col("first_visit")),
        "lowest_shift": min_measure(when(col("visits") > 0, col("shift"))),
        "shortfall_count": total(col("visits")),
    }
    shortfalls = with_preceding_aggregates(
        delta_stats, [NAME_COLUMN], "shift", measures, Span.of(delta_stats, "shift")
    ).filter((col("products") > 0) & (col("shortfall_count") > 0))
    return lookup_join(
        thresholds, shortfalls, [NAME_COLUMN, "shift"], spread_by="product_id"
    ).select(
        "product_id",
        "first_seq",
        (col("lowest_shift") - col("shift")).alias("lowest_quantity"),
        "shortfall_count",
    )


def availability_periods(products: DataFrame, log: DataFrame) -> DataFrame:
    """Return each product's periods of constant availability, from `from_seq` to `to_seq`.

    Each availability transition closes a period; a removal or the end of the log closes the last.
    Products sharing a name differ only in whether the first transition matches their initial flag.
    """
    is_removal = col("change_method") == REMOVE
    transition = when(~is_removal, struct("seq", "is_available"))
    updates = _changes_until_removal(
        log, [changes.AVAILABLE], previous=max_measure(transition)
    )
    is_unchanged = isnotnull("previous") & equal_null(
        "previous.is_available", "is_available"
    )
    events = materialize(
        updates.filter(is_removal | ~is_unchanged).select(
            NAME_COLUMN, "seq", transition.alias("flip")
        ),
        "flips",
    )

    transition = col("flip")
    measures = {
        "flips": total(lit(1)),
        "first_flip": min_measure(transition),
        "last_flip": max_measure(transition),
    }
    transitions = with_preceding_aggregates(
        events.dropna(), [NAME_COLUMN], "seq", measures, Span.of(events, "seq")
    )
    intermediate_ends = transitions.withColumn(
        "first_flip", coalesce("first_flip", transition)
    ).drop("flip")
    final_ends = events.groupBy(NAME_COLUMN).agg(
        F.min(when(transition.isNull(), col("seq"))).alias("seq"),
        count(transition).alias("flips"),
        F.min(transition).alias("first_flip"),
        F.max(transition).alias("last_flip"),
    )
    initial_flags = products.select(
        "product_id", NAME_COLUMN, col("is_available").alias("stored")
    )
    period_ends = many_to_many_join(
        initial_flags, intermediate_ends, [NAME_COLUMN]
    ).unionByName(
        lookup_join(
            initial_flags, final_ends, [NAME_COLUMN], "left", spread_by="product_id"
        )
    )

    first_is_noop = isnotnull("first_flip") & equal_null(
        "first_flip.is_available", "stored"
    )
    period_no = zeroifnull("flips") + when(first_is_noop, 0).otherwise(1)
    is_available = when(period_no == 1, col("stored")).otherwise(
        col("last_flip.is_available")
    )
    return period_ends.filter(period_no > 0).select(
        "product_id",
        period_no.alias("period_no"),
        is_available.alias("is_available"),
        when(period_no > 1, col("last_flip.seq")).alias("from_seq"),
        col("seq").alias("to_seq"),
    )


def _changes_until_removal(
    log: DataFrame, methods: Sequence[str], **measures: Measure
) -> DataFrame:
    """Return valid changes for `methods`, up to and including each name's first removal.

    Each of `measures` is added as a column aggregated over the name's preceding changes.
    """
    method = col("change_method")
    valid_changes = changes.filter_valid_changes(
        log.filter(method.isin(*methods, REMOVE))
    )
    measures["removals"] = total((method == REMOVE).cast("int"))
    with_measures = with_preceding_aggregates(
        valid_changes, [NAME_COLUMN], "seq", measures, Span.of(log, "seq")
    )
    return with_measures.filter(col("removals") == 0)


def _composed_step_measure(position: Column, step: Column) -> Measure:
    def make_partial(position: Column, step: Column) -> Column:
        return struct(position.alias("position"), step.alias("step"))

    def finalize(partials: Column) -> Column:
        return make_partial(
            array_max(partials["position"]),
            changes.compose_price_steps(sort_array(partials)["step"]),
        )

    def merge(earlier: Column, later: Column) -> Column:
        return make_partial(
            later["position"], changes.followed_by(earlier["step"], later["step"])
        )

    return Measure(make_partial(position, step), collect_list, merge, finalize)
