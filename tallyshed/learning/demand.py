"""Forecast weekly sales of each catalogue title in each shop that has sold it.

Most (title, shop) series are too sparse to model individually, so the forecast is top-down: the
chain's expected weekly volume is multiplied by each pair's share of sales. The share is based on
the pair's recent sales, shrunk towards a prior derived from the title and shop totals. This takes
only a few aggregations, regardless of the number of series.
"""

from collections.abc import Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_add,
    datediff,
    floor,
    inline,
    isnotnull,
    lit,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from tallyshed.operators.dimensions import join_dimension
from tallyshed.plans.sales import filter_valid_dates, filter_by_catalogue
from tallyshed.sinks.store import Draft
from tallyshed.workspace import run_concurrently, materialize

FORECAST_HORIZON_WEEKS = 4
# Half-life of the exponential decay applied to past sales.
HALF_LIFE_WEEKS = 52
# Prior strength: a shop's observed sales outweigh the prior once its expected sales exceed this.
PRIOR_SALES = 5.0
# Moving-average window for the chain's current sales level.
LEVEL_WEEKS = 8
# Safety stock in standard deviations above expected demand, for a service level of about 90%.
SAFETY_FACTOR = 1.28

# Weeks are numbered from this Monday.
WEEK_ZERO = date(2001, 1, 1)
WEEKS_PER_YEAR = 52

WeeklyVolumes = Mapping[int, int]


def forecast_demand(
    draft: Draft,
    books: DataFrame,
    sales: DataFrame,
    weeks: int = FORECAST_HORIZON_WEEKS,
    as_of: date | None = None,
) -> None:
    """Write `forecast`, and record backtest errors for the most recent weeks in `draft.facts`.

    The forecast starts at the first week not fully covered by sales up to `as_of` (default: today).
    Later sales are excluded and counted in the `sales_after_as_of` fact. `stock_needed` covers
    cumulative demand from the first forecast week to the end of the row's week.
    """
    as_of = as_of or date.today()
    sale_counts = materialize(weekly_sales(books, sales, as_of), "weekly-sales")
    volumes, start_week, future_sale_count = _collect_weekly_volumes(sale_counts)
    weekly_counts = sale_counts.filter(isnotnull("week"))
    _, metrics = run_concurrently(
        draft.spark,
        [
            lambda: draft.write(
                replace={
                    "forecast": forecast(weekly_counts, volumes, start_week, weeks)
                }
            ),
            lambda: backtest(weekly_counts, volumes, start_week - weeks, weeks),
        ],
    )
    draft.facts.update(
        metrics, as_of=as_of.isoformat(), sales_after_as_of=future_sale_count
    )


def weekly_sales(books: DataFrame, sales: DataFrame, as_of: date) -> DataFrame:
    """Count dated sales of catalogue titles by title, shop and `week`, with each group's `last_day`.

    The week is null for sales after `as_of`.
    """
    day = datediff("sale_day", lit(WEEK_ZERO))
    week = when(col("sale_day") <= as_of, floor(day / 7))
    grouped = filter_valid_dates(sales).groupBy("title", "place", week.alias("week"))
    counts = grouped.agg(count("*").alias("sale_count"), F.max(day).alias("last_day"))
    return filter_by_catalogue(counts, books)


def forecast(
    weekly_counts: DataFrame, volumes: WeeklyVolumes, start_week: int, weeks: int
) -> DataFrame:
    """Forecast sales for each week from `start_week`, using only data from earlier weeks."""
    history = {week: volume for week, volume in volumes.items() if week < start_week}
    expected_volumes = [
        _forecast_chain_volume(history, start_week, offset) for offset in range(weeks)
    ]
    week_starts = [
        date_add(lit(WEEK_ZERO), 7 * (start_week + offset)) for offset in range(weeks)
    ]
    horizon = [
        struct(week_start, lit(volume), lit(cumulative))
        for week_start, volume, cumulative in zip(
            week_starts, expected_volumes, accumulate(expected_volumes)
        )
    ]
    demand = col("share") * col("so_far")
    return (
        _estimate_sales_shares(weekly_counts, history, start_week)
        .select("*", inline(array(*horizon)).alias("week_start", "volume", "so_far"))
        .select(
            "title",
            "place",
            "week_start",
            F.round(col("share") * col("volume"), 6).alias("expected_sales"),
            F.round(demand + SAFETY_FACTOR * sqrt(demand))
            .cast("bigint")
            .alias("stock_needed"),
        )
    )


def backtest(
    weekly_counts: DataFrame, volumes: WeeklyVolumes, start_week: int, weeks: int
) -> dict[str, float]:
    """Return model and naive baseline RMSE on (title, shop) totals for the weeks from `start_week`.

    The naive baseline repeats the immediately preceding period.
    """
    history = {week: volume for week, volume in volumes.items() if week < start_week}
    volume = sum(
        _forecast_chain_volume(history, start_week, offset) for offset in range(weeks)
    )
    predicted = _estimate_sales_shares(weekly_counts, history, start_week).withColumn(
        "held_out", col("share") * volume
    )

    week = col("week")
    sale_count = col("sale_count")
    observed = weekly_counts.filter(
        week.between(start_week - weeks, start_week + weeks - 1)
    ).select(
        "title",
        "place",
        when(week >= start_week, sale_count).alias("actual"),
        when(week < start_week, sale_count).alias("naive"),
    )
    sum_exprs = (
        zeroifnull(F.sum(name)).alias(name) for name in ("actual", "naive", "held_out")
    )
    series = (
        observed.unionByName(predicted, allowMissingColumns=True)
        .groupBy("title", "place")
        .agg(*sum_exprs)
    )
    rmse_exprs = (
        sqrt(avg((col(name) - col("actual")) ** 2)).alias(f"{name}_rmse")
        for name in ("held_out", "naive")
    )
    return series.agg(*rmse_exprs).first().asDict()


def _estimate_sales_shares(
    weekly_counts: DataFrame, history: WeeklyVolumes, start_week: int
) -> DataFrame:
    """Estimate each (title, place) pair's `share` of the chain's sales.

    The shares sum to less than 1: the remainder covers shops selling a title for the first time.
    """
    chain_total = (
        sum(
            volume * 0.5 ** ((start_week - week) / HALF_LIFE_WEEKS)
            for week, volume in history.items()
        )
        or 1.0
    )
    weight = F.pow(0.5, (start_week - col("week")) / HALF_LIFE_WEEKS)
    training = weekly_counts.filter(col("week") < start_week)
    decayed_sales = F.sum(col("sale_count") * weight)
    shop_totals = materialize(
        training.groupBy("place").agg(decayed_sales.alias("of_shop")), "shops"
    )
    series = join_dimension(
        training.groupBy("title", "place").agg(decayed_sales.alias("recent")),
        shop_totals,
        "place",
    )

    # Each title has one row per shop, so the window partition size is bounded by the shop count.
    title_total = F.sum("recent").over(Window.partitionBy("title"))
    with_prior = series.withColumn("usual", title_total * col("of_shop") / chain_total)
    smoothed = (
        col("usual") * (col("recent") + PRIOR_SALES) / (col("usual") + PRIOR_SALES)
    )
    return with_prior.select("title", "place", (smoothed / chain_total).alias("share"))


def _collect_weekly_volumes(weekly_counts: DataFrame) -> tuple[WeeklyVolumes, int, int]:
    """Return weekly chain volumes, the first incomplete week, and the sale count for null weeks."""
    aggregates = F.sum("sale_count").alias("volume"), F.max("last_day").alias(
        "last_day"
    )
    rows = weekly_counts.groupBy("week").agg(*aggregates).collect()
    volumes = {row.week: row.volume for row in rows}
    future_sale_count = volumes.pop(None, 0)
    last_day = max((row.last_day for row in rows if row.week is not None), default=0)
    return volumes, (last_day + 1) // 7, future_sale_count


def _forecast_chain_volume(
    history: WeeklyVolumes, start_week: int, offset: int
) -> float:
    """Forecast a week's volume as the recent level times a seasonal index from previous years."""
    first_week = min(history, default=start_week)

    def trailing_mean(end_week: int) -> float:
        weeks = range(max(first_week, end_week - LEVEL_WEEKS), end_week)
        return sum(history.get(week, 0) for week in weeks) / max(len(weeks), 1)

    past_starts = [
        start_week - n * WEEKS_PER_YEAR
        for n in (1, 2, 3)
        if start_week - n * WEEKS_PER_YEAR >= first_week + LEVEL_WEEKS
    ]
    baseline_volume = sum(map(trailing_mean, past_starts))
    seasonal_volume = sum(
        history.get(past_start + offset, 0) for past_start in past_starts
    )
    return (
        trailing_mean(start_week)
        * (seasonal_volume + PRIOR_SALES)
        / (baseline_volume + PRIOR_SALES)
    )
