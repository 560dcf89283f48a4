"""Tests for ML models and approximate counts, using holdout metrics and exact results."""

import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyshed.learning import demand, labels, prices
from tallyshed.learning.holdout import with_holdout
from tallyshed.plans.sales import estimate_titles_per_place
from tallyshed.queries.sales import approx_titles_per_place
from tallyshed.queries.support import publish
from tallyshed.sources.tables import read_table, read_tables
from tests import sequential
from tests.compare import collect_sorted_rows
from tests.samples import make_df

AUDIO_FEATURES_SCHEMA = "song_id bigint, duration_ms bigint, tempo double, instrumentalness double, loudness double"


def test_holdout_fraction_is_stable_with_large_duplicate_group(spark):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 0, id) AS sound")
    for salt in range(3):
        split_pdf = with_holdout(df, col("id") >= 100, [col("sound") + salt]).toPandas()
        assert 0.1 <= split_pdf.held_out.sum() / 2900 <= 0.3
        assert not split_pdf[split_pdf.id < 100].held_out.any()
        assert (
            split_pdf[(split_pdf.id >= 100) & (split_pdf.sound == 0)].held_out.nunique()
            == 1
        )


@pytest.mark.parametrize(
    "fill, table, hidden, least",
    [
        (labels.fill_categories, "products", "category", 0.75),
        (labels.fill_genres, "songs", "genre", 0.8),
    ],
)
def test_classifier_is_accurate_reloadable_and_deterministic(
    spark, store, folders, fill, table, hidden, least
):
    df = read_table(spark, folders["medium"], table)
    version = publish(store, fill, df)
    predictions = collect_sorted_rows(version.table("prediction"))
    holdout_matches = [
        label == prediction
        for _, label, is_holdout, prediction in predictions
        if is_holdout
    ]

    assert len(predictions) == df.count() and all(row[3] for row in predictions)
    assert 0.1 <= len(holdout_matches) / sum(bool(row[1]) for row in predictions) <= 0.3
    assert version.facts["held_out_accuracy"] == pytest.approx(np.mean(holdout_matches))
    assert np.mean(holdout_matches) >= least

    key_col, *_, prediction_col = version.table("prediction").columns
    rescored_df = labels.load_model(version).transform(df.drop(hidden))
    assert collect_sorted_rows(rescored_df.select(key_col, prediction_col)) == [
        (row[0], row[3]) for row in predictions
    ]
    assert (
        collect_sorted_rows(publish(store, fill, df.repartition(5)).table("prediction"))
        == predictions
    )


def test_car_price_predictions_beat_mean_baseline_and_are_finite(spark, store, folders):
    specs_df = read_table(spark, folders["medium"], "car_specs")
    version = publish(store, prices.estimate_prices, specs_df)
    predictions_pdf = version.table("prediction").toPandas()
    priced_pdf = predictions_pdf[predictions_pdf.price_in_thousands > 0]
    test_pdf = priced_pdf[priced_pdf.held_out]
    train_pdf = priced_pdf[~priced_pdf.held_out]

    def compute_rmse(prediction):
        return np.sqrt(np.mean((test_pdf.price_in_thousands - prediction) ** 2))

    assert compute_rmse(test_pdf.estimated_price) <= 0.6 * compute_rmse(
        train_pdf.price_in_thousands.mean()
    )
    assert version.facts["held_out_rmse"] == pytest.approx(
        compute_rmse(test_pdf.estimated_price)
    )
    outlier_df = spark.createDataFrame([(1e9, 10**12, 1e9, 1.0)], prices.FEATURES)
    assert np.isfinite(
        labels.load_model(version).transform(outlier_df).first().estimated_price
    )
    rerun_version = publish(store, prices.estimate_prices, specs_df.repartition(5))
    assert collect_sorted_rows(
        rerun_version.table("prediction")
    ) == collect_sorted_rows(version.table("prediction"))


def test_classifier_handles_single_class_or_all_null_labels(spark, store, folders):
    products_df = read_table(spark, folders["odd"], "products")
    for label in ("tools", None):
        relabelled_df = products_df.withColumn("category", lit(label).cast("string"))
        predictions_df = publish(store, labels.fill_categories, relabelled_df).table(
            "prediction"
        )
        assert {row.predicted_category for row in predictions_df.collect()} == {label}


def test_forecast_captures_steady_demand_and_seasonality(spark, store):
    monday = date(2021, 1, 4)
    rates = {("a", "web"): 20, ("a", None): 5, ("b", "web"): 10}
    sales = [
        ("a", 1, "web", "1/1/2099"),
        ("a", 1, "web", "?"),
        ("unknown", 1, "web", "1/9/2021"),
    ]
    sales += [("b", 1, "web", "1/1/0001"), ("b", 1, "web", "12/31/9999")] * 100
    for week in range(120):
        sunday = monday + timedelta(weeks=week, days=6)
        seasonal_factor = 3 if week % 52 == 121 % 52 else 1
        for (title, place), rate in rates.items():
            sales += [(title, 1, place, f"{sunday:%m/%d/%Y}")] * rate * seasonal_factor
    books_df = make_df(
        spark, "title string", [("a",), ("a",), ("b",), ("unsold",), (None,)]
    )

    version = publish(
        store, demand.forecast_demand, books_df, make_df(spark, "book_sales", sales)
    )

    forecast = collect_sorted_rows(version.table("forecast"))
    assert len(forecast) == 4 * len(rates)
    for title, place, week_start, predicted_sales, stock in forecast:
        week = (week_start - monday).days // 7
        assert 120 <= week < 124 and stock >= predicted_sales
        assert predicted_sales == pytest.approx(
            rates[title, place] * (3 if week == 121 else 1), rel=0.1
        )


@pytest.mark.parametrize(
    "as_of, start, left_out",
    [(None, date(2023, 9, 25), 1), (date(2023, 9, 18), date(2023, 9, 18), 6)],
)
def test_forecast_includes_sales_after_gap_and_reports_sales_after_cutoff(
    spark, store, as_of, start, left_out
):
    sundays = [
        date(2023, 9, 24) - timedelta(weeks=weeks_ago)
        for weeks_ago in [*range(9), *range(39, 143)]
    ]
    sales = [
        ("a", 1, "web", f"{day:%m/%d/%Y}") for day in sundays * 5 + [date(9999, 12, 31)]
    ]
    tables = make_df(spark, "title string", [("a",)]), make_df(
        spark, "book_sales", sales
    )
    version = publish(store, demand.forecast_demand, *tables, as_of=as_of)
    weeks = collect_sorted_rows(version.table("forecast").select("week_start"))
    assert weeks == [(start + timedelta(weeks=offset),) for offset in range(4)]
    assert version.facts["sales_after_as_of"] == left_out


def test_forecast_beats_naive_baseline(spark, store, folders):
    tables = read_tables(spark, folders["medium"], "books", "book_sales")
    metrics = publish(store, demand.forecast_demand, *tables).facts
    assert metrics["held_out_rmse"] < 0.9 * metrics["naive_rmse"]


@pytest.mark.parametrize("tables", ["odd", "medium", "empty"])
def test_approx_title_counts_are_within_five_percent(spark, folders, tables):
    groups = defaultdict(list, {(True, None): []})
    for title, _, place, _ in sequential.read_stored_rows(
        folders[tables], "book_sales"
    ):
        groups[False, place].append(title)
        groups[True, None].append(title)
    estimates = collect_sorted_rows(approx_titles_per_place(spark, folders[tables]))
    assert len(estimates) == len(groups)
    for is_total, place, count, estimate in estimates:
        distinct_count = len(set(groups[is_total, place]) - {None})
        assert (
            count == len(groups[is_total, place])
            and abs(estimate - distinct_count) <= 0.05 * distinct_count
        )


def test_approx_title_counts_are_accurate_when_cardinality_exceeds_sketch_registers(
    spark,
):
    sales_df = spark.range(600_000).selectExpr(
        "string(id div 2) AS title", "string(id % 2) AS place"
    )
    estimates = [
        row.title_estimate for row in estimate_titles_per_place(sales_df).collect()
    ]
    assert estimates == pytest.approx([300_000] * 3, rel=0.05)
