"""Tests for nearest-neighbour recommendations: brute-force parity, holdout recall, edge cases."""

import math
import random
from collections import Counter, defaultdict
from itertools import islice

import pytest

from tallyshed.learning.neighbours import recommend_by_neighbours
from tallyshed.sources.tables import read_table
from tests import sequential
from tests.compare import collect_sorted_rows
from tests.samples import make_df


def load_catalogue_sales(data_dir):
    catalogue = {book[0] for book in sequential.read_stored_rows(data_dir, "books")} - {
        None
    }
    sales = sequential.read_stored_rows(data_dir, "shop_sales")
    return [sale for sale in sales if sale[0] in catalogue and sale[2] is not None]


def get_place_title_pairs(sales):
    return {(place, title) for title, _, place, _ in sales}


def compute_holdout_recall(spark, data_dir):
    """Return model and popularity baseline recall on a 20% holdout of (place, title) pairs."""
    sales = load_catalogue_sales(data_dir)
    pairs = sorted(get_place_title_pairs(sales))
    holdout = set(random.Random(3).sample(pairs, len(pairs) // 5))
    train_sales = [sale for sale in sales if (sale[2], sale[0]) not in holdout]
    tables = read_table(spark, data_dir, "books"), make_df(
        spark, "shop_sales", train_sales
    )
    recommendations = set(
        collect_sorted_rows(recommend_by_neighbours(*tables).select("place", "title"))
    )

    train_pairs = get_place_title_pairs(train_sales)
    baseline = set()
    ranking = Counter(title for _, title in sorted(train_pairs)).most_common()
    for place in {place for place, _ in train_pairs}:
        baseline.update(
            islice(
                ((place, t) for t, _ in ranking if (place, t) not in train_pairs), 10
            )
        )
    return len(recommendations & holdout) / len(holdout), len(baseline & holdout) / len(
        holdout
    )


def crowded_sales(chance):
    """Generate sales for a few shop clusters in which every title is sold by many shops."""
    cluster_titles = [chance.sample(range(25), 10) for _ in range(6)]
    return [
        (shop, title)
        for shop in range(240)
        for title in chance.choices(cluster_titles[shop % 6], k=12)
    ]


def best_seller_sales(chance):
    """Generate skewed sales with two best sellers and many niche titles.

    Includes shops tied on a single title and one shop that sells all best sellers and niche titles.
    """
    niche_sales = [
        (shop, 2 + shop % 12 * 8 + chance.randrange(8)) for shop in [*range(480)] * 4
    ]
    popular_sales = [(shop, chance.randrange(2)) for shop in [*range(480)] * 3]
    tied_sales = [(shop, 2) for shop in range(480, 520)]
    return (
        niche_sales
        + popular_sales
        + tied_sales
        + [(520, title) for title in range(98)]
        + [(521, 98)]
    )


def brute_force_recommendations(sales, neighbours):
    weights = defaultdict(dict)
    for (place, title), count in Counter(sales).items():
        weights[place][title] = math.log1p(count)
    shop_counts = Counter(title for _, title in set(sales))
    scores = Counter()

    def compute_similarity(target, other):
        overlap = sum(
            target[title] * other[title] / shop_counts[title]
            for title in target.keys() & other
        )
        return round(overlap / sum(other.values()), 12)

    for place, target in weights.items():
        ranked = sorted(
            (-compute_similarity(target, weights[shop]), shop)
            for shop in weights.keys() - {place}
        )
        for neg_similarity, shop in ranked[:neighbours]:
            for title in weights[shop].keys() - target.keys() if neg_similarity else ():
                scores[place, title] -= neg_similarity * weights[shop][title]
    return scores


@pytest.mark.parametrize(
    "make, neighbours",
    [(crowded_sales, 30), (best_seller_sales, 30), (best_seller_sales, 3)],
)
def test_recommendations_match_brute_force(spark, no_broadcasts, make, neighbours):
    sales = [
        (f"shop {shop}", f"title {title}") for shop, title in make(random.Random(5))
    ]
    books_df = make_df(spark, "title string", sorted({(title,) for _, title in sales}))
    sales_df = make_df(
        spark, "shop_sales", [(title, 1, place, None) for place, title in sales]
    )
    recommendations = collect_sorted_rows(
        recommend_by_neighbours(books_df, sales_df, limit=100, neighbours=neighbours)
    )
    actual = {(place, title): score for place, _, title, score in recommendations}
    expected = brute_force_recommendations(sales, neighbours)
    assert not actual.keys() ^ expected.keys()
    assert max(abs(actual[pair] - score) for pair, score in expected.items()) < 1e-9


def test_recommendations_stay_exact_when_large_shop_spans_multiple_tiles(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr("tallyshed.learning.neighbours.MEETINGS_PER_TILE", 2_000)
    pairs = best_seller_sales(random.Random(5)) + [(520, title) for title in range(250)]
    sales = [(f"shop {shop}", f"title {title}") for shop, title in pairs]
    sales_df = make_df(
        spark, "shop_sales", [(title, 1, place, None) for place, title in sales]
    )
    recommendations = collect_sorted_rows(
        recommend_by_neighbours(
            sales_df.select("title"), sales_df, limit=250, votes=250
        )
    )
    actual = {(place, title): score for place, _, title, score in recommendations}
    assert actual == pytest.approx(
        dict(brute_force_recommendations(sales, 30)), abs=1e-9
    )


def test_repartitioned_row_count_grows_at_most_linearly_with_sales(spark, monkeypatch):
    monkeypatch.setattr("tallyshed.learning.neighbours.MEETINGS_PER_TILE", 500)
    df_class = type(spark.range(0))
    repartitioned_dfs = []

    def make_spy(method):
        return lambda df, *args: repartitioned_dfs.append(df) or method(df, *args)

    for name in ("repartition", "repartitionById"):
        monkeypatch.setattr(df_class, name, make_spy(getattr(df_class, name)))

    def count_repartitioned_rows(num_shops):
        """Count the rows repartitioned when recommending for a ring of shops.

        Each shop sells one shared best seller and six titles that overlap with nearby shops.
        """
        pairs = [
            (shop, (shop + offset) % num_shops)
            for shop in range(num_shops)
            for offset in range(6)
        ]
        pairs += [(shop, num_shops) for shop in range(num_shops)]
        sales_df = make_df(
            spark,
            "shop_sales",
            [(str(title), 1, str(shop), None) for shop, title in pairs],
        )
        repartitioned_dfs.clear()
        recommendations_df = recommend_by_neighbours(
            sales_df.select("title"), sales_df, neighbours=3
        )
        assert recommendations_df.count() == 3 * num_shops
        return sum(df.count() for df in repartitioned_dfs)

    assert 0 < count_repartitioned_rows(480) <= 4.1 * count_repartitioned_rows(120)


def test_holdout_recall_exceeds_twice_popularity_baseline(spark, folders):
    model_recall, baseline_recall = compute_holdout_recall(spark, folders["medium"])
    assert model_recall > 2 * baseline_recall > 0
