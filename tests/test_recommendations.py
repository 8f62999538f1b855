"""Recommendations are new to their customers, and about as good on later sales as the most bought products."""

import datetime as dt
from collections import Counter

import pytest

from shoplake.plans import from_tables, recommendations
from tests.helpers import data_dir


def _by_every_product(bought, catalogue, count, taste):
    """Each customer's best products by scoring the whole catalogue."""
    buyers = Counter(p for _, p in bought)
    in_category = Counter()
    for product, category in catalogue.items():
        in_category[category] += buyers[product]
    best = {}
    for customer in {c for c, _ in bought}:
        own = {p for c, p in bought if c == customer}
        liked = Counter(catalogue[p] for p in own if p in catalogue)
        rarity = lambda category: sum(in_category.values()) / max(in_category[category], 1)
        score = lambda p: buyers[p] * (1 + taste * liked[catalogue[p]] * rarity(catalogue[p]))
        best[customer] = sorted(set(catalogue) - own, key=lambda p: (-score(p), p))[:count]
    return {c: products for c, products in best.items() if products}


@pytest.mark.parametrize("taste", [0, 0.5])
def test_matches_scoring_every_product(spark, taste):
    catalogue = {p: ["toys", "books", ""][p % 3] for p in range(24)}
    bought = sorted({(c, (c * c + 7 * i * i) % (9 + c)) for c in range(20) for i in range(c % 8 + 1)} | {(99, p) for p in catalogue} | {(98, 777)})
    got = recommendations.recommend(spark.createDataFrame(bought, "customer_id long, product_id long"),
                                    spark.createDataFrame(list(catalogue.items()), "product_id long, category string"), count=4, taste=taste)
    found = {}
    for r in sorted(got.collect()):
        found.setdefault(r.customer_id, []).append(r.product_id)
    assert found == _by_every_product(bought, catalogue, 4, taste) and 99 not in found and 98 in found


def test_returns_walk_ins_and_missing_ids_are_no_purchases(spark):
    day = dt.datetime(2026, 1, 1)
    rows = [(1, 5, 2, day), (1, 5, 1, None), (1, 6, -1, day), (1, 7, None, day), (None, 5, 1, day), (2, None, 1, day), (100_000, 5, 1, day)]
    sales = spark.createDataFrame(rows, "customer_id long, product_id long, quantity long, dt_ordered timestamp_ntz")
    assert [(r.customer_id, r.product_id) for r in recommendations.purchases(sales).collect()] == [(1, 5)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quality_on_later_sales(spark, scale):
    got = from_tables.product_recommendations(spark, data_dir(scale)).collect()
    ranks = {}
    for r in got:
        ranks.setdefault(r.customer_id, []).append(r.rank)
    assert got and len({(r.customer_id, r.product_id) for r in got}) == len(got)
    assert all(sorted(r) == list(range(1, len(r) + 1)) and len(r) <= 10 for r in ranks.values())
    quality = spark.table("reports.recommendation_quality").first()
    assert quality.bought_later >= 0.9 * quality.bought_later_of_most_bought


def test_only_purchases_are_shuffled(spark):
    bought = spark.createDataFrame([(1, 2), (2, 3)], "customer_id long, product_id long")
    catalogue = spark.createDataFrame([(p, "toys") for p in range(9)], "product_id long, category string")
    plan = recommendations.recommend(bought, catalogue)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
