"""Approximate and sampling jobs against exact answers computed here."""

import math

from pyspark.sql import functions as F

from pricegrid.plans import card_fields, card_reports, catalog_reports
from pricegrid.sources import tables


def test_distinct_estimates_within_five_percent(spark, sf001):
    exact = {
        r.source: (r.p, r.c)
        for r in tables.catalog(spark, sf001).groupBy("source").agg(F.countDistinct("product_key").alias("p"), F.countDistinct("code").alias("c")).collect()
    }
    for r in catalog_reports.approx_distinct_products_by_retailer(spark, sf001).collect():
        p, c = exact[r.source]
        assert abs(r.products - p) <= 0.05 * p and abs(r.listings - c) <= 0.05 * c


def test_price_quantiles_within_one_percent_of_rank(spark, sf001):
    prices = {}
    for r in tables.catalog(spark, sf001).filter("price_after_promotion > 0").select("product_key", "price_after_promotion").collect():
        prices.setdefault(r.product_key, []).append(r.price_after_promotion)
    for r in catalog_reports.approx_price_quantiles_by_product(spark, sf001).collect():
        xs = sorted(prices[r.product_key])
        n = len(xs)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_top_titles_bounds(spark, sf001):
    titles = card_fields.normalize_titles(spark, sf001).filter("normalized_name != ''")
    n = titles.count()
    exact = {r.normalized_name: r["count"] for r in titles.groupBy("normalized_name").count().collect()}
    got = {r.normalized_name: r.cards for r in card_reports.approx_top_titles(spark, sf001).collect()}
    assert all(t in got for t, c in exact.items() if c >= 0.01 * n)
    assert all(exact[t] >= 0.005 * n and abs(c - exact[t]) <= 0.001 * n for t, c in got.items())


def test_review_sample(spark, sf001):
    listings = tables.catalog(spark, sf001).groupBy("source", "code").agg(F.max("crawl_date").alias("last_seen"))
    population = {(r.source, r.code): r.last_seen for r in listings.collect()}
    sample = catalog_reports.sample_listings_for_review(spark, sf001, n=100, seed=7).collect()
    again = catalog_reports.sample_listings_for_review(spark, sf001, n=100, seed=7).collect()
    assert sorted(sample) == sorted(again)
    per_source = {}
    for r in sample:
        assert population[(r.source, r.code)] == r.last_seen
        per_source[r.source] = per_source.get(r.source, 0) + 1
    sizes = {}
    for s, _ in population:
        sizes[s] = sizes.get(s, 0) + 1
    assert per_source == {s: min(100, k) for s, k in sizes.items()}
    assert len({(r.source, r.code) for r in sample}) == len(sample)
