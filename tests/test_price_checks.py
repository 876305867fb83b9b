"""Price checks against their SQL, and page health and listing identities against plain Python."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pricegrid.plans import price_checks as P
from pricegrid.plans.page_health import FIELDS, layout_health
from pricegrid.operators.extract import extract_cards
from pricegrid.sources import tables
from tests.compare import assert_same, duck


def test_a_claim_looks_back_over_days_not_crawls(spark, tmp_path):
    day = lambda n: dt.date(2026, 3, 1) + dt.timedelta(n)
    made_up = [(0, 50, 50), (9, 80, 80), (10, 100, 70), (12, 100, 70), (30, 90, 60)]
    catalog = spark.createDataFrame([("s", "c", day(n), full, now) for n, full, now in made_up], "source string, code string, crawl_date date, price bigint, price_after_promotion bigint")
    catalog.write.parquet(str(tmp_path / "catalog.parquet"))
    found = {r.crawl_date: (r.prior_low, r.genuine) for r in P.verify_discount_claims(spark, str(tmp_path), days=9).collect()}
    assert found == {day(10): (80, True), day(12): (70, False), day(30): (None, None)}


def plain_health(pages, cards, share=0.5):
    rows, days = {}, sorted({(p.source_id, p.captured_at.date()) for p in pages if p.source_id in {"bhx", "mega", "lotte", "kingfood", "coop"}})
    for source, day in days:
        own = [p for p in pages if (p.source_id, p.captured_at.date()) == (source, day) and p.html is not None and (source != "mega" or p.page_no <= 50)]
        found = [c for c in cards if (c.source_id, c.captured_at.date()) == (source, day)]
        rows[source, day, "cards"] = (len(own), len({c.snapshot_id for c in found}))
        rows.update({(source, day, f): (len(found), sum(bool(c[f]) for c in found)) for f in FIELDS})
    result = set()
    for (source, day, field), (checked, filled) in rows.items():
        before = [v for (s, d, f), v in rows.items() if s == source and f == field and d < day]
        total = sum(c for c, _ in before)
        rate, usual = filled / checked if checked else None, sum(n for _, n in before) / total if total else None
        result.add((source, day, field, checked, filled, rate, usual, rate is not None and usual is not None and rate < usual * share))
    return result


def test_layout_health_matches_plain_python(spark, sf0001):
    pages = tables.snapshots(spark, sf0001)
    assert {tuple(r) for r in layout_health(pages).collect()} == plain_health(pages.collect(), extract_cards(pages).collect())


def test_a_renamed_class_breaks_only_its_field(spark, sf001):
    pages = tables.snapshots(spark, sf001).filter("source_id = 'bhx'")
    last = pages.agg(F.max(F.to_date("captured_at"))).first()[0]
    renamed = F.when(F.to_date("captured_at") == F.lit(last), F.replace("html", F.lit("product_price"), F.lit("p9"))).otherwise(F.col("html"))
    assert [(r.capture_date, r.field) for r in layout_health(pages.withColumn("html", renamed)).filter("broken").collect() if r.capture_date == last] == [(last, "price_text")]


def plain_chains(listings, fronts):
    links, seen = {}, {}
    for r in listings:
        if r.normalized_name:
            seen.setdefault((r.source, r.code), []).append(r.crawl_date)
            if r.url and r.url != fronts.get(r.source):
                links.setdefault((r.source, r.url), set()).add((r.source, r.code))
    chain = {k: {k} for k in seen}
    for codes in links.values():
        whole = set().union(*[chain[c] for c in codes])
        for c in whole:
            chain[c] = whole
    first = {k: min(chain[k], key=lambda c: (min(seen[c]), c[1]))[1] for k in seen}
    return {(*k, first[k], len(chain[k]), min(seen[k]), max(seen[k])) for k in seen}
