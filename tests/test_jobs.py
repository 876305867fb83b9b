"""Jobs checked by round trips, brute force and held-out accuracy."""

import itertools
import os

from pyspark.sql import functions as F
from pricegrid.plans import card_fields, matching
from pricegrid.schemas import LISTING_COLUMNS
from pricegrid.sinks import csv as S


def test_similar_pairs_against_brute_force(spark, sf0001):
    got = {(r.left_source, r.left_name, r.right_source, r.right_name) for r in matching.similar_title_pairs(spark, sf0001).collect()}
    titles = card_fields.normalize_titles(spark, sf0001)
    from pricegrid.sources import tables

    cards = tables.cards(spark, sf0001).select("card_id", "source_id").distinct().join(titles, "card_id")
    known = {"bhx", "mega", "lotte", "kingfood", "coop"}
    items = sorted({(r.source_id, r.normalized_name) for r in cards.collect() if r.source_id in known and r.normalized_name})
    want = set()
    for a, b in itertools.combinations(items, 2):
        if a[0] == b[0]:
            continue
        ta, tb = set(a[1].split(" ")), set(b[1].split(" "))
        if len(ta & tb) / len(ta | tb) >= 0.8:
            want.add((a[0], a[1], b[0], b[1]) if a < b else (b[0], b[1], a[0], a[1]))
    assert got == want


def test_matcher_and_brand_quality(spark, sf001):
    pred = matching.learn_product_matcher(spark, sf001)
    cur = matching.match_label_consensus(spark, sf001)
    held = pred.join(cur, "pair_id").filter(F.col("pair_id") % 5 == 0)
    assert held.select(F.avg((F.col("same_product_pred") == F.col("same_product")).cast("double"))).first()[0] >= 0.85
    brands = matching.infer_missing_brands(spark, sf001).filter(F.col("card_id") % 10 == 0).join(card_fields.tag_brands(spark, sf001), "card_id")
    assert brands.select(F.avg((F.col("predicted_brand") == F.col("brand")).cast("double"))).first()[0] >= 0.90


def test_csv_export_round_trip(spark, tmp_path):
    # Made-up listings with a comma, a quote and an empty field.
    rows = [("a,b", 'say "hi"', "", 1, 2), ("plain", "x", None, 0, 0)]
    df = spark.createDataFrame(rows, "source string, code string, name string, price bigint, price_after_promotion bigint")
    for c in LISTING_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("date" if c == "crawl_date" else "string"))
    path = S.write_catalog_csv(df.select(*LISTING_COLUMNS), str(tmp_path))
    parts = [open(os.path.join(path, f), "rb").read() for f in sorted(os.listdir(path)) if f.endswith(".csv")]
    assert parts and all(p.startswith(b"\xef\xbb\xbfsource,code,") for p in parts)
    raw = b"".join(parts)
    assert b"\r\n" in raw and b'"a,b","say ""hi"""' in raw
    back = {tuple(r) for r in S.read_export(spark, path).select("source", "code", "name", "price").collect()}
    assert back == {("a,b", 'say "hi"', "", "1"), ("plain", "x", "", "0")}


def test_product_groups_against_union_find(spark, sf001):
    from pricegrid.sources import tables

    rows = tables.catalog(spark, sf001).select("source", "code", "normalized_name", "product_key").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_attr = {}
    for r in rows:
        node = f"{r.source}|{r.code}"
        find(node)
        if r.normalized_name:
            by_attr.setdefault(("t", r.normalized_name), []).append(node)
        if r.product_key and len(r.product_key.split("_")) == 3:
            by_attr.setdefault(("k", r.product_key), []).append(node)
    for nodes in by_attr.values():
        for n in nodes[1:]:
            union(nodes[0], n)
    sizes = {}
    for n in parent:
        sizes[find(n)] = sizes.get(find(n), 0) + 1
    want = {(n.split("|", 1)[0], n.split("|", 1)[1], find(n), sizes[find(n)]) for n in parent}
    got = {(r.source, r.code, r.group_id, r.group_size) for r in matching.product_groups(spark, sf001).collect()}
    assert got == want


def test_resolve_urls_against_urljoin(spark, sf001):
    from urllib.parse import urljoin

    from pricegrid.plans import card_fields
    from pricegrid.sources import tables

    ws = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
    origins = {r.source_id: r.origin_url for r in tables.retailers(spark, sf001).collect()}
    cards = {r.card_id: r for r in tables.cards(spark, sf001).select("card_id", "source_id", "page_url", "href").collect()}
    for r in card_fields.resolve_urls(spark, sf001).collect():
        c = cards[r.card_id]
        href = (c.href or "").strip(ws)
        want = urljoin(c.page_url, href) if href else (origins[c.source_id] if c.source_id == "coop" else "")
        assert r.url == want, (c.page_url, c.href, r.url, want)


def test_empty_export_writes_header_only(spark, tmp_path):
    from pricegrid.schemas import LISTINGS

    path = S.write_catalog_csv(spark.createDataFrame([], LISTINGS), str(tmp_path))
    parts = [open(os.path.join(path, f), "rb").read() for f in os.listdir(path) if f.endswith(".csv")]
    assert parts and all(p.startswith(b"\xef\xbb\xbfsource,code,name") for p in parts)
    assert S.read_export(spark, path).count() == 0


def test_cross_retailer_identity(spark, sf0001):
    from pricegrid.sources import tables

    got = matching.resolve_products_across_retailers(spark, sf0001)
    rows = got.collect()
    known = {"bhx", "mega", "lotte", "kingfood", "coop"}
    cards = {r.card_id for r in tables.cards(spark, sf0001).select("card_id", "source_id").collect() if r.source_id in known}
    assert {r.card_id for r in rows} == cards and len(rows) == len(cards)
    by_key = {}
    for r in rows:
        if len(r.product_key.split("_")) == 3 and r.normalized_name:
            by_key.setdefault(r.product_key, set()).add(r.product_id)
    assert all(len(ids) == 1 for ids in by_key.values())
    again = {(r.card_id, r.product_id) for r in matching.resolve_products_across_retailers(spark, sf0001).collect()}
    assert again == {(r.card_id, r.product_id) for r in rows}


def test_load_fails_on_missing_or_mistyped_column(spark, tmp_path):
    import pytest

    from pricegrid.sources import tables

    # Made-up card tables: one lacks a column, one stores card_id as text.
    root = str(tmp_path)
    good = tables.cards(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001")
    good.drop("error").limit(3).write.parquet(os.path.join(root, "cards.parquet"))
    with pytest.raises(tables.SchemaMismatch, match="missing column error"):
        tables.read_table(spark, root, "cards", strict=True)
    other = str(tmp_path / "other")
    good.withColumn("card_id", F.col("card_id").cast("string")).limit(3).write.parquet(os.path.join(other, "cards.parquet"))
    with pytest.raises(tables.SchemaMismatch, match="card_id"):
        tables.read_table(spark, other, "cards", strict=True)


def test_enrichment_plan_has_no_exchange_and_no_python(spark, sf0001):
    from pricegrid.operators import enrich as E
    from pricegrid.operators.profiles import with_profiles
    from pricegrid.sources import tables

    cards = with_profiles(tables.cards(spark, sf0001), tables.retailers(spark, sf0001))
    plan = E.conform_listings(E.enrich(cards, tables.brand_rules(spark, sf0001)))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "EvalPython" not in plan and "PythonUDF" not in plan
