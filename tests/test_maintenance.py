"""Idempotence and restart behaviour of the publishing jobs."""

import os

from pyspark.sql import functions as F

from pricegrid.plans import catalog_maintenance as M
from pricegrid.schemas import LISTING_COLUMNS
from pricegrid.sinks import csv, versions
from pricegrid.sources import tables


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_latest_merge_is_idempotent_and_associative(spark, sf0001):
    cat = tables.catalog(spark, sf0001)
    empty = spark.createDataFrame([], M.LATEST_STATE)
    dates = sorted(r.crawl_date for r in cat.select("crawl_date").distinct().collect())
    early, late = cat.filter(F.col("crawl_date") <= dates[len(dates) // 2]), cat.filter(F.col("crawl_date") > dates[len(dates) // 2])
    once = M.merge_latest(empty, cat)
    stepwise = M.merge_latest(M.merge_latest(empty, early), late)
    replayed = M.merge_latest(once, late)
    assert _same(once, stepwise) and _same(once, replayed)


def test_daily_append_rerun_gives_same_table(spark, sf0001, tmp_path):
    table = str(tmp_path / "published")
    M.publish_catalog(tables.catalog(spark, sf0001), table)
    first = M.append_daily_catalog(spark, sf0001, table).collect()
    second = M.append_daily_catalog(spark, sf0001, table)
    assert _same(spark.createDataFrame(first, second.schema), second)


def test_appends_and_identity_rewrites_share_one_table(spark, sf0001, tmp_path):
    table = str(tmp_path / "catalog")
    retailers, rules = tables.retailers(spark, sf0001), tables.brand_rules(spark, sf0001)
    M.publish_catalog(tables.catalog(spark, sf0001).withColumn("code", F.lit("outdated")), table)
    appended = M.append_daily_catalog(spark, sf0001, table).count()
    version = M.rewrite_catalog_identities(spark, table, retailers, rules)
    assert versions.current(spark, table) == version
    rewritten = M.read_published(spark, table)
    known = [r.source_label for r in retailers.collect()]
    assert rewritten.count() == appended
    assert rewritten.filter(F.col("source").isin(known) & (F.col("code") == "outdated")).count() == 0
    # Every title has the identity that the rules give it now.
    new = M.rederive_catalog_identity(spark, sf0001).select("source", "name", F.col("new_code").alias("code"), F.col("new_product_key").alias("product_key"))
    titles = new.select("source", "name").distinct()
    got = rewritten.join(titles, ["source", "name"]).select("source", "name", "code", "product_key").distinct()
    assert got.count() > 100 and got.exceptAll(new.distinct()).count() == 0
    rewritten = spark.createDataFrame(rewritten.collect(), rewritten.schema)
    assert _same(M.append_daily_catalog(spark, sf0001, table), rewritten)


def test_price_history_merge_equals_full_rebuild(spark, sf001):
    from pricegrid.operators import daily_prices as D

    daily = D.daily_prices(tables.catalog(spark, sf001))
    dates = sorted(r.crawl_date for r in daily.select("crawl_date").distinct().collect())
    cut = dates[len(dates) // 2]
    stored = D.price_intervals(daily.filter(F.col("crawl_date") <= cut))
    merged = D.merge_price_history(stored, daily.filter(F.col("crawl_date") > cut), daily)
    full = D.price_intervals(daily)
    cols = ["source", "code", "valid_from", "valid_to", "price", "observations", "is_current"]
    assert _same(merged.select(*cols), full.select(*cols))
    closed_before = stored.filter(~F.col("is_current")).select(*cols)
    assert closed_before.exceptAll(merged.select(*cols)).count() == 0
    assert _same(D.merge_price_history(merged, daily.filter(F.col("crawl_date") > cut), daily).select(*cols), merged.select(*cols))
    # The middle date arrives last.
    early = D.price_intervals(daily.filter(F.col("crawl_date") != cut))
    assert _same(D.merge_price_history(early, daily.filter(F.col("crawl_date") == cut), daily).select(*cols), full.select(*cols))


def test_stored_tables_are_merged_and_replays_change_nothing(spark, sf0001, tmp_path):
    for job in (M.upsert_latest_listings, M.listing_price_history):
        table = str(tmp_path / job.__name__)
        first = job(spark, sf0001, table)
        assert _same(first, job(spark, sf0001, table))
        assert len([n for n in os.listdir(table) if n.startswith("v-")]) == 2


def test_retailer_exports_have_their_names_and_replace_only_themselves(spark, sf0001, tmp_path):
    folder = str(tmp_path / "exports")
    report = M.export_source_csvs(spark, sf0001, folder).collect()
    assert {r.file_name for r in report} == {n for n in os.listdir(folder) if not n.startswith("_")}
    cat = tables.catalog(spark, sf0001).select(*LISTING_COLUMNS).limit(1).withColumn("source_id", F.lit(report[0].source_id))
    again = cat.withColumn("crawl_date", F.lit(report[0].crawl_date))
    csv.write_source_csvs(again, folder)
    for r in report:
        assert csv.read_export(spark, os.path.join(folder, r.file_name)).count() == (1 if r is report[0] else r.rows)


def test_a_dominant_listing_is_written_by_several_tasks(spark, sf0001, tmp_path):
    one = tables.catalog(spark, sf0001).select(*LISTING_COLUMNS).limit(1).withColumn("source_id", F.lit("mega"))
    rows = one.crossJoin(spark.range(0, 200_000, 1, 8)).drop("id")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        report = csv.write_source_csvs(rows, str(tmp_path)).collect()
    finally:
        spark.conf.set(size, before)
    parts = [n for n in os.listdir(tmp_path / report[0].file_name) if n.endswith(".csv")]
    assert report[0].rows == 200_000 and len(parts) > 1


def test_pages_without_cards_are_recorded_once(spark, sf0001, tmp_path):
    state = str(tmp_path / "state")
    retailers, rules = tables.retailers(spark, sf0001), tables.brand_rules(spark, sf0001)
    # A made-up page: its container holds no card, and it has a section of a kind browsers don't know.
    page = tables.snapshots(spark, sf0001).filter("source_id = 'coop'").limit(1).withColumn("html", F.lit("<html><![foo bar]><p>x</p></html>"))
    M.incremental_build(spark, page, state, retailers, rules)
    M.incremental_build(spark, page, state, retailers, rules)
    recorded = [spark.read.parquet(os.path.join(state, "processed", f"run={n}")).count() for n in (1, 2)]
    assert recorded == [1, 0]
