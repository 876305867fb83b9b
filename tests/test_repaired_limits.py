"""Cases at the edges of the jobs: many brand rules, zero volumes, single dates and product identities that must stay apart."""

import datetime as dt

from pyspark.sql import functions as F
from pricegrid.functions import text as T
from pricegrid.plans import catalog_reports, matching


def test_products_never_join_known_differences(spark, sf0001):
    ids = matching.resolve_products_across_retailers(spark, sf0001)
    whole = ids.filter(F.size(F.split("product_key", "_")) == 3)
    assert whole.groupBy("product_id").agg(F.countDistinct("product_key").alias("n")).filter("n > 1").count() == 0
    untitled = ids.filter("coalesce(normalized_name, '') = ''")
    assert untitled.select("product_id").distinct().count() == untitled.select("card_id").distinct().count()


def test_title_rules_run_per_title_when_products_are_resolved(spark, sf0001):
    ids = matching.resolve_products_across_retailers(spark, sf0001)
    per_card = ids._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "regexp" not in per_card and "translate" not in per_card


def test_similar_titles_in_another_order_and_at_many_retailers(spark, sf0001, tmp_path):
    # Made-up titles: two orders of the same words, and one that lacks a word.
    titles = [("bhx", "Bia Kestrel lon 330ml"), ("mega", "Lon bia Kestrel 330ml"), ("coop", "Bia Kestrel lon 330ml"), ("coop", "Bia Kestrel 330ml"), ("bhx", "Nordvik")]
    spark.read.parquet(f"{sf0001}/retailers.parquet").write.parquet(str(tmp_path / "retailers.parquet"))
    card = spark.read.parquet(f"{sf0001}/cards.parquet").limit(1).drop("source_id", "name")
    order = spark.read.parquet(f"{sf0001}/cards.parquet").columns
    spark.createDataFrame(titles, "source_id string, name string").crossJoin(card).select(order).write.parquet(str(tmp_path / "cards.parquet"))
    got = matching.similar_title_pairs(spark, str(tmp_path), 0.7).collect()
    full, turned, short = "bia kestrel lon 330ml", "lon bia kestrel 330ml", "bia kestrel 330ml"
    assert sorted(map(tuple, got)) == [
        ("bhx", full, "coop", short, 0.75),
        ("bhx", full, "coop", full, 1.0),
        ("bhx", full, "mega", turned, 1.0),
        ("coop", short, "mega", turned, 0.75),
        ("coop", full, "mega", turned, 1.0),
    ]


def test_matched_cards_name_the_brand_of_their_product(spark, sf001):
    brand = lambda key: F.split(key, "_")[0]
    rules = spark.read.parquet(f"{sf001}/brand_rules.parquet").select("brand").distinct()
    rules = rules.select(T.normalized_title("brand").alias("words"), brand(T.product_key("brand", F.lit("1ml"), F.lit("1"))).alias("part"))
    ids = matching.resolve_products_across_retailers(spark, sf001).filter("product_id like 'k:%' and product_id != concat('k:', product_key)")
    ids = ids.withColumn("part", brand(F.substr("product_id", F.lit(3)))).join(rules, "part")
    named = F.contains(F.concat(F.lit(" "), "normalized_name", F.lit(" ")), F.concat(F.lit(" "), "words", F.lit(" ")))
    wrong = ids.filter(~named & (brand("product_key") != F.col("part")))
    assert ids.count() > 0 and wrong.count() == 0


def test_zero_volume_has_no_litre_price(spark, sf0001, tmp_path):
    offer = spark.read.parquet(f"{sf0001}/catalog.parquet").limit(1).withColumn("packing", F.lit("6"))
    offer.withColumn("capacity", F.lit("0ml")).unionByName(offer.withColumn("capacity", F.lit("500ml"))).write.parquet(str(tmp_path / "catalog.parquet"))
    assert catalog_reports.unit_price_per_litre(spark, str(tmp_path)).collect()[0].listings == 1


def test_diff_of_one_date_takes_the_date_before_it(spark, sf0001):
    dates = sorted(r[0] for r in spark.read.parquet(f"{sf0001}/catalog.parquet").select("crawl_date").distinct().collect())
    diff = lambda **given: sorted(map(str, catalog_reports.catalog_diff_between_dates(spark, sf0001, **given).collect()))
    assert isinstance(dates[2], dt.date) and diff(new_date=dates[2]) == diff(old_date=dates[1], new_date=dates[2])
