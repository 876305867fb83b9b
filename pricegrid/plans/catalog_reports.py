"""Reports over the published catalog: price comparison, promotions, history,
identity checks and summaries.

Every job reads only the catalog columns it needs (pruned at the scan), and
aggregates with map-side partial aggregation before any shuffle, so a hot
product key or retailer is combined where it is read rather than in one task.
Where a result needs a per-group ranking or median, the group is first reduced
(to one row per retailer, listing or distinct price) so the window that
follows never holds raw rows of a hot group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricegrid.functions.text import percentage_value, ws_trim
from pricegrid.operators import daily_prices as D
from pricegrid.operators.catalog import count_by_source as count_listings
from pricegrid.operators.ranking import top_k_per_group
from pricegrid.schemas import LISTING_COLUMNS
from pricegrid.sources import tables


def _offers(catalog: DataFrame) -> DataFrame:
    return catalog.filter(F.col("price_after_promotion") > 0)


def _retailer_labels(spark: SparkSession, root: str) -> list[str]:
    rows = tables.retailers(spark, root).select("source_label", "run_order").orderBy("run_order").collect()
    return [r.source_label for r in rows]


def _brand(c: str = "brand"):
    return F.coalesce(F.col(c), F.lit(""))


def cross_retailer_price_compare(spark: SparkSession, root: str) -> DataFrame:
    """Per product key and crawl date: how many retailers offer it, and the price range."""
    return (
        _offers(tables.catalog(spark, root))
        .groupBy("product_key", "crawl_date")
        .agg(
            F.countDistinct("source").alias("retailers"),
            F.count(F.lit(1)).alias("listings"),
            F.min("price_after_promotion").alias("min_price"),
            F.max("price_after_promotion").alias("max_price"),
        )
    )


def cheapest_retailer_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Per product key and crawl date: the lowest price, every retailer at it, and the next best price."""
    per_source = (
        _offers(tables.catalog(spark, root))
        .groupBy("product_key", "crawl_date", "source")
        .agg(F.min("price_after_promotion").alias("p"))
    )
    # One row per retailer remains, so each group collects at most one entry per retailer.
    grouped = per_source.groupBy("product_key", "crawl_date").agg(
        F.min("p").alias("min_price"), F.collect_list(F.struct("p", "source")).alias("offers")
    )
    return grouped.select(
        "product_key",
        "crawl_date",
        "min_price",
        F.array_sort(F.transform(F.filter("offers", lambda o: o["p"] == F.col("min_price")), lambda o: o["source"])).alias(
            "cheapest_sources"
        ),
        F.array_min(F.transform(F.filter("offers", lambda o: o["p"] > F.col("min_price")), lambda o: o["p"])).alias(
            "runner_up_price"
        ),
    )


def price_spread_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Per product key offered by two or more retailers: the gap between their best prices."""
    per_source = (
        _offers(tables.catalog(spark, root)).groupBy("product_key", "source").agg(F.min("price_after_promotion").alias("p"))
    )
    return (
        per_source.groupBy("product_key")
        .agg(F.count(F.lit(1)).alias("retailers"), F.min("p").alias("min_price"), F.max("p").alias("max_price"))
        .filter(F.col("retailers") >= 2)
        .select(
            "product_key",
            "retailers",
            "min_price",
            "max_price",
            (F.col("max_price").cast("double") / F.col("min_price").cast("double")).alias("spread_ratio"),
        )
    )


def unit_price_per_litre(spark: SparkSession, root: str) -> DataFrame:
    """Least price per litre of each retailer's offers of a product key on a crawl date."""
    cap = F.lower(ws_trim("capacity"))
    ok = cap.rlike(r"^[0-9]+(ml|cl)$") & F.coalesce(F.col("packing"), F.lit("")).rlike(r"^[0-9]+$")
    vol = F.regexp_extract(cap, r"^([0-9]+)", 1).cast("double") * F.when(cap.endswith("cl"), F.lit(10.0)).otherwise(F.lit(1.0))
    rows = _offers(tables.catalog(spark, root)).filter(ok).withColumn("__pack", F.col("packing").cast("double"))
    rows = rows.withColumn("__litres", vol * F.col("__pack") / 1000.0).filter(F.col("__litres") > 0)
    return rows.groupBy("source", "product_key", "crawl_date").agg(
        F.min(F.col("price_after_promotion").cast("double") / F.col("__litres")).alias("min_price_per_litre"),
        F.count(F.lit(1)).alias("listings"),
    )


def top_cheapest_per_brand(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k cheapest listings of every brand over the whole period."""
    rows = _offers(tables.catalog(spark, root)).filter(ws_trim("brand") != "")
    best = rows.groupBy("brand", "source", "code").agg(F.min("price_after_promotion").alias("min_price"))
    ranked = top_k_per_group(best, ["brand"], [F.col("min_price"), F.col("source"), F.col("code")], k, salt_cols=["source", "code"])
    return ranked.select("brand", F.col("rank").cast("int"), "source", "code", "min_price")


def retailer_coverage_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Rows per product key and retailer, one column per retailer, plus the total."""
    labels = _retailer_labels(spark, root)
    aggs = [F.count(F.when(F.col("source") == lab, 1)).alias(lab) for lab in labels]
    return tables.catalog(spark, root).groupBy("product_key").agg(*aggs, F.count(F.lit(1)).alias("total"))


def brand_share_by_retailer(spark: SparkSession, root: str) -> DataFrame:
    """Each brand's share of every retailer's listings ('' is unbranded)."""
    counts = tables.catalog(spark, root).groupBy("source", _brand().alias("brand")).agg(F.count(F.lit(1)).alias("listings"))
    totals = Window.partitionBy("source")
    return counts.withColumn("share", F.col("listings").cast("double") / F.sum("listings").over(totals))


def promotion_depth_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """How often, and how deeply, each brand is promoted."""
    depth = percentage_value("promotion")
    return (
        tables.catalog(spark, root)
        .select(_brand().alias("brand"), depth.alias("depth"))
        .groupBy("brand")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count("depth").alias("promoted"),
            F.avg("depth").alias("avg_depth"),
            F.max("depth").alias("max_depth"),
        )
    )


def promotion_rate_by_retailer(spark: SparkSession, root: str) -> DataFrame:
    """Share of each retailer's listings carrying a promotion, per crawl date."""
    promoted = (ws_trim("promotion") != "").cast("int")
    return (
        tables.catalog(spark, root)
        .groupBy("source", "crawl_date")
        .agg(F.count(F.lit(1)).alias("listings"), F.sum(promoted).cast("bigint").alias("promoted"))
        .withColumn("rate", F.col("promoted").cast("double") / F.col("listings").cast("double"))
    )


def top_discounts_per_day(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each day's k deepest actual price cuts across retailers."""
    cat = tables.catalog(spark, root)
    cut = cat.filter((F.col("price") > F.col("price_after_promotion")) & (F.col("price_after_promotion") > 0))
    disc = (F.col("price") - F.col("price_after_promotion")).cast("double") * 100.0 / F.col("price").cast("double")
    best = cut.groupBy("crawl_date", "source", "code").agg(F.max(disc).alias("discount"))
    ranked = top_k_per_group(best, ["crawl_date"], [F.col("discount").desc(), F.col("source"), F.col("code")], k, salt_cols=["source", "code"])
    return ranked.select("crawl_date", F.col("rank").cast("int"), "source", "code", "discount")


def catalog_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Listings and mean offer price by retailer and brand, with retailer subtotals and a grand total."""
    cat = tables.catalog(spark, root).select("source", _brand().alias("brand"), "price_after_promotion")
    offer = F.when(F.col("price_after_promotion") > 0, F.col("price_after_promotion"))
    rolled = cat.rollup("source", "brand").agg(
        F.grouping_id().alias("__gid"), F.count(F.lit(1)).alias("listings"), F.avg(offer).alias("avg_price")
    )
    level = F.when(F.col("__gid") == 0, 2).when(F.col("__gid") == 1, 1).otherwise(0).cast("int")
    return rolled.select(level.alias("level"), "source", "brand", "listings", "avg_price")


def price_outliers_by_product(spark: SparkSession, root: str, low: float = 0.5, high: float = 2.0, min_offers: int = 5) -> DataFrame:
    """Offers priced below ``low`` or above ``high`` times their product key's median.

    The median comes from each key's price histogram (one row per distinct
    price with its count), so a hot key is reduced map-side before any window.
    """
    offers = _offers(tables.catalog(spark, root))
    hist = offers.groupBy("product_key", "price_after_promotion").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("product_key").orderBy("price_after_promotion").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("cum", F.sum("n").over(w)).withColumn("total", F.sum("n").over(Window.partitionBy("product_key")))
    lo_pos = F.floor((F.col("total") + 1) / 2)
    hi_pos = F.ceil((F.col("total") + 1) / 2)
    medians = (
        hist.filter(F.col("total") >= min_offers)
        .groupBy("product_key")
        .agg(
            F.min(F.when(F.col("cum") >= lo_pos, F.col("price_after_promotion"))).alias("lo"),
            F.min(F.when(F.col("cum") >= hi_pos, F.col("price_after_promotion"))).alias("hi"),
        )
        .select("product_key", ((F.col("lo") + F.col("hi")).cast("double") / 2.0).alias("median"))
    )
    distinct_offers = offers.select("source", "code", "crawl_date", "price_after_promotion", "product_key").distinct()
    flagged = distinct_offers.join(medians, "product_key").withColumn(
        "ratio", F.col("price_after_promotion").cast("double") / F.col("median")
    )
    return flagged.filter((F.col("ratio") < low) | (F.col("ratio") > high)).select(
        "source", "code", "crawl_date", "price_after_promotion", "product_key", "median", "ratio"
    )


def daily_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's price changes between consecutive observed crawl dates."""
    return D.price_changes(tables.catalog(spark, root))


def price_drop_alerts(spark: SparkSession, root: str, threshold: float = 10.0) -> DataFrame:
    """Listings whose price fell by at least ``threshold`` percent since their previous observation."""
    return D.price_drops(D.daily_prices(tables.catalog(spark, root)), threshold)


def product_price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each product's least offer per retailer and week (from Monday), and its change since that retailer's previous offer."""
    week = F.date_trunc("week", "crawl_date").cast("date").alias("week_start")
    weekly = _offers(tables.catalog(spark, root)).groupBy("product_key", "source", week).agg(F.min("price_after_promotion").alias("min_price"))
    previous = F.lag("min_price").over(Window.partitionBy("product_key", "source").orderBy("week_start"))
    return weekly.withColumn("previous_price", previous).withColumn("change", F.col("min_price") - F.col("previous_price"))


def latest_price_per_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every listing's latest observed price, with the one before it."""
    steps = D.with_previous(D.daily_prices(tables.catalog(spark, root)))
    last = F.max_by(F.struct("crawl_date", "price", "prev_price"), "crawl_date")
    return steps.groupBy("source", "code").agg(last.alias("l")).select(
        "source",
        "code",
        F.col("l.crawl_date").alias("last_date"),
        F.col("l.price").alias("price"),
        F.col("l.prev_price").alias("previous_price"),
    )


def catalog_diff_between_dates(spark: SparkSession, root: str, old_date=None, new_date=None) -> DataFrame:
    """Listings added, removed or repriced between two crawl dates.

    Without dates it compares the latest crawl date with the one before it; with
    ``new_date`` alone, that date with the one before it.
    """
    cat = tables.catalog(spark, root)
    if old_date is None or new_date is None:
        dated = cat if new_date is None else cat.filter(F.col("crawl_date") <= F.lit(new_date))
        latest = dated.select("crawl_date").distinct().orderBy(F.col("crawl_date").desc()).limit(2).collect()
        dates = [r.crawl_date for r in latest]
        new_date = new_date or (dates[0] if dates else dt.date(1970, 1, 1))
        before = [d for d in dates if str(d) < str(new_date)]
        old_date = old_date or (before[0] if before else new_date)
    per_day = cat.filter(F.col("crawl_date").isin(old_date, new_date)).groupBy("source", "code").agg(
        F.min(F.when(F.col("crawl_date") == F.lit(old_date), F.col("price_after_promotion"))).alias("old_price"),
        F.min(F.when(F.col("crawl_date") == F.lit(new_date), F.col("price_after_promotion"))).alias("new_price"),
        F.max((F.col("crawl_date") == F.lit(old_date)).cast("int")).alias("on_old"),
        F.max((F.col("crawl_date") == F.lit(new_date)).cast("int")).alias("on_new"),
    )
    status = (
        F.when((F.col("on_old") == 1) & (F.col("on_new") == 0), "removed")
        .when((F.col("on_old") == 0) & (F.col("on_new") == 1), "added")
        .when(~F.col("old_price").eqNullSafe(F.col("new_price")), "changed")
    )
    return per_day.withColumn("status", status).filter(F.col("status").isNotNull()).select(
        "source", "code", "status", "old_price", "new_price"
    )


def first_seen_listings(spark: SparkSession, root: str) -> DataFrame:
    """Each listing once, on the crawl date it first appeared, with its least title that day."""
    first = F.min(F.struct("crawl_date", F.col("name").isNull().alias("nn"), "name"))
    return tables.catalog(spark, root).groupBy("source", "code").agg(first.alias("f")).select(
        "source", "code", F.col("f.crawl_date").alias("first_seen"), F.col("f.name").alias("name")
    )


def delisted_listings(spark: SparkSession, root: str) -> DataFrame:
    """Listings a retailer stopped showing before its latest crawl."""
    last = tables.catalog(spark, root).groupBy("source", "code").agg(F.max("crawl_date").alias("last_seen"))
    retailer_last = last.groupBy("source").agg(F.max("last_seen").alias("retailer_last"))
    return (
        last.join(retailer_last, "source")
        .filter(F.col("last_seen") < F.col("retailer_last"))
        .select("source", "code", "last_seen", "retailer_last", F.datediff("retailer_last", "last_seen").cast("int").alias("gap_days"))
    )


def retailer_price_index(spark: SparkSession, root: str) -> DataFrame:
    """A chained daily price index per retailer (100 on its first date)."""
    daily = D.daily_prices(tables.catalog(spark, root))
    dates = daily.select("source", "crawl_date").distinct()
    dates = dates.withColumn("prev_date", F.lag("crawl_date").over(Window.partitionBy("source").orderBy("crawl_date")))
    cur = daily.join(dates, ["source", "crawl_date"])
    prev = daily.select("source", "code", F.col("crawl_date").alias("prev_date"), F.col("price").alias("prev_price"))
    matched = cur.join(prev, ["source", "code", "prev_date"]).groupBy("source", "crawl_date").agg(
        F.count(F.lit(1)).alias("matched"), F.avg(F.ln(F.col("price").cast("double") / F.col("prev_price").cast("double"))).alias("log_step")
    )
    steps = dates.join(matched, ["source", "crawl_date"], "left").select(
        "source",
        "crawl_date",
        F.coalesce("matched", F.lit(0).cast("bigint")).alias("matched"),
        F.when(F.col("prev_date").isNull(), F.lit(0.0)).otherwise(F.coalesce("log_step", F.lit(0.0))).alias("log_step"),
    )
    w = Window.partitionBy("source").orderBy("crawl_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return steps.withColumn("index", F.lit(100.0) * F.exp(F.sum("log_step").over(w))).select("source", "crawl_date", "index", "matched")


def product_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Product keys shared by listings with different matching titles."""
    return (
        tables.catalog(spark, root)
        .groupBy("product_key")
        .agg(
            F.countDistinct(F.coalesce(F.col("normalized_name"), F.lit(""))).alias("names"),
            F.countDistinct("source").alias("retailers"),
            F.count(F.lit(1)).alias("rows"),
        )
        .filter(F.col("names") >= 2)
    )


def listing_code_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Listing codes that more than one distinct title maps to."""
    return (
        tables.catalog(spark, root)
        .groupBy("code")
        .agg(F.countDistinct(F.coalesce(F.col("name"), F.lit(""))).alias("names"), F.count(F.lit(1)).alias("rows"))
        .filter(F.col("names") >= 2)
    )


def inverted_price_listings(spark: SparkSession, root: str) -> DataFrame:
    """Offers whose displayed price exceeds the list price."""
    cat = tables.catalog(spark, root)
    bad = cat.filter((F.col("price_after_promotion") > F.col("price")) & (F.col("price") > 0))
    return bad.groupBy("source", "code", "crawl_date", "price", "price_after_promotion").agg(F.count(F.lit(1)).alias("rows"))


def count_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Rows per retailer plus an overall total (source NULL)."""
    return count_listings(tables.catalog(spark, root))


def dedupe_listings(spark: SparkSession, root: str) -> DataFrame:
    """Exactly repeated catalog rows collapsed into one, with the number of copies."""
    return tables.catalog(spark, root).groupBy(*LISTING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def approx_distinct_products_by_retailer(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct product keys and listing codes per retailer (HyperLogLog++)."""
    return tables.catalog(spark, root).groupBy("source").agg(
        F.approx_count_distinct("product_key", rsd).alias("products"), F.approx_count_distinct("code", rsd).alias("listings")
    )


def approx_price_quantiles_by_product(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 90th-percentile offer price per product key."""
    q = F.percentile_approx("price_after_promotion", [0.5, 0.9], accuracy)
    return _offers(tables.catalog(spark, root)).groupBy("product_key").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "product_key", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def sample_listings_for_review(spark: SparkSession, root: str, n: int = 100, seed: int = 17) -> DataFrame:
    """A seeded uniform sample of up to ``n`` listings per retailer, with their last crawl date.

    Each listing gets a seeded hash as its random draw; the ``n`` smallest
    draws per retailer are a uniform sample without replacement.
    """
    listings = tables.catalog(spark, root).groupBy("source", "code").agg(F.max("crawl_date").alias("last_seen"))
    drawn = listings.withColumn("__draw", F.xxhash64(F.lit(seed), "source", "code"))
    picked = top_k_per_group(drawn, ["source"], [F.col("__draw"), F.col("code")], n, rank_col="__rank", salt_cols=["code"])
    return picked.select("source", "code", "last_seen")


def conform_listings(spark: SparkSession, root: str) -> DataFrame:
    """The catalog in the fixed 16-column export schema with empty-string sentinels."""
    from pricegrid.operators.enrich import conform_listings as conform

    return conform(tables.catalog(spark, root))


def retailer_price_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Lowest offer of each retailer per product key and crawl date, one column per retailer."""
    labels = _retailer_labels(spark, root)
    offers = _offers(tables.catalog(spark, root)).filter(F.col("source").isin(labels))
    aggs = [F.min(F.when(F.col("source") == lab, F.col("price_after_promotion"))).alias(lab) for lab in labels]
    return offers.groupBy("product_key", "crawl_date").agg(*aggs)


def retailer_daily_coverage(spark: SparkSession, root: str, partial_below: float = 0.5) -> DataFrame:
    """Listings per retailer and crawl date against the retailer's median day, flagging likely partial crawls.

    Daily counts are combined map-side; the median is exact over a retailer's
    crawl dates, a group bounded by the calendar rather than by the data.
    """
    daily = tables.catalog(spark, root).groupBy("source", "crawl_date").agg(F.count(F.lit(1)).alias("listings"))
    medians = daily.groupBy("source").agg(F.percentile(F.col("listings").cast("double"), 0.5).alias("median_listings"))
    out = daily.join(medians, "source").withColumn("coverage", F.col("listings").cast("double") / F.col("median_listings"))
    return out.withColumn("partial", F.col("coverage") < partial_below).select(
        "source", "crawl_date", "listings", "median_listings", "coverage", "partial"
    )
