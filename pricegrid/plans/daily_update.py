"""The scheduled run: from captured pages to the published catalog and all that follows from it.

A run takes new pages into the page store, builds the listings of every
retailer's day that got pages, and puts them in place of that day's rows in
the catalog. Current state and price history are kept per listing, in buckets, of which
only those that a changed day touches are written again. Everything
is published as one release. Days whose pages are stored but not built yet are
known from the release, so a run that stopped is finished by the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricegrid.operators import daily_prices as D
from pricegrid.operators import extract as X
from pricegrid.operators.catalog import listings_from_pages
from pricegrid.plans.page_store import page_part, read_pages, store_pages
from pricegrid.schemas import LISTING_COLUMNS, TABLES
from pricegrid.session import work_path
from pricegrid.sinks import csv
from pricegrid.sinks.releases import Release
from pricegrid.sinks.scratch import stored
from pricegrid.sources import tables

BUCKETS = 16  # of each retailer's listings
DAY = "crawl_date date, low bigint, rows bigint, name string, price bigint, price_after_promotion bigint"
STATE = f"source string, code string, first_seen date, last_seen date, name string, price bigint, price_after_promotion bigint, days array<struct<{DAY}>>"
HISTORY = "source string, code string, valid_from date, valid_to date, price bigint, observations bigint, is_current boolean"


def _day_part() -> F.Column:
    return page_part("source", "crawl_date")


def _bucket() -> F.Column:
    return F.concat("source", F.lit("@"), F.pmod(F.xxhash64("code"), F.lit(BUCKETS)).cast("string"))


def replace_days(release: Release, listings: DataFrame) -> DataFrame:
    """Put ``listings`` in place of the catalog rows of their retailers and dates, and follow up state and history.

    Returns the days replaced, (source, crawl_date).
    """
    days = listings.select("source", "crawl_date", _day_part().alias("part")).distinct()
    days = stored(days, "changed-days")
    parts = [r.part for r in days.select("part").collect()]  # retailers times dates
    before = release.read("catalog", TABLES["catalog"], parts).select("source", "code")
    buckets = before.unionByName(listings.select("source", "code")).select(_bucket().alias("part")).distinct()
    buckets = [r.part for r in buckets.collect()]
    release.replace(listings.select(*LISTING_COLUMNS).withColumn("part", _day_part()), "catalog")

    least = F.min(F.when(F.col("price_after_promotion") > 0, F.col("price_after_promotion"))).alias("low")
    shown = F.max(F.struct("name", "price", "price_after_promotion")).alias("shown")
    fresh = listings.groupBy("source", "code", "crawl_date").agg(least, F.count(F.lit(1)).alias("rows"), shown)
    fresh = fresh.select("source", "code", "crawl_date", "low", "rows", "shown.*")
    state = release.read("listings", STATE, buckets).select("source", "code", F.inline("days"))
    state = state.join(days.drop("part"), ["source", "crawl_date"], "left_anti").unionByName(fresh)
    state = state.groupBy("source", "code").agg(F.array_sort(F.collect_list(F.struct(*[c.split()[0] for c in DAY.split(", ")]))).alias("days"))
    last = F.element_at("days", -1)
    state = state.select(
        _bucket().alias("part"), "source", "code", F.col("days")[0]["crawl_date"].alias("first_seen"), last["crawl_date"].alias("last_seen"),
        last["name"].alias("name"), last["price"].alias("price"), last["price_after_promotion"].alias("price_after_promotion"), "days",
    )
    written = release.replace(state, "listings", buckets)
    priced = release.read("listings", STATE, written).select("source", "code", F.inline("days")).filter("low is not null")
    history = D.price_intervals(priced.select("source", "code", "crawl_date", F.col("low").alias("price")))
    release.replace(history.withColumn("part", _bucket()), "history", buckets)
    return days.drop("part")


def build_waiting_days(spark: SparkSession, folder: str, retailers: DataFrame, rules: DataFrame) -> None:
    """Build the listings of every retailer's day with pages that no build has read yet, and publish them.

    A day is always built from all its pages, so it doesn't matter how they were split over runs.
    """
    release = Release(spark, folder)
    captures, built = release.parts("captures"), release.parts("built")
    waiting = [part for part, folders in captures.items() if built.get(part) != folders]
    if not waiting:
        return
    pages = stored(X.extract_pages(read_pages(release, waiting)), "extracted-pages")
    rejects = pages.filter("reason is not null").select(page_part().alias("part"), "snapshot_id", "source_id", "page_no", "card_pos", "reason")
    release.replace(rejects, "rejects", waiting)
    listings = stored(listings_from_pages(pages, retailers, rules, keep=("source_id",)), "new-listings")
    changed = replace_days(release, listings)
    release.parts("changed").update({r.part: [] for r in changed.select(_day_part().alias("part")).collect()})
    # Exports come before the release: a run that stops in between writes them again under the same names.
    csv.write_source_csvs(listings, os.path.join(folder, "exports"))
    built.update({part: captures[part] for part in waiting})
    release.publish()


def crawl_report(release: Release) -> DataFrame:
    """What each crawl that a build put into the catalog changed, against the crawls before it."""
    listing = Window.partitionBy("source", "code").orderBy("crawl_date")
    days = release.read("listings", STATE).select("source", "code", "first_seen", F.inline("days"))
    earlier = F.last("low", ignorenulls=True).over(listing.rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumns({"seen_before": F.lag("crawl_date").over(listing), "low_before": earlier})
    crawls = days.groupBy("source", "crawl_date", "seen_before").agg(
        F.sum("rows").alias("listings"),
        F.count(F.lit(1)).alias("codes"),
        F.count_if(F.col("crawl_date") == F.col("first_seen")).alias("new_codes"),
        F.count_if(F.col("low") < F.col("low_before")).alias("price_drops"),
        F.count_if(F.col("low") > F.col("low_before")).alias("price_rises"),
    )
    totals = [F.sum(c).alias(c) for c in ("listings", "codes", "new_codes", "price_drops", "price_rises")]
    back = F.map_from_entries(F.collect_list(F.when(F.col("seen_before").isNotNull(), F.struct("seen_before", "codes")))).alias("back")
    crawls = crawls.groupBy("source", "crawl_date").agg(*totals, back)
    source = Window.partitionBy("source").orderBy("crawl_date")  # one row a crawl
    before = F.lag(F.struct("crawl_date", "codes")).over(source)
    stayed = F.coalesce(F.try_element_at("back", before["crawl_date"]), F.lit(0))
    crawls = crawls.withColumn("gone_codes", F.coalesce(before["codes"] - stayed, F.lit(0)))
    changed = release.spark.createDataFrame([(p,) for p in release.parts("changed")], "part string")
    columns = ("source", "crawl_date", "listings", "codes", "new_codes", "gone_codes", "price_drops", "price_rises")
    return crawls.join(changed, _day_part() == F.col("part"), "left_semi").select(*columns)


def publish_first_catalog(spark: SparkSession, folder: str, catalog: DataFrame) -> None:
    """Start the tables under ``folder`` from an existing catalog, unless they have started already."""
    release = Release(spark, folder)
    if not release.parts("catalog"):
        replace_days(release, catalog)
        release.publish()


def run_daily_update(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Take the captured pages into the catalog and all tables that follow from it, and report what each crawl changed."""
    folder = folder or work_path(spark, "daily-update")
    publish_first_catalog(spark, folder, tables.catalog(spark, root))
    store_pages(tables.snapshots(spark, root), folder)
    build_waiting_days(spark, folder, tables.retailers(spark, root), tables.brand_rules(spark, root))
    return crawl_report(Release(spark, folder))
