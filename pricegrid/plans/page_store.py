"""A lasting store of captured pages, laid out by retailer and capture date.

Pages come in any order and any number of times. A capture is stored once, by
its id; markup that several captures of a retailer's day share is stored once
too. Runs read only the retailers and dates that they ask for.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrid.schemas import TABLES
from pricegrid.session import work_path
from pricegrid.sinks.releases import Release
from pricegrid.sources import tables

CAPTURES = "snapshot_id bigint, source_id string, captured_at timestamp_ntz, page_no int, page_url string, content string"
CONTENTS = "source_id string, capture_date date, content string, bytes bigint, html string"


def page_part(source_id: str = "source_id", day: str = "captured_at") -> F.Column:
    """The name of a page's part of the store."""
    return F.concat(F.col(source_id), F.lit("@"), F.date_format(day, "yyyy-MM-dd"))


def store_pages(pages: DataFrame, folder: str) -> None:
    """Add ``pages`` to the store under ``folder``; those already there change nothing."""
    release = Release(pages.sparkSession, folder)
    pages = pages.withColumn("part", page_part()).withColumn("content", F.sha2("html", 256))
    parts = [r.part for r in pages.select("part").distinct().collect()]  # retailers times dates
    known = release.read("captures", CAPTURES, parts).select("snapshot_id")
    new = pages.join(known, "snapshot_id", "left_anti").drop("html").dropDuplicates(["snapshot_id"])
    stored = release.read("contents", CONTENTS, parts).select(page_part(day="capture_date").alias("part"), "content")
    fresh = pages.filter("html is not null").join(stored, ["part", "content"], "left_anti").groupBy("part", "content")
    fresh = fresh.agg(F.first("source_id").alias("source_id"), F.first(F.to_date("captured_at")).alias("capture_date"), F.first("html").alias("html"))
    release.append(fresh.withColumn("bytes", F.octet_length("html").cast("bigint")).select("part", "source_id", "capture_date", "content", "bytes", "html"), "contents")
    release.append(new.select("part", "snapshot_id", "source_id", "captured_at", "page_no", "page_url", "content"), "captures")
    release.publish()


def read_pages(release: Release, parts: Iterable[str] | None = None) -> DataFrame:
    """The stored pages of ``parts`` (all by default), as they were captured."""
    parts = None if parts is None else list(parts)
    captures = release.read("captures", CAPTURES, parts).withColumn("capture_date", F.to_date("captured_at"))
    contents = release.read("contents", CONTENTS, parts).drop("bytes")
    # Captures without markup need no join; of the others the narrow side is the one to broadcast or shuffle.
    found = contents.join(captures.filter("content is not null"), ["source_id", "capture_date", "content"])
    columns = TABLES["snapshots"].fieldNames()
    return found.select(*columns).unionByName(captures.filter("content is null").withColumn("html", F.lit(None).cast("string")).select(*columns))


def store_summary(release: Release) -> DataFrame:
    """Captures, pages, unreadable captures and distinct markup of each retailer and date in the store."""
    day = ["source_id", "capture_date"]
    captures = release.read("captures", CAPTURES).withColumn("capture_date", F.to_date("captured_at")).groupBy(*day).agg(
        F.count(F.lit(1)).alias("captures"), F.countDistinct("page_url").alias("pages"), F.count_if(F.col("content").isNull()).alias("unreadable")
    )
    contents = release.read("contents", CONTENTS).groupBy(*day).agg(F.count(F.lit(1)).alias("contents"), F.sum("bytes").alias("content_bytes"))
    none = F.lit(0).cast("bigint")
    return captures.join(contents, day, "left").withColumns({c: F.coalesce(c, none) for c in ("contents", "content_bytes")})


def store_captured_pages(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Take the captured pages into the page store (a new one by default) and report what it holds."""
    folder = folder or work_path(spark, "page-store")
    store_pages(tables.snapshots(spark, root), folder)
    return store_summary(Release(spark, folder))
