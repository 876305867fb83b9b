"""Watches stored pages for signs that a retailer changed its page layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricegrid.operators import extract as X
from pricegrid.sinks.scratch import stored
from pricegrid.sources import tables

FIELDS = ("name", "href", "price_text", "list_price_text", "promo_parts", "note_text", "unit_text")


def layout_health(pages: DataFrame, share: float = 0.5) -> DataFrame:
    """How often cards, and each field of theirs, are found on a retailer's pages of a day, against all its days before.

    ``broken`` marks a rate below ``share`` times the usual one. Pages are parsed once; what follows works on counts.
    """
    layouts = X.select_pages(pages, max_pages=2**31 - 1)
    days = layouts.select("source_id", F.to_date("captured_at").alias("capture_date")).distinct()
    found = X.extract_pages(pages).withColumn("capture_date", F.to_date("captured_at"))
    filled = [(F.size(f) > 0 if f == "promo_parts" else F.col(f) != "").alias(f) for f in FIELDS]
    found = stored(found.select("source_id", "capture_date", "snapshot_id", "reason", *filled), "found-cards")

    day = ["source_id", "capture_date"]
    readable = X.select_pages(pages).select("snapshot_id", "source_id", F.to_date("captured_at").alias("capture_date")).groupBy(*day).count()
    missing = found.filter(F.col("reason") == X.MISSING_HTML).groupBy(*day).agg(F.count(F.lit(1)).alias("missing"))
    readable = readable.join(missing, day, "left").withColumn("pages", F.col("count") - F.coalesce("missing", F.lit(0)))
    cards = found.filter("reason is null").groupBy(*day, "snapshot_id").agg(F.count(F.lit(1)).alias("cards"), *[F.count_if(f).alias(f) for f in FIELDS])
    cards = cards.groupBy(*day).agg(F.count(F.lit(1)).alias("with_cards"), F.sum("cards").alias("cards"), *[F.sum(f).alias(f) for f in FIELDS])
    counts = days.join(readable.select(*day, "pages"), day, "left").join(cards, day, "left")

    row = lambda field, checked, hits: F.struct(F.lit(field).alias("field"), F.coalesce(checked, F.lit(0)).alias("checked"), F.coalesce(hits, F.lit(0)).alias("filled"))
    rows = counts.select(*day, F.inline(F.array(row("cards", "pages", "with_cards"), *[row(f, "cards", f) for f in FIELDS])))
    earlier = Window.partitionBy("source_id", "field").orderBy("capture_date").rowsBetween(Window.unboundedPreceding, -1)  # one row a day
    rate = lambda hits, checked: F.try_divide(hits, checked)
    rows = rows.withColumn("fill_rate", rate(F.col("filled"), F.col("checked"))).withColumn("usual_rate", rate(F.sum("filled").over(earlier), F.sum("checked").over(earlier)))
    return rows.withColumn("broken", F.coalesce(F.col("fill_rate") < F.col("usual_rate") * share, F.lit(False)))


def detect_layout_changes(spark: SparkSession, root: str) -> DataFrame:
    """The health of every retailer's layout on every day with stored pages."""
    return layout_health(tables.snapshots(spark, root))
