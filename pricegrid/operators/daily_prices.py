"""Daily prices of listings and the steps between observations.

A listing is a (source, code) pair; its daily price is the least positive
displayed price it had on a crawl date. Windows here are partitioned by
listing, whose size is bounded by the number of crawl dates, so no window
partition grows with the hottest product or retailer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LISTING = ["source", "code"]


def daily_prices(catalog: DataFrame) -> DataFrame:
    """(source, code, crawl_date, price) for dates with a positive displayed price."""
    return (
        catalog.filter(F.col("price_after_promotion") > 0)
        .groupBy("source", "code", "crawl_date")
        .agg(F.min("price_after_promotion").alias("price"))
    )


def with_previous(daily: DataFrame) -> DataFrame:
    """Add prev_date and prev_price: the listing's latest earlier observation."""
    w = Window.partitionBy(*LISTING).orderBy("crawl_date")
    return daily.withColumn("prev_date", F.lag("crawl_date").over(w)).withColumn("prev_price", F.lag("price").over(w))


def price_changes(catalog: DataFrame) -> DataFrame:
    steps = with_previous(daily_prices(catalog)).filter(F.col("prev_date").isNotNull() & (F.col("price") != F.col("prev_price")))
    return steps.select(*LISTING, "crawl_date", "prev_date", "prev_price", "price", (F.col("price") - F.col("prev_price")).alias("change"))


def price_drops(daily: DataFrame, threshold: float = 10.0) -> DataFrame:
    steps = with_previous(daily).filter(F.col("prev_date").isNotNull())
    drop = (F.col("prev_price") - F.col("price")).cast("double") * 100.0 / F.col("prev_price").cast("double")
    return steps.withColumn("drop_pct", drop).filter(F.col("drop_pct") >= threshold).select(
        *LISTING, "crawl_date", "prev_price", "price", "drop_pct"
    )


def price_intervals(daily: DataFrame) -> DataFrame:
    """Runs of equal consecutive daily prices as validity intervals."""
    w = Window.partitionBy(*LISTING).orderBy("crawl_date")
    runs = daily.withColumn("__new", F.coalesce(F.lag("price").over(w) != F.col("price"), F.lit(True)).cast("int"))
    runs = runs.withColumn("__run", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = runs.withColumn("__last_run", F.max("__run").over(Window.partitionBy(*LISTING)))
    return runs.groupBy(*LISTING, "__run").agg(
        F.min("crawl_date").alias("valid_from"),
        F.max("crawl_date").alias("valid_to"),
        F.first("price").alias("price"),
        F.count(F.lit(1)).alias("observations"),
        (F.first("__run") == F.first("__last_run")).alias("is_current"),
    ).drop("__run")


def merge_price_history(history: DataFrame, daily: DataFrame, observed: DataFrame) -> DataFrame:
    """Merge newly arrived daily prices into a stored interval history.

    Closed intervals (``is_current`` false) are returned as stored, never
    rewritten. Each listing's open interval is carried in as one weighted
    observation and rebuilt together with the new dates after it: it is
    extended while the price holds, or closed where it changes. Listings new
    to the history start their own intervals. A listing with a date at or before
    the end of its open interval (a late or replayed one) is built again from
    ``observed``, all daily prices so far, so the result is that of a full build.
    """
    last = history.filter("is_current").select(*LISTING, "valid_to")
    late = daily.join(last, LISTING).filter(F.col("crawl_date") <= F.col("valid_to")).select(*LISTING).distinct()
    again = price_intervals(observed.join(late, LISTING, "left_semi"))
    history, daily = history.join(late, LISTING, "left_anti"), daily.join(late, LISTING, "left_anti")
    closed = history.filter(~F.col("is_current"))
    current = history.filter(F.col("is_current"))
    seeds = current.select(
        *LISTING, F.col("valid_from").alias("crawl_date"), "price", F.col("observations").alias("__w"), F.col("valid_to").alias("__last")
    )
    fresh = daily.select(*LISTING, "crawl_date", "price", F.lit(1).cast("bigint").alias("__w"), F.col("crawl_date").alias("__last"))
    obs = seeds.unionByName(fresh)
    w = Window.partitionBy(*LISTING).orderBy("crawl_date")
    runs = obs.withColumn("__new", F.coalesce(F.lag("price").over(w) != F.col("price"), F.lit(True)).cast("int"))
    runs = runs.withColumn("__run", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = runs.withColumn("__last_run", F.max("__run").over(Window.partitionBy(*LISTING)))
    rebuilt = runs.groupBy(*LISTING, "__run").agg(
        F.min("crawl_date").alias("valid_from"),
        F.max("__last").alias("valid_to"),
        F.first("price").alias("price"),
        F.sum("__w").cast("bigint").alias("observations"),
        (F.first("__run") == F.first("__last_run")).alias("is_current"),
    ).drop("__run")
    cols = [*LISTING, "valid_from", "valid_to", "price", "observations", "is_current"]
    return closed.select(*cols).unionByName(rebuilt.select(*cols)).unionByName(again.select(*cols))
