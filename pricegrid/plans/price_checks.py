"""Comparisons of retailers' prices over time: are price cuts real, who is dearer, who follows whom.

The statements in SQL say what each job returns, for DuckDB over the stored tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricegrid.sources import tables


def verify_discount_claims(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Each advertised price cut against the least price that the listing had in the ``days`` days before.

    A window over dates, not rows, so that gaps between crawls don't reach further back.
    """
    offers = tables.catalog(spark, root).filter("price_after_promotion > 0")
    listed = offers.groupBy("source", "code", "crawl_date", "price_after_promotion").agg(F.max("price").alias("list_price"))
    daily = listed.groupBy("source", "code", "crawl_date").agg(F.min(F.struct("price_after_promotion", "list_price")).alias("least"))
    before = Window.partitionBy("source", "code").orderBy(F.unix_date("crawl_date")).rangeBetween(-days, -1)
    daily = daily.select("source", "code", "crawl_date", "least.*").withColumn("prior_low", F.min("price_after_promotion").over(before))
    cut = lambda full: (F.col(full) - F.col("price_after_promotion")) * 100.0 / F.col(full)
    return daily.filter("list_price > price_after_promotion").select(
        "source", "code", "crawl_date", "list_price", "price_after_promotion", "prior_low",
        cut("list_price").cast("double").alias("claimed_pct"), cut("prior_low").cast("double").alias("real_pct"),
        (F.col("price_after_promotion") < F.col("prior_low")).alias("genuine"),
    )


DISCOUNT_CLAIMS_SQL = """
WITH daily AS (SELECT source, code, crawl_date, min(price_after_promotion) AS low FROM catalog WHERE price_after_promotion > 0 GROUP BY ALL),
claims AS (
  SELECT c.source, c.code, c.crawl_date, max(c.price) AS list_price, d.low FROM catalog c
  JOIN daily d ON c.source = d.source AND c.code = d.code AND c.crawl_date = d.crawl_date AND c.price_after_promotion = d.low
  WHERE c.price > c.price_after_promotion GROUP BY ALL),
prior AS (
  SELECT c.*, (SELECT min(d.low) FROM daily d WHERE d.source = c.source AND d.code = c.code
               AND d.crawl_date BETWEEN c.crawl_date - 30 AND c.crawl_date - 1) AS prior_low FROM claims c)
SELECT source, code, crawl_date, list_price, low AS price_after_promotion, prior_low, (list_price - low) * 100.0::DOUBLE / list_price AS claimed_pct,
       (prior_low - low) * 100.0::DOUBLE / prior_low AS real_pct, low < prior_low AS genuine FROM prior"""


def product_prices(catalog: DataFrame) -> DataFrame:
    """Each retailer's least price of each fully known product (brand, capacity and pack size) on each crawl date."""
    parts = F.split("product_key", "_", -1)
    known = (F.size(parts) == 3) & ~F.array_contains(parts, "")
    return catalog.filter(known & (F.col("price_after_promotion") > 0)).groupBy("product_key", "crawl_date", "source").agg(F.min("price_after_promotion").alias("price"))


def compare_retailer_price_levels(spark: SparkSession, root: str) -> DataFrame:
    """How dear each two retailers are to each other, on products that both offer on the same day.

    The ratio is a mean over products of the mean over days, both geometric, so a product that is
    compared on many days weighs no more than one compared once.
    """
    prices = product_prices(tables.catalog(spark, root))
    # A product's day has at most one price a retailer, so its pairs are few.
    day = prices.groupBy("product_key", "crawl_date").agg(F.array_sort(F.collect_list(F.struct("source", "price"))).alias("prices"))
    pairs = day.select("product_key", "prices", F.posexplode("prices").alias("at", "l"))
    pairs = pairs.select("product_key", "l", F.explode(F.slice("prices", F.col("at") + 2, F.size("prices"))).alias("r"))
    products = pairs.groupBy("product_key", F.col("l.source").alias("left_source"), F.col("r.source").alias("right_source")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("l.price") < F.col("r.price")).alias("left_cheaper"),
        F.count_if(F.col("r.price") < F.col("l.price")).alias("right_cheaper"),
        F.avg(F.log(F.col("l.price") / F.col("r.price"))).alias("ratio"),
    )
    return products.groupBy("left_source", "right_source").agg(
        F.count(F.lit(1)).alias("products"), F.sum("days").alias("comparisons"), F.sum("left_cheaper").alias("left_cheaper"),
        F.sum("right_cheaper").alias("right_cheaper"), F.exp(F.avg("ratio")).alias("price_ratio"),
    )


_PRODUCT_PRICES_SQL = r"""
prices AS (SELECT product_key, crawl_date, source, min(price_after_promotion) AS price FROM catalog
           WHERE price_after_promotion > 0 AND regexp_full_match(product_key, '[^_]+_[^_]+_[^_]+', 's') GROUP BY ALL)"""

PRICE_LEVELS_SQL = f"""
WITH {_PRODUCT_PRICES_SQL},
products AS (
  SELECT l.source AS left_source, r.source AS right_source, l.product_key, count(*) AS days, count(*) FILTER (l.price < r.price) AS lc,
         count(*) FILTER (r.price < l.price) AS rc, avg(ln(l.price / r.price)) AS ratio
  FROM prices l JOIN prices r ON l.product_key = r.product_key AND l.crawl_date = r.crawl_date AND l.source < r.source GROUP BY ALL)
SELECT left_source, right_source, count(*) AS products, sum(days)::BIGINT AS comparisons, sum(lc)::BIGINT AS left_cheaper,
       sum(rc)::BIGINT AS right_cheaper, exp(avg(ratio)) AS price_ratio FROM products GROUP BY ALL"""


def find_price_followers(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """How often, and how soon, one retailer moves a product's price the same way after another did.

    Moves meet in blocks of ``days`` days, each leader's move in the two blocks that its
    followers can lie in, so a product with a long history doesn't compare all its moves with each other.
    """
    prices = product_prices(tables.catalog(spark, root))
    series = Window.partitionBy("product_key", "source").orderBy("crawl_date")
    moves = prices.withColumn("up", F.col("price") > F.lag("price").over(series)).withColumn("moved", F.col("price") != F.lag("price").over(series))
    moves = moves.filter("moved").select("product_key", "source", "up", F.unix_date("crawl_date").alias("day"))

    offered = prices.select("product_key", F.col("source").alias("follower")).distinct()
    led = moves.groupBy("product_key", F.col("source").alias("leader")).agg(F.count(F.lit(1)).alias("moves"))
    led = led.join(offered, "product_key").filter("leader != follower").groupBy("leader", "follower").agg(F.sum("moves").alias("moves"))

    block = F.floor(F.col("day") / days)
    leaders = moves.withColumnRenamed("source", "leader").withColumn("block", F.explode(F.array(block, block + 1)))
    after = moves.select("product_key", "up", F.col("source").alias("follower"), F.col("day").alias("next"), block.alias("block"))
    hits = leaders.join(after, ["product_key", "up", "block"]).filter((F.col("leader") != F.col("follower")) & (F.col("next") - F.col("day")).between(1, days))
    hits = hits.groupBy("product_key", "leader", "follower", "day").agg(F.min(F.col("next") - F.col("day")).alias("wait"))
    hits = hits.groupBy("leader", "follower").agg(F.count(F.lit(1)).alias("followed"), F.avg("wait").alias("avg_days"))
    followed = F.coalesce("followed", F.lit(0).cast("bigint"))
    return led.join(hits, ["leader", "follower"], "left").select("leader", "follower", "moves", followed.alias("followed"), (followed / F.col("moves")).alias("follow_rate"), "avg_days")


PRICE_FOLLOWERS_SQL = f"""
WITH {_PRODUCT_PRICES_SQL},
steps AS (SELECT *, price - lag(price) OVER (PARTITION BY product_key, source ORDER BY crawl_date) AS step FROM prices),
moves AS (SELECT product_key, source, crawl_date, step > 0 AS up FROM steps WHERE step <> 0),
pairs AS (
  SELECT m.source AS leader, f.source AS follower,
         (SELECT min(n.crawl_date - m.crawl_date) FROM moves n WHERE n.product_key = m.product_key AND n.source = f.source AND n.up = m.up
          AND n.crawl_date BETWEEN m.crawl_date + 1 AND m.crawl_date + 7) AS wait
  FROM moves m JOIN (SELECT DISTINCT product_key, source FROM prices) f ON m.product_key = f.product_key AND m.source <> f.source)
SELECT leader, follower, count(*) AS moves, count(wait) AS followed, count(wait) / count(*) AS follow_rate, avg(wait) AS avg_days FROM pairs GROUP BY ALL"""
