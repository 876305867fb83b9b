"""Reports and checks over landed cards.

Landed cards may be delivered more than once (identical copies under one
card_id). Each report first projects the few fields it needs, derives them,
and then collapses copies on those narrow rows, so the de-duplication shuffle
never carries whole cards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrid.functions import text as T
from pricegrid.operators import enrich as E
from pricegrid.operators.brands import tag_brands
from pricegrid.operators.parallel import checkpoint
from pricegrid.operators.profiles import with_profiles
from pricegrid.operators.rejects import split_rejects as _split
from pricegrid.operators.rejects import write_quarantine
from pricegrid.session import work_path
from pricegrid.sources import tables


def dedupe_cards(spark: SparkSession, root: str) -> DataFrame:
    """One row per card_id with the number of copies delivered.

    Copies are identical, so grouping on every column is exact and keeps the
    aggregation hash-based with map-side combining.
    """
    cards = tables.cards(spark, root)
    return cards.groupBy(*cards.columns).agg(F.count(F.lit(1)).alias("copies"))


def split_rejects(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """kept/rejected verdict per card; rejected cards are written to a quarantine table."""
    cards = tables.cards(spark, root).select("card_id", "source_id", "page_no", "card_pos", "error").distinct()
    kept, rejected = _split(cards)
    quarantine_path = quarantine_path or work_path(spark, "card-quarantine")
    write_quarantine(rejected, quarantine_path)
    return kept.select(
        "card_id", F.lit(True).alias("kept"), "source_id", "page_no", "card_pos", F.lit(None).cast("string").alias("reason")
    ).unionByName(rejected.select("card_id", F.lit(False).alias("kept"), "source_id", "page_no", "card_pos", "reason"))


def brand_rule_hits(spark: SparkSession, root: str) -> DataFrame:
    """Cards decided by each brand rule, dead and shadowed rules included (0 hits)."""
    rules = tables.brand_rules(spark, root)
    decided = tag_brands(tables.cards(spark, root).select("card_id", "name"), rules, rule_out="priority").select("card_id", "priority").distinct()
    hits = decided.filter(F.col("priority").isNotNull()).groupBy("priority").agg(F.count(F.lit(1)).alias("hits"))
    return rules.select("priority", "pattern", "brand").join(hits, "priority", "left").select(
        "priority", "pattern", "brand", F.coalesce("hits", F.lit(0).cast("bigint")).alias("hits")
    )


def _cards_per_title(spark: SparkSession, root: str, *by: str) -> DataFrame:
    """Distinct cards counted per raw title (and ``by`` columns), checkpointed.

    Titles repeat heavily, so title rules then run once per distinct title
    instead of once per card; the counting is a map-side-combined aggregation
    and the (small) result is spread over the cores for the regex work.
    """
    cards = tables.cards(spark, root).select("card_id", "name", *by).distinct()
    return checkpoint(cards.groupBy("name", *by).agg(F.count(F.lit(1)).alias("cards")))


def unbranded_titles(spark: SparkSession, root: str) -> DataFrame:
    """Matching titles no brand rule tags, with how many cards and retailers carry them."""
    titles = _cards_per_title(spark, root, "source_id")
    titles = E.normalize_titles(tag_brands(titles, tables.brand_rules(spark, root), row_key="name"))
    unbranded = titles.filter((F.col("brand") == "") & (F.col("normalized_name") != ""))
    return unbranded.groupBy("normalized_name").agg(
        F.sum("cards").cast("bigint").alias("cards"), F.countDistinct("source_id").alias("retailers")
    )

def advertised_vs_derived_discount_check(spark: SparkSession, root: str, tolerance: float = 1.0) -> DataFrame:
    """Cards whose advertised percentage is more than ``tolerance`` points off their price gap."""
    cards = tables.cards(spark, root).select("card_id", "source_id", "price_text", "list_price_text", "promo_parts")
    d = E.extract_promotions(E.reconcile_prices(E.parse_prices(cards)))
    d = d.filter((F.col("advertised") != "") & (F.col("price") > F.col("price_after_promotion")) & (F.col("price_after_promotion") > 0))
    d = d.select(
        "card_id",
        "source_id",
        F.regexp_replace("advertised", "%$", "").cast("double").alias("advertised"),
        T.gap_percentage("price", "price_after_promotion").alias("derived"),
    ).withColumn("gap", F.abs(F.col("advertised") - F.col("derived")))
    return d.filter(F.col("gap") > tolerance).distinct()


def card_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per retailer: cards lacking a title, price or link, and unreadable cards."""
    cards = tables.cards(spark, root)
    flags = cards.select(
        "card_id",
        "source_id",
        (T.ws_trim("name") == "").alias("no_title"),
        (T.money_amount("price_text") == 0).alias("no_price"),
        (T.ws_trim("href") == "").alias("no_link"),
        F.col("error").isNotNull().alias("unreadable"),
    ).distinct()
    return flags.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("cards"),
        *[F.count(F.when(F.col(c), 1)).alias(c) for c in ("no_title", "no_price", "no_link", "unreadable")],
    )


def title_token_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Words of the matching titles: cards containing each, and all its occurrences."""
    titles = E.normalize_titles(_cards_per_title(spark, root)).select(F.split("normalized_name", " ").alias("w"), "cards")
    per_title = titles.select(
        "cards",
        F.explode(F.transform(F.array_distinct("w"), lambda t: F.struct(t.alias("token"), F.size(F.filter("w", lambda x: x == t)).alias("n")))).alias("e"),
    )
    # An empty title splits into one empty word, dropped here.
    return per_title.filter(F.col("e.token") != "").groupBy(F.col("e.token").alias("token")).agg(
        F.sum("cards").cast("bigint").alias("cards"), F.sum(F.col("e.n") * F.col("cards")).cast("bigint").alias("occurrences")
    )

def pack_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How raw pack sizes map to allowed sizes, per retailer."""
    cards = E.restrict_pack_sizes(E.extract_pack_sizes(tables.cards(spark, root).select("card_id", "source_id", "name")))
    return cards.select("card_id", "source_id", "raw_packing", "packing").distinct().groupBy("source_id", "raw_packing", "packing").agg(
        F.count(F.lit(1)).alias("cards")
    )


def late_card_report(spark: SparkSession, root: str, threshold_hours: float = 24.0) -> DataFrame:
    """Per retailer and capture day: cards, late cards, and the worst lateness in hours."""
    cards = tables.cards(spark, root).select("card_id", "source_id", "captured_at", "ingested_at").distinct()
    late_us = F.expr("timestampdiff(MICROSECOND, captured_at, ingested_at)")
    hours = late_us.cast("double") / 3.6e9
    return cards.groupBy("source_id", F.to_date("captured_at").alias("capture_date")).agg(
        F.count(F.lit(1)).alias("cards"),
        F.count(F.when(late_us > F.lit(int(threshold_hours * 3.6e9)), 1)).alias("late"),
        F.max(hours).alias("max_late_hours"),
    )


def validate_cards(spark: SparkSession, root: str) -> DataFrame:
    """Rows failing each load check; the load itself fails on a missing or mistyped column."""
    cards = tables.read_table(spark, root, "cards", strict=True)
    profiled = with_profiles(cards, tables.retailers(spark, root))
    no_price = (T.money_amount("price_text") == 0) & (T.money_amount("list_price_text") == 0)
    totals = profiled.agg(
        F.count(F.when(~F.col("r_known"), 1)).alias("unknown_source"),
        F.count(F.when(F.col("error").isNotNull(), 1)).alias("unreadable"),
        (F.count(F.lit(1)) - F.countDistinct("card_id")).alias("repeated"),
        F.count(F.when(T.ws_trim("name") == "", 1)).alias("no_title"),
        F.count(F.when(no_price, 1)).alias("no_price"),
    )
    checks = ["unknown_source", "unreadable", "repeated", "no_title", "no_price"]
    stack = "stack(5, " + ", ".join(f"'{c}', {c}" for c in checks) + ") as (check, failed)"
    return totals.selectExpr(stack).select("check", F.col("failed").cast("bigint"))


def approx_top_titles(spark: SparkSession, root: str, report_share: float = 0.0075) -> DataFrame:
    """Titles held by at least ``report_share`` of titled cards, with their counts.

    Cards are counted per raw title map-side and the title rule runs once per
    distinct title, so the job costs one pass plus a shuffle of (title,
    partial count) pairs and the hot title never reaches one task as raw
    rows; the count is exact, which is within any error bound. The total
    number of titled cards is a single number brought back to set the
    reporting threshold.
    """
    titles = E.normalize_titles(_cards_per_title(spark, root)).filter(F.col("normalized_name") != "")
    counts = titles.groupBy("normalized_name").agg(F.sum("cards").cast("bigint").alias("cards"))
    n = counts.agg(F.sum("cards")).first()[0] or 0
    return counts.filter(F.col("cards") >= F.lit(n * report_share))