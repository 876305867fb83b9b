"""Per-card field jobs over landed cards: one row per distinct card_id.

Landed cards may arrive more than once; repeated rows with the same card_id
are identical copies. Every job first projects the few raw fields its rule
reads and removes copies on those narrow rows (one hash aggregation, combined
map-side), then derives its field after the exchange, where the regex work is
spread over every shuffle partition whatever the layout of the input files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrid.functions import text as T
from pricegrid.operators import enrich as E
from pricegrid.operators.catalog import title_dictionary
from pricegrid.operators.profiles import with_profiles
from pricegrid.sources import tables


def distinct_cards(spark: SparkSession, root: str, *fields: str) -> DataFrame:
    """card_id and ``fields`` of every distinct card."""
    return tables.cards(spark, root).select("card_id", *fields).distinct()


def _with_titles(spark: SparkSession, root: str, *fields: str) -> DataFrame:
    """Distinct cards with every title-only field, looked up in a title dictionary.

    The dictionary is built from the title column alone (distinct titles,
    combined map-side) and broadcast when proven small, so title rules run
    once per distinct title rather than once per card.
    """
    titles = title_dictionary(tables.cards(spark, root), tables.brand_rules(spark, root))
    cards = distinct_cards(spark, root, "name", *fields).withColumn("title_key", T.col_or_empty("name"))
    return cards.join(titles, "title_key").drop("title_key")


def profiled_cards(spark: SparkSession, root: str, *fields: str) -> DataFrame:
    """Distinct cards (card_id, source_id and ``fields``) with their retailer profile columns."""
    return with_profiles(distinct_cards(spark, root, "source_id", *fields), tables.retailers(spark, root))


def resolve_urls(spark: SparkSession, root: str) -> DataFrame:
    """url of every card: its link made absolute against the page it was found on."""
    return E.resolve_urls(profiled_cards(spark, root, "href", "page_url")).select("card_id", "url")


def normalize_titles(spark: SparkSession, root: str) -> DataFrame:
    """normalized_name of every card: the lowercase, accent-free matching form of its title."""
    return _with_titles(spark, root).select("card_id", "normalized_name")

def extract_capacities(spark: SparkSession, root: str) -> DataFrame:
    """capacity of every card: the volume written in its title, millilitres before centilitres."""
    return _with_titles(spark, root).select("card_id", "capacity")

def extract_pack_sizes(spark: SparkSession, root: str) -> DataFrame:
    """raw_packing of every card: items per pack from its title, before restriction."""
    return _with_titles(spark, root).select("card_id", "raw_packing")

def restrict_pack_sizes(spark: SparkSession, root: str) -> DataFrame:
    """raw_packing and packing of every card: the pack size, or 1 when missing or not an allowed size."""
    return _with_titles(spark, root).select("card_id", "raw_packing", "packing")

def infer_units(spark: SparkSession, root: str) -> DataFrame:
    """unit of every card: the site's unit label where the retailer shows one, else Thùng, Lon or Chai from the title."""
    return E.infer_units(profiled_cards(spark, root, "name", "unit_text")).select("card_id", "unit")


def impute_units(spark: SparkSession, root: str, threshold: int = T.SINGLE_CAN_PRICE_LIMIT) -> DataFrame:
    """unit of every card after marking cheap unit-less listings of imputing retailers as single cans."""
    df = E.reconcile_prices(E.parse_prices(E.infer_units(profiled_cards(spark, root, "name", "unit_text", "price_text", "list_price_text"))))
    return E.impute_units(df, threshold).select("card_id", "unit")


def tag_brands(spark: SparkSession, root: str) -> DataFrame:
    """brand of every card from the ordered brand rules."""
    return _with_titles(spark, root).select("card_id", "brand")

def select_notes(spark: SparkSession, root: str) -> DataFrame:
    """note of every card under its retailer's note rule."""
    return E.select_notes(profiled_cards(spark, root, "note_text")).select("card_id", "note")


def parse_prices(spark: SparkSession, root: str) -> DataFrame:
    """sale_amount and list_amount of every card: its displayed and struck-out money text in VND."""
    return E.parse_prices(distinct_cards(spark, root, "price_text", "list_price_text")).select("card_id", "sale_amount", "list_amount")


def reconcile_prices(spark: SparkSession, root: str) -> DataFrame:
    """price and price_after_promotion of every card."""
    df = E.reconcile_prices(E.parse_prices(distinct_cards(spark, root, "price_text", "list_price_text")))
    return df.select("card_id", "price", "price_after_promotion")


def extract_promotions(spark: SparkSession, root: str) -> DataFrame:
    """promotion of every card: the last percentage advertised in its promotion fragments."""
    df = E.extract_promotions(distinct_cards(spark, root, "promo_parts"))
    return df.select("card_id", F.col("advertised").alias("promotion"))


def derive_discounts(spark: SparkSession, root: str) -> DataFrame:
    """promotion of every card: advertised, else derived from the price gap where the retailer does so."""
    df = profiled_cards(spark, root, "price_text", "list_price_text", "promo_parts")
    df = E.derive_discounts(E.extract_promotions(E.reconcile_prices(E.parse_prices(df))))
    return df.select("card_id", "promotion")


def assign_product_keys(spark: SparkSession, root: str) -> DataFrame:
    """product_key of every card: BRAND_CAPACITY_PACK from the parts that are known."""
    return _with_titles(spark, root).select("card_id", "product_key")

def assign_listing_codes(spark: SparkSession, root: str) -> DataFrame:
    """code of every card of a known retailer: prefix, product key and a title hash."""
    df = with_profiles(_with_titles(spark, root, "source_id"), tables.retailers(spark, root)).filter("r_known")
    return df.select("card_id", F.concat_ws("_", F.col("r_code_prefix"), F.col("product_key"), F.col("title_hash")).alias("code"))
