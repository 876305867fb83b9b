"""Listing enrichment operators: one narrow DataFrame -> DataFrame step each.

Each operator adds the column it is named for, using only built-in column
expressions. Operators that depend on a retailer's profile expect the
``r_*`` columns of :func:`pricegrid.operators.profiles.with_profiles`.
None of them shuffles; a chain of them runs as one pipelined stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrid.functions import text as T
from pricegrid.functions.urls import with_resolved_url
from pricegrid.operators.brands import tag_brands as _tag_brands
from pricegrid.schemas import LISTING_COLUMNS


# Retailers whose cards without a link point to the retailer's site origin.
ORIGIN_LINK_SOURCES = ("coop",)


def resolve_urls(df: DataFrame, href: str = "href", base: str = "page_url", origin_link_sources=ORIGIN_LINK_SOURCES) -> DataFrame:
    """url: the card link made absolute against its page. A missing link gives
    '', except for ``origin_link_sources``, whose cards without a link point to
    the retailer's origin (``r_origin_url`` of its profile)."""
    fallback = F.when(F.col("source_id").isin(list(origin_link_sources)), F.coalesce(F.col("r_origin_url"), F.lit("")))
    out = with_resolved_url(df, href, base, "__url")
    return out.withColumn("url", F.when(F.col("__url") == "", F.coalesce(fallback, F.lit(""))).otherwise(F.col("__url"))).drop("__url")


def normalize_titles(df: DataFrame, title: str = "name") -> DataFrame:
    """normalized_name: the lowercase, accent-free matching form of the title."""
    return df.withColumn("normalized_name", T.normalized_title(title))


def extract_capacities(df: DataFrame, title: str = "name") -> DataFrame:
    """capacity: the leftmost digits+ml in the title, else digits+cl, else ''."""
    return df.withColumn("capacity", T.capacity(title))


def extract_pack_sizes(df: DataFrame, title: str = "name") -> DataFrame:
    """raw_packing: items per pack from the title by three ordered rules, before restriction."""
    return df.withColumn("raw_packing", T.raw_pack_size(title))


def restrict_pack_sizes(df: DataFrame, allowed=T.ALLOWED_PACK_SIZES) -> DataFrame:
    """packing: raw_packing when it is an allowed size (compared as text), else '1'."""
    return df.withColumn("packing", T.restrict_pack_size("raw_packing", allowed))


def infer_units(df: DataFrame, title: str = "name", unit_text: str = "unit_text") -> DataFrame:
    """unit: the site label for retailers that show one, else Thùng/Lon/Chai from the title."""
    label = F.when(F.coalesce(F.col("r_has_unit_label"), F.lit(False)), T.unit_label(unit_text)).otherwise(F.lit(""))
    return df.withColumn("unit", F.when(label != "", label).otherwise(T.unit_from_title(title)))


def impute_units(df: DataFrame, threshold: int = T.SINGLE_CAN_PRICE_LIMIT) -> DataFrame:
    """Cheap listings (0 < price < threshold) without a unit become single cans, where the profile says so."""
    cond = F.coalesce(F.col("r_imputes_unit"), F.lit(False)) & (F.col("unit") == "") & (F.col("price") > 0) & (F.col("price") < threshold)
    return df.withColumn("unit", F.when(cond, F.lit("Lon")).otherwise(F.col("unit")))


def tag_brands(df: DataFrame, rules: DataFrame, title: str = "name", rule_out: str | None = None, row_key: str = "card_id") -> DataFrame:
    """brand: the brand of the first matching rule in ascending priority, else ''."""
    return _tag_brands(df, rules, title=title, out="brand", rule_out=rule_out, row_key=row_key)


def select_notes(df: DataFrame, note_text: str = "note_text") -> DataFrame:
    """note: the promotion conditions the retailer's note rule keeps."""
    return df.withColumn("note", T.note_for_rule(note_text, "r_note_rule"))


def parse_prices(df: DataFrame, price_text: str = "price_text", list_price_text: str = "list_price_text") -> DataFrame:
    """sale_amount and list_amount: displayed and struck-out money text as integer VND."""
    return df.withColumn("sale_amount", T.money_amount(price_text)).withColumn("list_amount", T.money_amount(list_price_text))


def reconcile_prices(df: DataFrame) -> DataFrame:
    """price: the struck-out amount when above 0, else the displayed one; the displayed price is never back-filled."""
    return df.withColumn("price", F.when(F.col("list_amount") > 0, F.col("list_amount")).otherwise(F.col("sale_amount"))).withColumn(
        "price_after_promotion", F.col("sale_amount")
    )


def extract_promotions(df: DataFrame, promo_parts: str = "promo_parts") -> DataFrame:
    """advertised: the last percentage in the joined promotion fragments, else ''."""
    return df.withColumn("advertised", T.advertised_percentage(promo_parts))


def derive_discounts(df: DataFrame) -> DataFrame:
    """promotion: advertised, else the price-gap percentage where the retailer derives one."""
    return df.withColumn(
        "promotion", T.derived_promotion("advertised", "price", "price_after_promotion", "r_derives_discount")
    )


def assign_product_keys(df: DataFrame) -> DataFrame:
    """product_key: BRAND_CAPACITY_PACK from the known parts, uppercased."""
    return df.withColumn("product_key", T.product_key("brand", "capacity", "packing"))


def assign_listing_codes(df: DataFrame) -> DataFrame:
    """code: the retailer's code prefix, the product key and the title hash, joined with _."""
    return df.withColumn("code", T.listing_code("r_code_prefix", "product_key", "normalized_name"))


def conform_listings(df: DataFrame, keep=()) -> DataFrame:
    """The 16 export columns in order (after any ``keep`` columns), with
    empty-string sentinels instead of NULL text; other columns are dropped."""
    def text(c):
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    cols = {c: text(c) for c in LISTING_COLUMNS}
    cols["size"] = F.lit("")
    cols["packing"] = F.when(text("packing") == "", F.lit("1")).otherwise(text("packing"))
    cols["product_key"] = F.when(text("product_key") == "", F.lit("1")).otherwise(text("product_key"))
    cols["price"] = F.coalesce(F.col("price").cast("bigint"), F.lit(0).cast("bigint"))
    cols["price_after_promotion"] = F.coalesce(F.col("price_after_promotion").cast("bigint"), F.lit(0).cast("bigint"))
    cols["crawl_date"] = F.col("crawl_date").cast("date")
    return df.select(*keep, *[cols[c].alias(c) for c in LISTING_COLUMNS])


def enrich(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Every derived listing field for raw cards that already carry ``r_*`` profile columns."""
    out = resolve_urls(df)
    out = normalize_titles(out)
    out = extract_capacities(out)
    out = extract_pack_sizes(out)
    out = restrict_pack_sizes(out)
    out = tag_brands(out, rules)
    out = parse_prices(out)
    out = reconcile_prices(out)
    out = infer_units(out)
    out = impute_units(out)
    out = select_notes(out)
    out = extract_promotions(out)
    out = derive_discounts(out)
    out = assign_product_keys(out)
    out = assign_listing_codes(out)
    return out.withColumn("source", F.col("r_source_label")).withColumn("crawl_date", F.to_date("captured_at"))


TITLE_FIELDS = ["normalized_name", "capacity", "raw_packing", "packing", "brand", "title_unit", "product_key", "title_hash"]


def title_dictionary(names: DataFrame, rules: DataFrame) -> DataFrame:
    """Every field that depends on the title alone, once per distinct title.

    Keyed by ``title_key`` (the title, NULL as ''), which is also how every
    title rule reads a missing title.
    """
    t = names.select(T.col_or_empty("name").alias("title_key")).distinct().withColumn("name", F.col("title_key"))
    t = extract_capacities(normalize_titles(t))
    t = restrict_pack_sizes(extract_pack_sizes(t))
    t = assign_product_keys(tag_brands(t, rules, row_key="title_key"))
    t = t.withColumn("title_unit", T.unit_from_title("name")).withColumn("title_hash", T.title_hash8("normalized_name"))
    return t.select("title_key", *TITLE_FIELDS)


def enrich_with_titles(df: DataFrame, titles: DataFrame) -> DataFrame:
    """:func:`enrich` for cards joined to a :func:`title_dictionary` on ``title_key``:
    only the fields that depend on the card itself are derived per card."""
    out = df.withColumn("title_key", T.col_or_empty("name")).join(titles, "title_key").drop("title_key")
    out = resolve_urls(out)
    out = reconcile_prices(parse_prices(out))
    label = F.when(F.coalesce(F.col("r_has_unit_label"), F.lit(False)), T.unit_label("unit_text")).otherwise(F.lit(""))
    out = out.withColumn("unit", F.when(label != "", label).otherwise(F.col("title_unit")))
    out = impute_units(out)
    out = select_notes(out)
    out = derive_discounts(extract_promotions(out))
    out = out.withColumn("code", F.concat_ws("_", F.col("r_code_prefix"), F.col("product_key"), F.col("title_hash")))
    return out.withColumn("source", F.col("r_source_label")).withColumn("crawl_date", F.to_date("captured_at"))
