"""Declared schemas of the input tables and the unified listing record."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


RETAILERS = _s(
    ("source_id", StringType()),
    ("run_order", IntegerType()),
    ("source_label", StringType()),
    ("code_prefix", StringType()),
    ("derives_discount", BooleanType()),
    ("imputes_unit", BooleanType()),
    ("has_unit_label", BooleanType()),
    ("note_rule", StringType()),
    ("origin_url", StringType()),
    ("category_url", StringType()),
)

BRAND_RULES = _s(
    ("priority", IntegerType()),
    ("pattern", StringType()),
    ("match", StringType()),
    ("brand", StringType()),
)

SNAPSHOTS = _s(
    ("snapshot_id", LongType()),
    ("source_id", StringType()),
    ("captured_at", TimestampNTZType()),
    ("page_no", IntegerType()),
    ("page_url", StringType()),
    ("html", StringType()),
)

CARDS = _s(
    ("card_id", LongType()),
    ("source_id", StringType()),
    ("captured_at", TimestampNTZType()),
    ("ingested_at", TimestampNTZType()),
    ("page_no", IntegerType()),
    ("page_url", StringType()),
    ("card_pos", IntegerType()),
    ("name", StringType()),
    ("href", StringType()),
    ("price_text", StringType()),
    ("list_price_text", StringType()),
    ("promo_parts", ArrayType(StringType())),
    ("note_text", StringType()),
    ("unit_text", StringType()),
    ("error", StringType()),
)

# Raw card fields read from one page, as the extraction jobs emit them.
EXTRACTED_CARD = _s(
    ("snapshot_id", LongType()),
    ("source_id", StringType()),
    ("captured_at", TimestampNTZType()),
    ("page_no", IntegerType()),
    ("page_url", StringType()),
    ("card_pos", IntegerType()),
    ("name", StringType()),
    ("href", StringType()),
    ("price_text", StringType()),
    ("list_price_text", StringType()),
    ("promo_parts", ArrayType(StringType())),
    ("note_text", StringType()),
    ("unit_text", StringType()),
)

# The extraction pass emits cards and reject rows together: ``reason`` is NULL
# on a card and says why on a reject (card_pos NULL for a whole-page reject).
EXTRACTION_OUTPUT = StructType(list(EXTRACTED_CARD.fields) + [StructField("reason", StringType(), True)])

LISTING_COLUMNS = [
    "source",
    "code",
    "name",
    "brand",
    "normalized_name",
    "unit",
    "packing",
    "size",
    "capacity",
    "price",
    "price_after_promotion",
    "promotion",
    "url",
    "note",
    "crawl_date",
    "product_key",
]

LISTINGS = StructType(
    [
        StructField(c, LongType() if c in ("price", "price_after_promotion") else DateType() if c == "crawl_date" else StringType(), True)
        for c in LISTING_COLUMNS
    ]
)

CATALOG = LISTINGS

MATCH_LABELS = _s(
    ("label_id", LongType()),
    ("pair_id", LongType()),
    ("left_source", StringType()),
    ("left_name", StringType()),
    ("right_source", StringType()),
    ("right_name", StringType()),
    ("same_product", BooleanType()),
    ("labeled_at", TimestampNTZType()),
)

TABLES = {
    "retailers": RETAILERS,
    "brand_rules": BRAND_RULES,
    "snapshots": SNAPSHOTS,
    "cards": CARDS,
    "catalog": CATALOG,
    "match_labels": MATCH_LABELS,
}
