"""Column expressions for listing titles, money, promotions and identity.

Everything here is a built-in Spark expression (regexes, ``translate``,
``sha1``, higher-order functions), so the jobs that use it stay inside
whole-stage code generation and never call into Python.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# One whitespace character as Python's str.isspace() sees it: the C0 separators
# tab..carriage return, the information separators, NEL and every Unicode
# space, line and paragraph separator (the no-break space included).
WS = r"[\x{9}-\x{d}\x{1c}-\x{1f}\x{85}\p{Z}]"

# Pack sizes a listing may carry; anything else counts as a single item.
ALLOWED_PACK_SIZES = ("1", "4", "6", "12", "20", "24")

# Listings cheaper than this (VND, exclusive) without a unit are single cans.
SINGLE_CAN_PRICE_LIMIT = 40000


def col_or_empty(c) -> Column:
    """NULL text counts as the empty string."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(""))


def ws_trim(c) -> Column:
    """Trim Unicode whitespace (no-break space included) from both ends; NULL gives ''."""
    return F.regexp_replace(col_or_empty(c), rf"\A{WS}+|{WS}+\z", "")


def lowered(c) -> Column:
    """The title lowercased (Unicode), NULL as empty, not trimmed."""
    return F.lower(col_or_empty(c))


@lru_cache(maxsize=1)
def _accent_fold_table() -> tuple[str, str]:
    """Characters whose canonical decomposition, without its combining marks,
    is one ASCII letter or digit, with that letter: generated from the Unicode
    database so decomposition never has to run per row."""
    src, dst = [], []
    keep = set("abcdefghijklmnopqrstuvwxyz0123456789")
    for cp in range(0x80, 0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(x for x in decomposed if unicodedata.category(x) != "Mn")
        if len(base) == 1 and base in keep:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def normalized_title(name) -> Column:
    """Lowercase, accent-free matching form: a-z, 0-9 and single inner spaces.

    Lowercase, fold precomposed accented letters to their base letter, delete
    combining marks left by already-decomposed input, turn every other
    character into a space, collapse and trim. ``đ`` has no decomposition, so
    it becomes a space.
    """
    src, dst = _accent_fold_table()
    t = F.translate(lowered(name), src, dst)
    t = F.regexp_replace(t, r"\p{Mn}+", "")
    t = F.regexp_replace(t, r"[^a-z0-9]+", " ")
    return F.trim(t)


def capacity(name) -> Column:
    """Container volume: leftmost digits+ml, else leftmost digits+cl, else ''."""
    t = lowered(name)
    ml = F.regexp_extract(t, rf"([0-9]+){WS}*ml", 1)
    cl = F.regexp_extract(t, rf"([0-9]+){WS}*cl", 1)
    return F.when(ml != "", F.concat(ml, F.lit("ml"))).when(cl != "", F.concat(cl, F.lit("cl"))).otherwise(F.lit(""))


def raw_pack_size(name) -> Column:
    """Items per pack before restriction; the first of three rules that matches.

    1. digits before a container word (lon, chai);
    2. digits after a pack word (thùng, lốc, hop, hộp);
    3. the first digit run once every volume (digits + ml/cl) is blanked out.
    """
    t = lowered(name)
    before_container = F.regexp_extract(t, rf"([0-9]+){WS}*(?:lon|chai)", 1)
    after_pack_word = F.regexp_extract(t, rf"(?:thùng|lốc|hop|hộp){WS}*([0-9]+)", 1)
    first_non_volume = F.regexp_extract(F.regexp_replace(t, rf"[0-9]+{WS}*(?:ml|cl)", ""), r"([0-9]+)", 1)
    return (
        F.when(before_container != "", before_container)
        .when(after_pack_word != "", after_pack_word)
        .otherwise(first_non_volume)
    )


def restrict_pack_size(raw, allowed=ALLOWED_PACK_SIZES) -> Column:
    """Keep a pack size only when it equals, as text, an allowed size; else '1'."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.when(raw.isin(list(allowed)), raw).otherwise(F.lit("1"))


def unit_label(unit_text) -> Column:
    """A site unit label: trimmed, and only the part after its first colon if it has one."""
    label = ws_trim(unit_text)
    pos = F.instr(label, ":")
    return F.when(pos > 0, ws_trim(F.substring(label, pos + 1, 1 << 30))).otherwise(label)


def unit_from_title(name) -> Column:
    """Thùng, Lon or Chai from title substrings (first hit in that order), else ''."""
    t = lowered(name)
    return (
        F.when(t.contains("thùng"), F.lit("Thùng"))
        .when(t.contains("lon"), F.lit("Lon"))
        .when(t.contains("chai"), F.lit("Chai"))
        .otherwise(F.lit(""))
    )


def money_amount(text) -> Column:
    """Integer VND from money text: cut before the first 'đ', keep ASCII digits.

    Nothing left, NULL or a value past the bigint range gives 0.
    """
    cut = F.substring_index(col_or_empty(text), "đ", 1)
    digits = F.regexp_replace(cut, r"[^0-9]", "")
    return F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint"))


def _plain_number(num: Column) -> Column:
    """Print a decimal text without leading integer zeros or trailing fraction zeros."""
    int_part = F.regexp_extract(num, r"^([0-9]+)", 1)
    frac_part = F.regexp_extract(num, r"\.([0-9]+)$", 1)
    int_clean = F.regexp_replace(int_part, r"^0+(?=[0-9])", "")
    frac_clean = F.regexp_replace(frac_part, r"0+$", "")
    return F.concat(int_clean, F.when(frac_clean != "", F.concat(F.lit("."), frac_clean)).otherwise(F.lit("")))


PERCENT_PATTERN = rf"([0-9]+(?:[.,][0-9]+)?){WS}*%"


def advertised_percentage(promo_parts) -> Column:
    """The last percentage in the joined promotion fragments, as '3%' or '1.98%'; '' if none."""
    parts = F.col(promo_parts) if isinstance(promo_parts, str) else promo_parts
    joined = F.array_join(F.coalesce(parts, F.array().cast("array<string>")), " ")
    found = F.regexp_extract_all(joined, F.lit(PERCENT_PATTERN), 1)
    last = F.try_element_at(found, F.lit(-1))
    num = F.regexp_replace(last, ",", ".")
    return F.coalesce(F.concat(_plain_number(num), F.lit("%")), F.lit(""))


def percentage_value(promotion) -> Column:
    """Numeric value of a promotion text such as '2.5%' (trimmed); NULL when it is not one."""
    p = ws_trim(promotion)
    return F.when(p.rlike(r"^[0-9]+(\.[0-9]+)?%$"), F.regexp_extract(p, r"^([0-9.]+)%$", 1).cast("double"))


def gap_percentage(price, price_after_promotion) -> Column:
    """(price - displayed) * 100 / price in double precision."""
    price = F.col(price) if isinstance(price, str) else price
    pap = F.col(price_after_promotion) if isinstance(price_after_promotion, str) else price_after_promotion
    return (price - pap).cast("double") * F.lit(100.0) / price.cast("double")


def format_percentage(v: Column) -> Column:
    """Round to 2 places by the exact binary value (as Python's round) and print
    without trailing zeros: 10.00 -> 10%, 2.60 -> 2.6%."""
    fixed = F.regexp_replace(F.format_number(v, 2), ",", "")
    trimmed = F.regexp_replace(F.regexp_replace(fixed, r"0+$", ""), r"\.$", "")
    return F.concat(trimmed, F.lit("%"))


def derived_promotion(advertised, price, price_after_promotion, derives) -> Column:
    """The advertised percentage, else the gap percentage when the retailer derives
    one and price > displayed > 0, else ''."""
    advertised = F.col(advertised) if isinstance(advertised, str) else advertised
    price = F.col(price) if isinstance(price, str) else price
    pap = F.col(price_after_promotion) if isinstance(price_after_promotion, str) else price_after_promotion
    derives = F.coalesce(F.col(derives) if isinstance(derives, str) else derives, F.lit(False))
    return (
        F.when(advertised != "", advertised)
        .when(derives & (price > pap) & (pap > 0), format_percentage(gap_percentage(price, pap)))
        .otherwise(F.lit(""))
    )


def product_key(brand, capacity_col, packing) -> Column:
    """BRAND_CAPACITY_PACK from the known parts: trimmed, brand without spaces, empty parts dropped, uppercased."""
    b = F.regexp_replace(ws_trim(brand), " ", "")
    c = ws_trim(capacity_col)
    p = ws_trim(packing)
    return F.upper(F.concat_ws("_", F.nullif(b, F.lit("")), F.nullif(c, F.lit("")), F.nullif(p, F.lit(""))))


def title_hash8(normalized_name) -> Column:
    """First 8 hex digits of the SHA-1 of the matching title in UTF-8."""
    return F.substring(F.sha1(F.encode(col_or_empty(normalized_name), "UTF-8")), 1, 8)


def listing_code(code_prefix, key, normalized_name) -> Column:
    """prefix_KEY_hash8: stable between runs, not unique across repeated cards."""
    prefix = F.col(code_prefix) if isinstance(code_prefix, str) else code_prefix
    key = F.col(key) if isinstance(key, str) else key
    return F.concat_ws("_", prefix, key, title_hash8(normalized_name))


def note_for_rule(note_text, note_rule) -> Column:
    """The note a retailer keeps: none -> '', keep -> trimmed note, drop_sku -> '' for
    a bare code of ASCII letters and digits, else the note; unknown rule -> ''."""
    n = ws_trim(note_text)
    rule = F.col(note_rule) if isinstance(note_rule, str) else note_rule
    return (
        F.when(rule == "keep", n)
        .when(rule == "drop_sku", F.when(n.rlike(r"\A[A-Za-z0-9]+\z"), F.lit("")).otherwise(n))
        .otherwise(F.lit(""))
    )
