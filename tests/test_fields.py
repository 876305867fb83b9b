"""Golden rows of the title, money, promotion and identity rules."""

import pytest
from pyspark.sql import functions as F

from pricegrid.functions import text as T
from pricegrid.operators import enrich as E

RULES = [
    (1, "1664", "contains", "1664 Blanc"),
    (2, "blanc", "contains", "1664 Blanc"),
    (3, "saigon", "contains", "Sài Gòn"),
    (4, "bud ", "contains", "Budweiser"),
    (5, "bud", "prefix", "Budweiser"),
    (6, "heineken", "contains", "Heineken"),
    (7, "tiger", "contains", "Tiger"),
    (8, "larue", "contains", "Larue"),
    (9, "corona", "contains", "Corona"),
    (10, "beck’s", "contains", "Beck’s"),
    (11, "trúc bạch sleek", "contains", "Trúc Bạch Sleek"),
    (12, "333", "contains", "333"),
]

# title, capacity, unit, raw pack, packing, brand, normalized_name, product_key
TITLES = [
    ("Thùng 24 lon bia 330ml", "330ml", "Thùng", "24", "24", "", "thung 24 lon bia 330ml", "330ML_24"),
    ("Bia 33 CL", "33cl", "", "", "1", "", "bia 33 cl", "33CL_1"),
    ("Thùng 24 lon bia Heineken 330ml", "330ml", "Thùng", "24", "24", "Heineken", "thung 24 lon bia heineken 330ml", "HEINEKEN_330ML_24"),
    ("Lốc 6 lon bia Tiger 33 cl", "33cl", "Lon", "6", "6", "Tiger", "loc 6 lon bia tiger 33 cl", "TIGER_33CL_6"),
    ("Bia Saigon Chill 330ml", "330ml", "", "", "1", "Sài Gòn", "bia saigon chill 330ml", "SÀIGÒN_330ML_1"),
    ("Thùng 24 bia 333 lon 330ml", "330ml", "Thùng", "333", "1", "333", "thung 24 bia 333 lon 330ml", "333_330ML_1"),
    ("Thùng 18 lon Larue 330ml", "330ml", "Thùng", "18", "1", "Larue", "thung 18 lon larue 330ml", "LARUE_330ML_1"),
    ("Bia Hạ Long chai 450ml", "450ml", "Lon", "", "1", "", "bia ha long chai 450ml", "450ML_1"),
    ("Hoegaarden Blanche 4.9% 330ml", "330ml", "", "4", "4", "1664 Blanc", "hoegaarden blanche 4 9 330ml", "1664BLANC_330ML_4"),
    ("Hộp 4 Đà Lạt Cider 33.5cl", "5cl", "", "4", "4", "", "hop 4 a lat cider 33 5cl", "5CL_4"),
    ("Bia Corona Extra 250ml x 24", "250ml", "", "24", "24", "Corona", "bia corona extra 250ml x 24", "CORONA_250ML_24"),
    ("Beck’s Ice 06 chai 1.5L", "", "Chai", "06", "1", "Beck’s", "beck s ice 06 chai 1 5l", "BECK’S_1"),
    ("Beck's Ice lon 330ml", "330ml", "Lon", "", "1", "", "beck s ice lon 330ml", "330ML_1"),
    ("Trúc Bạch Sleek 12 chai 33cl 330ml", "330ml", "Chai", "12", "12", "Trúc Bạch Sleek", "truc bach sleek 12 chai 33cl 330ml", "TRÚCBẠCHSLEEK_330ML_12"),
    ("Bud lon 500ml", "500ml", "Lon", "", "1", "Budweiser", "bud lon 500ml", "BUDWEISER_500ML_1"),
    ("Combo Tiger và Heineken 20 chai", "", "Chai", "20", "20", "Heineken", "combo tiger va heineken 20 chai", "HEINEKEN_20"),
    (None, "", "", "", "1", "", "", "1"),
]


@pytest.fixture(scope="module")
def titled(spark):
    rules = spark.createDataFrame(RULES, "priority int, pattern string, match string, brand string")
    df = spark.createDataFrame([(i, t[0]) for i, t in enumerate(TITLES)], "card_id bigint, name string")
    df = E.tag_brands(df, rules)
    df = E.restrict_pack_sizes(E.extract_pack_sizes(E.extract_capacities(df)))
    df = E.assign_product_keys(E.normalize_titles(df)).withColumn("unit", T.unit_from_title("name"))
    return {r.card_id: r for r in df.collect()}


@pytest.mark.parametrize("i", range(len(TITLES)))
def test_title_rules(titled, i):
    _, cap, unit, raw, pack, brand, nn, key = TITLES[i]
    r = titled[i]
    assert (r.capacity, r.unit, r.raw_packing, r.packing, r.brand, r.normalized_name, r.product_key) == (cap, unit, raw, pack, brand, nn, key)


def test_money_amounts(spark):
    cases = [
        ("410.000đ /24 lon 330ml", 410000),
        ("410.000 ₫", 410000),
        ("410.000₫ /24 lon", 41000024),
        ("19.500 VNĐ/6 lon", 195006),
        ("Giá đặc biệt 10.000đ", 0),
        ("Liên hệ", 0),
        ("", 0),
        (None, 0),
        ("99999999999999999999999đ", 0),
    ]
    df = spark.createDataFrame(cases, "t string, want bigint").select(T.money_amount("t").alias("got"), "want")
    assert all(r.got == r.want for r in df.collect())


def test_advertised_percentages(spark):
    cases = [
        ("-3%", "3%"),
        ("Giảm 1.98%", "1.98%"),
        ("Giảm 1,98% ABC", "1.98%"),
        ("-20% Mua 2 giảm thêm 5 %", "5%"),
        ("10,50%", "10.5%"),
        ("07.0%", "7%"),
        ("0%", "0%"),
        ("Tiết kiệm 12.000đ", ""),
    ]
    df = spark.createDataFrame([([t], w) for t, w in cases], "p array<string>, want string")
    assert all(r.got == r.want for r in df.select(T.advertised_percentage("p").alias("got"), "want").collect())


def test_derived_discounts(spark):
    cases = [(400000, 360000, "10%"), (410000, 399000, "2.68%"), (32000, 31000, "3.12%"), (20000, 19465, "2.67%"), (400000, 399999, "0%"), (20000, 0, ""), (20000, 21000, "")]
    df = spark.createDataFrame(cases, "price bigint, pap bigint, want string")
    got = df.select(T.derived_promotion(F.lit(""), "price", "pap", F.lit(True)).alias("got"), "want").collect()
    assert all(r.got == r.want for r in got)
    mega = df.select(T.derived_promotion(F.lit(""), "price", "pap", F.lit(False)).alias("got")).collect()
    assert all(r.got == "" for r in mega)


def test_listing_codes(spark):
    df = spark.createDataFrame(
        [("bachhoaxanh", "HEINEKEN_330ML_24", "thung 24 lon bia heineken 330ml"), ("mega", "TIGER_33CL_6", "loc 6 lon bia tiger 33 cl"), ("coop", "1", "")],
        "prefix string, key string, nn string",
    )
    got = [r.code for r in df.select(T.listing_code("prefix", "key", "nn").alias("code")).collect()]
    assert got == ["bachhoaxanh_HEINEKEN_330ML_24_c87d0acf", "mega_TIGER_33CL_6_958d3ce9", "coop_1_da39a3ee"]


def test_normalized_title_laws(spark):
    import unicodedata

    # Made-up titles in composed, decomposed, upper-case and padded forms.
    titles = ["Bia Sông Lam 330ml", "ĐỒI THÔNG \tlon", "  Cọp   Vàng  ", "Ñandú 5%"]
    forms = titles + [unicodedata.normalize("NFD", t) for t in titles] + [t.upper() for t in titles]
    df = spark.createDataFrame([(f,) for f in forms], "t string").select("t", T.normalized_title("t").alias("n"))
    df = df.withColumn("again", T.normalized_title("n"))
    rows = df.collect()
    assert all(r.n == r.again for r in rows)
    assert all(set(r.n) <= set("abcdefghijklmnopqrstuvwxyz0123456789 ") and "  " not in r.n for r in rows)
    by_base = {}
    for r in rows:
        by_base.setdefault(unicodedata.normalize("NFC", r.t).lower(), set()).add(r.n)
    assert all(len(v) == 1 for v in by_base.values())
