"""Property tests: the column rules against plain-Python statements of them on random titles."""

import re
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st

from pricegrid.functions import text as T
from pricegrid.sources.tables import resolve_source_ids

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
# Letters, digits, units and separators that titles are made of, accented forms included.
ALPHABET = st.sampled_from(
    list("abcdđeghiklmnopqrstuvxyABCDĐEGHIKLMNOPQRSTUVXY0123456789 .,%-/()'’")
    + list("àáảãạăằắẳẵặâầấẩẫậèéẻẽẹêềếểễệìíỉĩịòóỏõọôồốổỗộơờớởỡợùúủũụưừứửữựỳýỷỹỵ")
    + [" ", "\t", "\n", "̀", "̣", "ml", "cl", "lon", "chai", "thùng", "lốc", "hộp", "hop"]
)
TITLES = st.lists(ALPHABET, max_size=30).map("".join)


def normalized(t: str) -> str:
    d = unicodedata.normalize("NFD", t.lower())
    d = "".join(c for c in d if unicodedata.category(c) != "Mn")
    return " ".join(re.sub(r"[^a-z0-9]", " ", d).split())


def capacity(t: str) -> str:
    t = t.lower()
    ws = "[" + re.escape(WS) + "]"
    m = re.search(rf"([0-9]+){ws}*ml", t)
    if m:
        return m.group(1) + "ml"
    m = re.search(rf"([0-9]+){ws}*cl", t)
    return m.group(1) + "cl" if m else ""


@settings(max_examples=60, deadline=None)
@given(st.lists(TITLES, min_size=1, max_size=40))
def test_title_rules_match_python(spark, titles):
    df = spark.createDataFrame([(t,) for t in titles], "t string").select(
        "t", T.normalized_title("t").alias("n"), T.capacity("t").alias("c"), T.money_amount("t").alias("m")
    )
    for r in df.collect():
        assert r.n == normalized(r.t)
        assert r.c == capacity(r.t)
        assert r.m >= 0


def test_source_selection():
    known = ["bhx", "mega", "lotte", "kingfood", "coop"]
    assert resolve_source_ids([" MEGA", "bhx", "mega", "nope"], known) == ["bhx", "mega"]
    assert resolve_source_ids(["All"], known) == known
    assert resolve_source_ids(["nope", ""], known) == []
