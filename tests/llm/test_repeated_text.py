"""Removal of repeated passages against a plain search, on texts made up for the test."""

import random

import numpy as np
import pytest

from pricegrid.llm import repeated_text
from pricegrid.llm.suffix_array import common_prefixes, suffix_array

LENGTH = 20


def made_up_texts():
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcé") for _ in range(rng.randint(1, 5)))
    passages = [" ".join(word() for _ in range(rng.randint(3, 40))) for _ in range(12)]
    texts = [None, "", "short", "a" * 300, "ab" * 100, "\0" * 70]
    for _ in range(120):
        parts = [" ".join(word() for _ in range(rng.randint(0, 8))) for _ in range(4)]
        texts.append(parts[0] + rng.choice(passages) + parts[1] + rng.choice(passages)[rng.randint(0, 9) :] + parts[2])
    return texts + [texts[20], texts[21][3:], texts[22]]


def plain_result(rows):
    seen, found = set(), []
    for i, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        raw, cut, spans = (text or "").encode(), set(), 0
        for a in range(len(raw) - LENGTH + 1):
            if raw[a : a + LENGTH] in seen:
                cut.update(range(a, a + LENGTH))
            seen.add(raw[a : a + LENGTH])
        spans = sum(k - 1 not in cut for k in cut)
        found.append((i, len(raw), len(cut), spans, bytes(b for k, b in enumerate(raw) if k not in cut)))
    return sorted(found, key=str)


@pytest.mark.parametrize("most", [5_000, 3])
def test_removed_bytes_match_a_plain_search(spark, monkeypatch, most):
    monkeypatch.setattr(repeated_text, "MOST_REGIONS", most)
    monkeypatch.setattr(repeated_text, "ANCHOR", 8)
    monkeypatch.setattr(repeated_text, "SHARD", 3_000)
    rows = [(i * 7 % 1000, t) for i, t in enumerate(made_up_texts())] + [(None, "no id " + "b a " * 9)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id bigint, text string, start int, id string").repartition(3)
    found = repeated_text.drop_repeated_text(docs, LENGTH).collect()
    assert sorted([(r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), bytes(r.kept)) for r in found], key=str) == plain_result(rows)


def test_an_empty_table_stays_empty(spark):
    assert repeated_text.drop_repeated_text(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_regions_cover_every_string_once(monkeypatch):
    monkeypatch.setattr(repeated_text, "PIECE", 64)
    data = np.frombuffer(random.Random(2).randbytes(1000), np.uint8) % 3
    offsets = np.array([0, 10, 10, 500, 519, 1000])
    start, strings, _, _ = repeated_text.regions(data, offsets, LENGTH)
    covered = [s for a, n in zip(start, strings, strict=True) for s in range(a, a + n)]
    assert covered == [s for a, b in zip(offsets[:-1], offsets[1:], strict=True) for s in range(a, b - LENGTH + 1)]


def test_strings_never_run_into_the_next_region():
    parts = [b"1" + b"x" * 9, b"y" * 12, b"2" + b"x" * 9, b"y" * 12]
    assert np.flatnonzero(repeated_text.repeated_strings(parts, 10)).tolist() == [12, 13, 35, 36, 37]


@pytest.mark.parametrize("buckets", [1024, 3])
def test_suffix_arrays_match_sorted_suffixes(monkeypatch, buckets):
    monkeypatch.setattr("pricegrid.llm.suffix_array.MOST_BUCKETS", buckets)
    rng = random.Random(4)
    for _ in range(400):
        text = [rng.randrange(3) for _ in range(rng.randint(1, 30))] * rng.randint(1, 3)
        order = sorted(range(len(text)), key=lambda i: text[i:])
        found = suffix_array(np.array(text, np.uint16), 3)
        assert found.tolist() == order
        common = common_prefixes(np.array(text), found, np.array([0]), len(text))
        for i, j in zip(order, order[1:], strict=False):
            n = common[j]
            assert text[i : i + n] == text[j : j + n] and text[i + n : i + n + 1] != text[j + n : j + n + 1]
