"""Periodic runs against a plain search of all periods, on rows made up for the test."""

import hashlib
import random
import re

import numpy as np

from pricegrid.llm import periodic_runs


def plain_runs(words, least=12):
    n, runs = len(words), {}
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(least, 2 * q):
                runs.setdefault((i, j + q), q)
            i = j + 1
    return sorted((a, b - a, q) for (a, b), q in runs.items())


def made_up_texts():
    rng = random.Random(5)
    texts = [None, "", " \n", "a", "a " * 11, "a " * 12, "A a " * 9, "x " * 3000, "a b a b a b a b a b a b A b", "é é " * 14]
    for _ in range(300):
        words = [rng.choice("abc"[: rng.randint(1, 3)]) for _ in range(rng.randint(0, 90))]
        if words and rng.random() < 0.5:
            at, q = rng.randrange(len(words)), rng.randint(1, 20)
            words[at : at + q] = words[at : at + q] * rng.randint(2, 5) + words[at : at + q // 2]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words) + rng.choice(["", " "]))
    return texts


def test_runs_match_a_plain_search(spark):
    texts = made_up_texts()
    rows = [(i if i % 50 else None, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string").repartition(3)
    expected = []
    for i, t, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        runs = plain_runs(words)
        gone = {k for a, n, q in runs for k in range(a + q, a + n)}
        left = " ".join(w for k, w in enumerate(words) if k not in gone)
        best = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=None)
        digests = [hashlib.sha256(s.encode()).hexdigest() for s in ("".join(f"{a},{n},{q}\n" for a, n, q in runs), left)]
        expected.append((i, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2], *digests))
    found = periodic_runs.digest_runs(periodic_runs.collapse_runs(docs))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_long_loops_take_few_steps():
    words = np.tile(np.arange(1000, dtype=np.uint64), 300)
    found = periodic_runs.find_runs(words, np.array([0, len(words)]), 12)
    assert [v.tolist() for v in found] == [[0], [len(words)], [1000]]
