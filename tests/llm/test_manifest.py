"""The Merkle manifest against a plain-Python tree, on rows made up for the test."""

import hashlib

import pytest

from pricegrid.llm import manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, received string, n int, tree string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*fields):
    return h(*["-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields])


def paths(nodes):
    """The root of ``nodes`` and, for each, the (before, after) siblings of every level."""
    steps, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for own, p in zip(steps, place, strict=True):
            run = nodes[p - p % 8 : p - p % 8 + 8]
            own.append(("".join(run[: p % 8]), "".join(run[p % 8 + 1 :])))
        nodes, place = [h(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)], [p // 8 for p in place]
    return nodes[0], steps


def expected(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[2], []).append((r[0], leaf(*r[:5]), leaf(*r[:4], r[5])))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: paths([x[1] for x in sorted(groups[g], key=lambda x: (x[0] is not None, x[0] or 0, x[1]))]) for g in order}
    root, upper = paths([trees[g][0] for g in order])
    found = []
    for g, top in zip(order, upper, strict=True):
        for (i, own, new), steps in zip(sorted(groups[g], key=lambda x: (x[0] is not None, x[0] or 0, x[1])), trees[g][1], strict=True):
            folded = new
            for before, after in steps + top:
                folded = h(before, folded, after)
            found.append((i, own, trees[g][0], root, h(*[b + a for b, a in steps + top]), folded, folded == root))
    return sorted(found, key=str)


def made_up_rows(n):
    rows = [(i * 7 % n, f"s{i % 3}", "en" if i % 5 else "de", i, f"Text É {i}") for i in range(n)]
    rows += [(n + 1, None, None, None, None), (n + 2, "", "", 0, ""), (None, "s", "en", 1, "no id"), (n + 3, "s", "vi", 1, "alone")]
    rows += [(n + 4, "s", "en", 1, "twice")] * 2
    return [(*r, r[4] and (r[4].lower() if (r[0] or 0) % 3 == 0 else r[4]), 1, "x") for r in rows]


@pytest.mark.parametrize("levels", [1, 4])
def test_proofs_match_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK_BITS", 3 * levels)
    rows = made_up_rows(700)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = manifest.prove_documents(docs, received="received")
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows)
    assert found.filter("verified").count() not in (0, len(rows))


def test_one_document_is_its_own_root(spark):
    docs = spark.createDataFrame([(5, "s", "en", 1, "a", "a", 1, "x")], SCHEMA)
    own = leaf(5, "s", "en", 1, "a")
    assert [tuple(r) for r in manifest.prove_documents(docs).collect()] == [(5, own, own, own, h(), own, True)]
    assert manifest.prove_documents(docs.limit(0)).count() == 0
