"""Corpus operators against plain-Python versions, on small rows made up for the tests."""

import hashlib
import os
import random
import re
import sys
import tracemalloc
from collections import Counter
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricegrid.llm import archive, chat, exact_dedup, line_dedup, packing, page_text, piece_sampling, quality, shingle_join, vector_search
from pricegrid.llm.store import mark_likely

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def made_up_texts():
    """Sentences of random words with exact and near copies, nulls, blanks and a long text."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 6)))
    texts = []
    for _ in range(30):
        words = [word() for _ in range(rng.randint(3, 120))]
        texts.append(" ".join(words) + ".\n" + " ".join(word() for _ in range(12)))
        for _ in range(rng.randint(0, 3)):
            changed = list(words)
            changed[rng.randrange(len(words))] = word()
            texts.append(" ".join(changed))
    texts += [texts[0], texts[0].upper(), texts[1].replace(" ", "  "), None, "", " \n", "one", "One", "two words", "x " * 30_000]
    return texts


@pytest.fixture(scope="module")
def rows():
    return [(i * 3 % 1000, t, "extra") for i, t in enumerate(made_up_texts())] + [(None, "without an id", "extra")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # The extra columns bear names that the operators use inside.
    return spark.createDataFrame([(i, t, x, 1, 2) for i, t, x in rows], "doc_id bigint, text string, digest string, row int, kept int").repartition(3)


@pytest.fixture(scope="module")
def empty(spark, docs):
    return spark.createDataFrame([], docs.schema)


def test_exact_copies_keep_the_longest_text(docs, rows, empty):
    groups = {}
    for i, t, _ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i is None, i))
    expected = {(i, min(g)[2], len(g), i == min(g)[2], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for _, _, i in g}
    found = exact_dedup.dedupe_exact(docs).drop("text_key")
    assert {tuple(r) for r in found.collect()} == expected
    left = exact_dedup.drop_exact_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_dedup.dedupe_exact(empty).count() == 0


def test_repeated_rows_stay_once(spark):
    twice = spark.createDataFrame([(1, "same row"), (1, "same row"), (2, "other")], "doc_id bigint, text string")
    assert sorted(map(tuple, exact_dedup.drop_exact_copies(twice).collect())) == [(1, "same row"), (2, "other")]
    assert shingle_join.drop_near_copies(twice).count() == 2


def test_digest_index_remembers_earlier_batches(spark, tmp_path):
    index = exact_dedup.DigestIndex(spark, str(tmp_path / "index"), 4)
    first = spark.createDataFrame([(5, "a b"), (6, "c")], "doc_id bigint, text string")
    second = spark.createDataFrame([(1, "a  b"), (2, "d")], "doc_id bigint, text string")
    assert exact_dedup.dedupe_exact(first, index).filter("kept").count() == 2
    assert exact_dedup.dedupe_exact(first, index).filter("kept").count() == 2  # the same batch again
    assert {(r.doc_id, r.keep_id, r.kept) for r in exact_dedup.dedupe_exact(second, index).collect()} == {(1, 5, False), (2, 2, True)}


def test_a_reopened_index_keeps_its_buckets(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(200)], "doc_id bigint, text string")
    exact_dedup.dedupe_exact(docs, exact_dedup.DigestIndex(spark, str(tmp_path / "index"), 4)).count()
    again = exact_dedup.DigestIndex(spark, str(tmp_path / "index"), 8)
    copies = docs.withColumn("doc_id", F.col("doc_id") + 1000)
    assert exact_dedup.dedupe_exact(copies, again).filter("kept").count() == 0
    assert spark.table(again.table).count() == 200


def test_words_get_the_ids_that_whole_texts_get():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(file, encoding="utf-8") as f:
        words = packing.WordTokenizer(f.read())
    texts = ["BELEDİYESİ, Beer.", "a <|ENDOFTEXT|> b", "c <|endoftext|> d", "Straße'll (x), É!", ""]
    whole = Tokenizer.from_file(file)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in words.encode(pa.array(texts))] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def shingles(text, size):
    words = WORDS.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_match_brute_force(docs, rows, empty, size, percent):
    sets = [shingles(t, size) for _, t, _ in rows]
    component = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = component[i], component[j]
                component = [new if c == old else c for c in component]
    least = {c: min((rows[i][0] for i, d in enumerate(component) if d == c and rows[i][0] is not None), default=None) for c in component}
    expected = {(rows[i][0], len(sets[i]), least[c]) for i, c in enumerate(component)}
    found = shingle_join.join_similar(docs, size, percent)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found.collect()} == expected
    assert found.filter("kept").count() == len(set(component))
    assert shingle_join.join_similar(empty, size, percent).count() == 0


def test_clusters_cut_into_chunks_give_the_same_components(docs, monkeypatch):
    whole = {tuple(r) for r in shingle_join.join_similar(docs, 3, 90).collect()}
    monkeypatch.setattr(shingle_join, "CHUNK_SHINGLES", 50)
    assert {tuple(r) for r in shingle_join.join_similar(docs, 3, 90).collect()} == whole


def test_lines_that_match_an_earlier_line_go(docs, rows, empty):
    earlier, expected = [], {}
    for i, text, _ in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        left = []
        for line in (text or "").split("\n"):
            own = shingles(line, 5)
            if not own or not any(100 * len(own & e) >= 80 * len(own | e) for e in earlier):
                left.append(line)
            if own:
                earlier.append(own)
        expected[i] = None if text is None else "\n".join(left)
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()} == expected
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_short_lines_go_when_they_repeat(spark):
    texts = ["Home\n\nAbout us\nhome page", "HOME\n\n about  us\nus about\nHome", "Read more about it\nRead more about it now", "Read more about it\n\nend"]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert sorted(map(tuple, found.collect())) == [(0, texts[0], 0), (1, "\nus about", 3), (2, texts[2], 0), (3, "\nend", 1)]


def test_documents_of_many_lines(spark):
    lines = [" ".join(f"w{i}x{k}" for k in range(12)) for i in range(3_000)]  # made up
    table = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join([*(line + " end" for line in lines), "new", ""]))], "doc_id bigint, text string")
    assert {tuple(r) for r in line_dedup.drop_repeated_lines(table).collect()} == {(1, "\n".join(lines), 0), (2, "new\n", 3_000)}


def test_packing_is_gapless_and_keeps_every_token(docs, rows, empty):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(file)
    packed = packing.pack_documents(docs, file, size=256, open_bins=8).collect()
    ids, sequences = {}, {}
    for r in sorted(packed, key=lambda r: (r.doc_id is None, r.doc_id, r.piece)):
        assert r.start == 256 * r.piece and r.length == len(r.ids) <= 256
        ids.setdefault(r.doc_id, []).extend(r.ids)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert ids == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t, _ in rows}
    for places in sequences.values():
        places.sort()
        assert [p for p, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))] and sum(n for _, n in places) <= 256
    assert packing.pack_documents(empty, file).count() == 0


def test_sampled_pieces_are_reproducible_and_lossless(docs, rows, empty):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = piece_sampling.encode_sampled(docs, file, seed=1)
    first = {r.doc_id: (r.pieces, r.lossless) for r in encoded.collect()}
    assert all(lossless for _, lossless in first.values())
    assert {r.doc_id: r.text for r in piece_sampling.decode_pieces(encoded, file).collect()} == {i: t or "" for i, t, _ in rows}
    assert {r.doc_id: (r.pieces, r.lossless) for r in piece_sampling.encode_sampled(docs.repartition(7), file, seed=1).collect()} == first
    assert {r.doc_id: (r.pieces, r.lossless) for r in piece_sampling.encode_sampled(docs, file, seed=2).collect()} != first
    assert piece_sampling.encode_sampled(empty, file).count() == 0


@pytest.mark.parametrize("at_once", [32, 2])
def test_segmentations_are_drawn_with_their_chances(monkeypatch, at_once):
    import sentencepiece

    monkeypatch.setattr(piece_sampling, "WORD_SYMBOLS", at_once)  # 2: the word is computed as a long run, in steps of 3
    monkeypatch.setattr(piece_sampling, "STEP_SYMBOLS", 3)
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(file, "rb") as f:
        sampler = piece_sampling.PieceSampler(f.read())
    pieces = sentencepiece.SentencePieceProcessor(model_file=file)
    weight = {pieces.id_to_piece(int(i)): (int(i), w) for i, w in zip(sampler.ids, sampler.weights)}

    def segmentations(word):
        if not word:
            yield (), 1.0
        for n in range(1, len(word) + 1):
            if word[:n] in weight:
                i, w = weight[word[:n]]
                yield from (((i, *rest), w * v) for rest, v in segmentations(word[n:]))

    expected = dict(segmentations("others"))
    draws = 20_000
    ids, first = sampler.sample(["others"] * draws, piece_sampling.mix(np.arange(draws).astype(np.uint64)))
    found = Counter(tuple(ids[a:b].tolist()) for a, b in pairwise(first))
    assert len(expected) > 5 and set(found) <= set(expected)
    for pieces_, w in expected.items():
        chance = w / sum(expected.values())
        assert abs(found[pieces_] - draws * chance) < 5 * (draws * chance) ** 0.5 + 5


def test_long_runs_are_one_lattice():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        sampler = piece_sampling.PieceSampler(f.read(), sharpness=4.0)  # nearly always the few likeliest pieces
    texts = ["a" * k + "information" * 900 + " end" for k in range(8)] + ["", "酒\n" * 9_000, "x " + "-" * 9_000 + " y"]
    ids, first = sampler.sample(texts, np.arange(len(texts)).astype(np.uint64))
    assert [sampler.decode(ids[a:b]).decode() for a, b in pairwise(first)] == texts
    again, _ = sampler.sample(texts[3:4], np.array([3], np.uint64))
    assert again.tolist() == ids[first[3] : first[4]].tolist()


def test_top_k_skips_blocks_that_cannot_win(monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 10)
    scored = []
    products = vector_search._products
    monkeypatch.setattr(vector_search, "_products", lambda a, b: scored.append(len(a) * len(b)) or products(a, b))
    rng = np.random.default_rng(5)
    vectors = np.concatenate([rng.integers(-3, 4, (10, 4)) + 100 * np.eye(4, dtype=int)[k % 4] * (1 + k // 4) for k in range(40)])
    queries = vectors[::50]
    panel = SimpleNamespace(value=(np.arange(0, 400, 50), queries))
    batch = pa.record_batch({"id": np.arange(400), "values": pa.array(vectors.tolist(), pa.list_(pa.int64()))})
    found = next(vector_search._search(panel, 4, 3)(iter([batch]))).to_pylist()
    for k, q in enumerate(queries):
        best = sorted((-int(q @ v), i) for i, v in enumerate(vectors) if i != 50 * k)[:3]
        assert sorted((-r["score"], r["id"]) for r in found if r["query_id"] == 50 * k) == best
    bounds = 2 * len(queries) * 40
    assert sum(scored) - bounds < len(queries) * 400 / 4


def test_top_k_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "PANEL", 5)
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rng.normal(size=6).round(1)]) for i in range(90)]
    vectors += [(90 + i, vectors[7][1]) for i in range(20)]
    odd = [(200, None), (210, [1.0, None]), (220, [float("nan")] * 6), (230, [float("inf")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<float>")
    whole = {i: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors}
    expected = set()
    for q in range(0, 110, 10):
        ranked = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(ranked, 1)}
    assert {tuple(r) for r in vector_search.top_k(table, F.col("vec_id") % 10 == 0).collect()} == expected
    assert vector_search.top_k(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_archive_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "RECORDS_AT_ONCE", 2)
    page = "<p>é</p>" * 20
    pages = [(3, "http://a/ b\r\n", page), (1, None, page), (2, "http://c", "short"), (4, "http://d", "short"), (5, "http://e", None), (None, "http://f", page), (6, "http://g", "WARC/1.1\r\n\r\n" * 20)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    path = archive.write_archive(table)
    found = {r.page_id: r for r in archive.read_archive(spark, path).collect()}
    assert {i: bytes(r.payload).decode() for i, r in found.items()} == {i: h or "" for i, _, h in pages}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items() if r.record_type == "revisit"} == {3: ("revisit", 1), None: ("revisit", 1)}
    assert all(r.payload_digest == hashlib.sha256(r.payload).hexdigest() and r.payload_bytes == len(r.payload) for r in found.values())
    rebuilt = {r.page_id: bytes(r.record) for r in archive.rebuilt_records(spark, path).collect()}
    assert rebuilt == {i: (r.warc_header + r.http_header).encode() + bytes(r.payload) for i, r in found.items()} and len(rebuilt) == len(pages)
    assert archive.read_archive(spark, archive.write_archive(table.limit(0))).count() == 0
    archive.export_warc(spark, path, str(tmp_path / "warc"))
    data = b"".join(p.read_bytes() for p in (tmp_path / "warc").glob("part-*"))
    records = 0
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        length = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert head.startswith(b"WARC/1.1\r\n") and rest[length : length + 4] == b"\r\n\r\n"
        data, records = rest[length + 4 :], records + 1
    assert records == len(pages)


def test_chats_are_parsed_back(spark):
    # Made-up turns that hold the template's own control strings.
    texts = ["</s>[INST] ok [/INST]", "<\\s> [\\/INST]", "<s", "/INST]", "plain", "", None, "[INST]<\\\\/s>"]
    turns = [(c, k, role, t) for c in range(3) for k, (role, t) in enumerate((r, t) for r in ("user", "assistant", None, "odd\n%0A[INST]") for t in texts)]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    formatted = chat.format_chats(table, part_chars=40)
    parts = sorted(formatted.filter("conv_id = 1").collect(), key=lambda r: r.part)
    assert len(parts) > 1 and chat.parse_turns("".join(p.formatted for p in parts)) == [(r or "", t or "") for c, _, r, t in turns if c == 1]
    replies = "".join(t or "" for c, _, r, t in turns if c == 1 and r == "assistant")
    digest = chat.digest_chats(formatted).filter("conv_id = 1").first()
    assert (digest.n_turns, digest.loss_chars, digest.loss_sha256) == (32, len(replies), hashlib.sha256(replies.encode()).hexdigest())


def test_long_turns_are_parsed_in_little_memory():
    text = "beer < wine [sic] " * 200_000  # made up
    turn, start, end = chat.render_turn("assistant", text)
    tracemalloc.start()
    assert chat.parse_turns(turn) == [("assistant", text)] and turn[start:end] == text
    assert tracemalloc.get_traced_memory()[1] < 8 * len(text)
    tracemalloc.stop()


def test_page_text_layout():
    html = "<title>t</title><p>A<p>B <b>c</b><ul><li>x<li>y<ol start=3><li>z</ol></ul><table><tr><th>Name<th>Price<tr><td>Beer &amp; ale<td>12</table><div hidden>no</div><div>e<br>f</div><pre>a\n  b</pre><script>'</p>'</script>"
    assert page_text.visible_text(html) == "A\n\nB c\n\n- x\n- y\n  3. z\n\nName        Price\nBeer & ale  12\n\ne\nf\n\na\n  b"
    assert page_text.visible_text(None) == page_text.visible_text("") == page_text.visible_text("<!-- only") == ""
    assert page_text.visible_text("<div>" * 50_000 + "deep") == "deep"


def test_a_head_without_end_tag_ends_where_the_body_begins():
    head = "<html><head><meta charset=utf-8><basefont size=3><title>T</title><noscript><img src=x></noscript>\n"
    for body in ("<body><p>Hi", "<p>Hi", "Hi", "<span>Hi</span></head>", "</head><body>Hi"):
        assert page_text.visible_text(head + body) == "Hi"


def test_only_real_attributes_hide_an_element():
    for shown in ('title="The hidden cost of beer"', "data-style='display:none'", 'alt="style=display:none"', 'title="type=hidden"', "class=hidden", 'style="--display:none"'):
        assert page_text.visible_text(f"<div {shown}>Hi</div>") == "Hi"
    for hidden in ("hidden", "class=a HIDDEN", 'title="a"hidden=""', 'style="color:red; display: none"', "style=visibility:hidden"):
        assert page_text.visible_text(f"<div {hidden}>Hi</div>") == ""
    assert page_text.visible_text('<ol title="start=5"><li>a</ol><table><tr><td title="colspan=2">a<td>b</table>') == "1. a\n\na  b"


def test_formulas_and_labels_of_drawings_are_text():
    formula = "<math>\n <semantics><mrow><mi>E</mi> <mo>=</mo>\n<mi>m</mi><mspace width='1em'/><msup><mi>c</mi><mn>2</mn></msup></mrow><annotation>tex</annotation></semantics></math>"
    assert page_text.visible_text(f"<p>So {formula}, always") == "So E=mc2, always"
    parts = "<mfrac><mrow><mi>a</mi><mo>+</mo><mn>1</mn></mrow><mn>2</mn></mfrac><mo>&lt;</mo><msqrt><mn>3</mn></msqrt>"
    assert page_text.visible_text(f"<math>{parts}</math>") == "(a+1)/2<\u221a3"
    chart = "<svg><title/><defs><text>no</text></defs><title>no</title><g><desc>no</desc><path d='M0'/><text x=1>Jan</text><text>Feb <tspan>19</tspan></text><text><![CDATA[A&B]]></text></g></svg>"
    assert page_text.visible_text(f"<p>Sales{chart}<p>End") == "Sales Jan Feb 19 A&B\n\nEnd"
    assert page_text.visible_text("<svg><switch><foreignObject><div>One</div></foreignObject><text>Two</text></switch></svg>") == "One"
    assert page_text.visible_text("<svg><path d=M0><p>After an open drawing") == "After an open drawing"


def test_tables_keep_their_columns_at_any_width_and_depth():
    long = "x" * 50
    assert page_text.visible_text(f"<table><tr><td>{long}<td>1<tr><td>b<td>2</table>") == f"{long}  1\n{'b':50}  2"
    spans = "<table><tr><th>Shop<th>Beer<th>Price<tr><td rowspan=2>A<td>Ale<td>1<tr><td>Bock<td>2<tr><td>B<td>Ale<td>3</table>"
    assert page_text.visible_text(spans) == "Shop  Beer  Price\nA     Ale   1\n      Bock  2\nB     Ale   3"
    deep = "<table><tr><td>a<td>b<tr><td>c<td>d</table><p hidden>no</p>"
    assert page_text.visible_text("<div>" * 5_000 + deep + "</div>" * 5_000 + "end") == "a  b\nc  d\nend"


def test_quality_on_held_out_documents(spark, data_dir, empty):
    documents, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.score_quality(documents, labels)
    right = scored.filter("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.97
    assert quality.score_quality(empty, labels).count() == 0
    assert not quality.text_statistics(pa.array([None, "", " \n"])).any()


def test_only_texts_that_lose_lines_are_shuffled(spark):
    # Made-up texts: the second repeats a line of the first, the third repeats none.
    texts = ["Opening hours of the shop\none", "two\nopening hours of the  shop", "three\nfour"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = line_dedup.drop_repeated_lines(docs)
        plan = out._jdf.queryExecution().optimizedPlan()
        assert plan.nodeName() == "Union"
        joins = [line for line in plan.children().head().toString().splitlines() if "Join " in line]
        assert joins and all("strategy=broadcast" in line for line in joins)
        assert sorted(map(tuple, out.collect())) == [(0, texts[0], 0), (1, "two", 1), (2, texts[2], 0)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def made_up_block(lines, per_block):
    """Lines of 30 words, some of them changed copies of earlier ones, and the rows that an earlier line of their block matches."""
    draw = random.Random(lines)
    texts, later = [], set()
    for i in range(lines):
        first = i - i % per_block
        words = [f"w{draw.randrange(10**6)}" for _ in range(30)]
        if i > first and draw.random() < 0.7:
            words = texts[draw.randrange(first, i)].split()
            words[draw.choice([0, 1, 15, 29])] = f"w{draw.randrange(10**6)}"
        texts.append(" ".join(words))
        own = shingles(texts[i], 5)
        if any(100 * len(own & s) >= 80 * len(own | s) for s in (shingles(t, 5) for t in texts[first:i])):
            later.add(i)
    ids = pa.array(range(lines), pa.int64())
    blocks = pa.array([i // per_block for i in range(lines)], pa.int64())
    return pa.table({"block": blocks, "bin": blocks, "row": ids, "id": ids, "text_key": ids, "line": pa.array([0] * lines, pa.int32()), "text": texts}), later


@pytest.mark.parametrize("per_block", [3, 100])
def test_lines_of_a_block_are_compared_together(monkeypatch, per_block):
    monkeypatch.setattr(line_dedup, "PAIRS", 20_000)
    calls = []
    for lines in (200, 1_000):
        table, later = made_up_block(lines, per_block)
        count = Counter()
        sys.setprofile(lambda frame, event, arg: count.update([event]))  # noted for each call
        try:
            found = line_dedup._has_earlier(5, 80)(table)
        finally:
            sys.setprofile(None)
        assert later and sorted(found["row"].to_pylist()) == sorted(later)
        calls.append(count.total())
    # Five times the lines, but not five times the array operations.
    assert calls[1] < 1_000 + 2 * calls[0]


def test_likely_rows_are_marked_without_strings(spark):
    keys = spark.range(2_000).select("id", F.xxhash64("id").alias("key"))
    marked = mark_likely(keys, F.col("key"), keys.filter("id % 2 = 0"), "key")
    assert {r.id for r in marked.filter("_likely").collect()} >= set(range(0, 2_000, 2))
    assert marked.filter("not _likely").count() > 950
    each_row = marked._jdf.queryExecution().optimizedPlan().toString().split("Join ")[0]
    assert "getbit" in each_row and "conv(" not in each_row
