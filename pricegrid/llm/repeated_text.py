"""Removes every passage that the corpus already holds, byte for byte.

A byte goes when a string of ``length`` bytes that covers it also starts
earlier in the corpus. Strings of all documents are compared, in shards that
grow in number, not in size:

1. Within each string the least of its 32-byte substrings, by hash, is its
   anchor. Neighbouring strings mostly share one, and form a region. Equal strings have
   equal anchors, so regions whose anchor occurs nowhere else are done.
2. Equal regions, as in copied documents, are counted once: all but the first repeat it whole.
3. What is left are different regions around one anchor. Shards of them get a
   suffix array by induced sorting and its common prefixes; strings of which
   ``length`` bytes agree lie side by side there, and all but the first are repeats.
4. An anchor with very many different regions, such as a line that half of all
   documents hold, would make a shard too large. Its strings are grouped by their hashes instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrid.llm.store import mark_likely, python_ready, stored
from pricegrid.llm.suffix_array import common_prefixes, suffix_array
from pricegrid.llm.word_hashes import fixed_hashes, substring_hashes, text_bytes, text_slices

ANCHOR = 32
PIECE = 1 << 17  # bytes whose hashes are in memory at a time
SLICE = 4 * PIECE  # bytes of text whose regions are in memory at a time, unless one text is longer
SHARD = 1_000_000  # bytes of a suffix array, about; sorting takes about 100 bytes of memory for each
MOST_REGIONS = 5_000  # different regions of one anchor that may share a shard
PLACE = ("no_id", "id", "text_key", "start")  # of a string, in corpus order
REGION = "id bigint, text_key bigint, start int, strings int, anchor bigint, content bigint"


def regions(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, number of strings, anchor's hash, whole region's hash) of each region of the texts in ``data``."""
    size, found = min(ANCHOR, length), []
    ends = np.repeat(offsets[1:], np.diff(offsets))
    for at in range(0, max(len(data) - length + 1, 0), PIECE):
        piece = data[at : at + PIECE + length - 1]
        hashes = fixed_hashes(piece, size)
        # The place is kept in the low bits, so that the least hash and its place are found together.
        least = (hashes & np.uint64(~0xFFFFFF & 0xFFFFFFFFFFFFFFFF)) | np.arange(len(hashes), dtype=np.uint64)
        span, wanted = 1, length - size + 1
        while span < wanted:
            step = min(span, wanted - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        anchor = (least & np.uint64(0xFFFFFF)).astype(np.int64)
        start = np.flatnonzero(np.arange(at + length, at + length + len(anchor)) <= ends[at : at + len(anchor)])
        anchor = anchor[start]
        new = np.ones(len(start), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)
        first = np.flatnonzero(new)
        strings = np.diff(np.append(first, len(start)))
        start = start[first]
        found.append((start + at, strings, hashes[anchor[first]], substring_hashes(piece, start, start + strings + length - 1)))
    return tuple(np.concatenate(parts) for parts in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 4


def _cut(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 2, SLICE):
            data, offsets = text_bytes(batch.column(2))
            start, strings, anchor, content = regions(data, offsets, length)
            text = np.searchsorted(offsets, start, side="right") - 1
            yield pa.record_batch(
                {
                    "id": batch.column(0).take(pa.array(text)),
                    "text_key": batch.column(1).take(pa.array(text)),
                    "start": pa.array(start - offsets[text], pa.int32()),
                    "strings": pa.array(strings, pa.int32()),
                    "anchor": pa.array(anchor.astype(np.uint64).view(np.int64)),
                    "content": pa.array(content.astype(np.uint64).view(np.int64)),
                }
            )

    return cut


def _read_regions(length: int):
    """The bytes of the wanted regions of each text (id, text_key, text, wanted)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 2, SLICE):
            data, offsets = text_bytes(batch.column(2))
            raw, wanted = data.tobytes(), batch.column(3)
            text = np.repeat(np.arange(len(batch)), wanted.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            region = wanted.flatten()
            start, strings = region.field("start").to_numpy(), region.field("strings").to_numpy()
            begin = offsets[text] + start
            content = [raw[a:b] for a, b in zip(begin.tolist(), (begin + strings + length - 1).tolist(), strict=True)]
            yield pa.record_batch(
                {
                    "id": batch.column(0).take(pa.array(text)),
                    "text_key": batch.column(1).take(pa.array(text)),
                    "start": region.field("start"),
                    "anchor": region.field("anchor"),
                    "bytes": pa.array(content, pa.binary()),
                }
            )

    return read


def repeated_strings(parts: list[bytes], length: int) -> np.ndarray:
    """For the joined ``parts`` (a byte that ends each included): whether the string of ``length`` bytes from there is in an earlier place too."""
    text = np.frombuffer(b"\0".join([*parts, b""]), np.uint8).astype(np.uint16) + 1
    sizes = np.array([len(p) + 1 for p in parts])
    starts = np.cumsum(sizes) - sizes
    text[starts + sizes - 1] = 0
    order = suffix_array(text, 257)
    alike = common_prefixes(text, order, starts, int(sizes.max()))[order] >= length
    first = np.flatnonzero(~alike)
    least = np.repeat(np.minimum.reduceat(order, first), np.diff(np.append(first, len(order))))
    repeats = np.zeros(len(text), bool)
    repeats[order] = order > least
    inside = np.arange(len(text)) + length < np.repeat(starts + sizes, sizes)  # the others run into the next part
    return repeats & inside


def _compare(length: int):
    def compare(shard: pa.Table) -> pa.Table:
        shard = shard.append_column("no_id", pc.is_null(shard.column("id"))).sort_by([(c, "ascending") for c in PLACE]).combine_chunks()
        parts = shard.column("bytes").to_pylist()
        repeats = np.concatenate(([False], repeated_strings(parts, length), [False]))
        begin, end = np.flatnonzero(repeats[1:] & ~repeats[:-1]), np.flatnonzero(~repeats[1:] & repeats[:-1])
        starts = np.cumsum([0, *[len(p) + 1 for p in parts]])
        part = np.searchsorted(starts, begin, side="right") - 1
        found = shard.select(["id", "text_key", "start"]).take(pa.array(part))
        shift = found.column("start").to_numpy() - starts[part]
        return pa.table({"id": found.column("id"), "text_key": found.column("text_key"), "a": pa.array(begin + shift, pa.int32()), "b": pa.array(end + shift + length - 1, pa.int32())})

    return compare


def _hash_strings(length: int):
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 4, PIECE):
            data, offsets = text_bytes(batch.column(4).cast(pa.large_binary()).view(pa.large_string()))
            counts = np.diff(offsets) - length + 1
            region = np.repeat(np.arange(len(batch)), counts)
            at = np.arange(len(region)) - np.repeat(np.cumsum(counts) - counts, counts)
            begin = offsets[region] + at
            taken = batch.select(["id", "text_key", "start", "anchor"]).take(pa.array(region))
            hashes = substring_hashes(data, begin, begin + length).view(np.int64)
            start = pa.array(taken.column(2).to_numpy() + at, pa.int32())
            yield pa.record_batch([taken.column(0), taken.column(1), start, pa.array(np.ones(len(at)), pa.int32()), taken.column(3), pa.array(hashes)], ["id", "text_key", "start", "strings", "anchor", "content"])

    return strings


def _firsts(found: DataFrame) -> DataFrame:
    """The first place of each different content (anchor, content) of ``found``, and the number of its places."""
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key", "start")
    return found.groupBy("anchor", "content").agg(F.min(place).alias("first"), F.max("strings").alias("strings"), F.count(F.lit(1)).alias("places"))


def _later(found: DataFrame, firsts: DataFrame, length: int) -> DataFrame:
    """The spans of ``found`` that repeat an earlier place's content as a whole."""
    again = firsts.filter("places > 1").select("anchor", "content", "first")
    own = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key", "start")
    return found.join(again, ["anchor", "content"]).filter(own != F.col("first")).select("id", "text_key", F.col("start").alias("a"), (F.col("start") + F.col("strings") + length - 1).alias("b"))


def _with_rows(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``texts`` joined with ``wanted`` on id and text_key; few other texts are shuffled."""
    likely = mark_likely(texts, F.col("text_key"), wanted, "text_key").filter("_likely").drop("_likely")
    wanted = wanted.withColumnsRenamed({"id": "_id", "text_key": "_key"})
    return likely.join(wanted, likely["id"].eqNullSafe(F.col("_id")) & (likely["text_key"] == F.col("_key"))).drop("_id", "_key")


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """(id, text_key, a, b): byte spans of ``texts`` (id, text_key, text) that strings found earlier cover; they may overlap."""
    found = stored(texts.mapInArrow(_cut(length), REGION), "regions")
    shared = stored(found.groupBy("anchor").count().filter("count > 1").select("anchor"), "shared-anchors")
    likely = mark_likely(found, F.col("anchor"), shared, "anchor").filter("_likely").drop("_likely")
    found = stored(likely.join(shared, "anchor", "left_semi"), "shared-regions")
    firsts = stored(_firsts(found), "first-regions")

    rivals = firsts.groupBy("anchor").count().filter("count > 1").select("anchor", (F.col("count") > MOST_REGIONS).alias("many"))
    open_regions = firsts.join(rivals, "anchor").select("first.id", "first.text_key", F.struct("first.start", "strings", "anchor", "many").alias("region"))
    wanted = stored(open_regions.groupBy("id", "text_key").agg(F.collect_list("region").alias("wanted")), "open-regions")
    sizes = wanted.select(F.inline("wanted")).groupBy("many").agg(F.sum(F.col("strings") + F.lit(length - 1)).alias("size"))
    sizes = {row["many"]: row["size"] for row in sizes.collect()}

    def texts_with(many: bool) -> DataFrame:
        """The texts that hold open regions of crowded anchors, or of all others, with these regions."""
        some = wanted.withColumn("wanted", F.filter("wanted", lambda region: region["many"] == F.lit(many))).filter(F.size("wanted") > 0)
        return _with_rows(texts, some).select("id", "text_key", "text", "wanted")

    spans = _later(found, firsts, length)
    if False in sizes:
        shards = 1 + sizes[False] // SHARD
        content = texts_with(False).mapInArrow(_read_regions(length), "id bigint, text_key bigint, start int, anchor bigint, bytes binary")
        compared = content.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"))
        spans = spans.unionByName(compared.applyInArrow(_compare(length), "id bigint, text_key bigint, a int, b int"))
    if True in sizes:
        read, hashed = _read_regions(length), _hash_strings(length)  # in one Python worker, not two that wait for each other
        strings = stored(texts_with(True).mapInArrow(lambda batches: hashed(read(batches)), REGION), "crowded-strings")
        spans = spans.unionByName(_later(strings, stored(_firsts(strings), "first-strings"), length))
    return spans


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts the spans (a, b), sorted, out of each text (id, text, spans); null spans leave it whole."""
    for batch in text_slices(batches, 1):
        merged, kept = [], []
        for text, spans in zip(batch.column(1), batch.column(2), strict=True):
            raw = text.as_buffer().to_pybytes()
            if not spans.is_valid:
                merged.append([])
                kept.append(raw)
                continue
            a, b = (spans.values.field(c).to_numpy() for c in "ab")
            reach = np.maximum.accumulate(b)
            new = np.flatnonzero(np.concatenate(([True], a[1:] > reach[:-1])))
            runs = list(zip(a[new].tolist(), reach[np.append(new[1:], len(a)) - 1].tolist(), strict=True))
            keep = [raw[p:q] for p, q in zip([0, *[b for _, b in runs]], [*[a for a, _ in runs], len(raw)], strict=True)]
            merged.append([{"start": p, "end": q} for p, q in runs])
            kept.append(b"".join(keep))
        removed = pa.array(merged, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
        yield pa.record_batch([batch.column(0), pc.binary_length(batch.column(1)).cast(pa.int64()), removed, pa.array(kept, pa.binary())], ["id", "n_bytes", "removed", "kept"])


def drop_repeated_text(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, n_bytes, the ``removed`` byte spans and the bytes ``kept``.

    Documents are taken in the order of their ids, null ids last, and texts of one id in the order of their hashes; rows that
    repeat an id and a text are one document and get the same result. Texts are compared as UTF-8 bytes, so
    what is kept may begin or end inside a character. A null text is empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = python_ready(docs).select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    spans = repeated_spans(texts, length).groupBy("id", "text_key").agg(F.array_sort(F.collect_list(F.struct("a", "b"))).alias("spans"))
    spans = stored(spans, "repeated-spans")
    out = "id bigint, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary"
    marked = mark_likely(texts, F.col("text_key"), spans, "text_key")
    maybe, spans = marked.filter("_likely"), spans.withColumnsRenamed({"id": "_id", "text_key": "_key"})
    maybe = maybe.join(spans, maybe["id"].eqNullSafe(F.col("_id")) & (maybe["text_key"] == F.col("_key")), "left")
    changed = maybe.select("id", "text", "spans").mapInArrow(_remove, out)
    whole = marked.filter("not _likely")
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    whole = whole.select("id", F.octet_length("text").cast("bigint").alias("n_bytes"), none.alias("removed"), F.col("text").cast("binary").alias("kept"))
    return changed.unionByName(whole).withColumnRenamed("id", id_col)
