"""Removal of lines that repeat an earlier line of the corpus, exactly or nearly.

A line's tokens are its five-word shingles; all the words of a shorter line are one
token, so it matches only lines of the same words. Lines match when the Jaccard
similarity of their token sets reaches a threshold. Tokens are ordered by rarity,
so two matching lines share one within a short prefix; lengths and the number of
common prefix tokens rule out most other candidates, and the rest are compared
exactly. A line goes if an earlier one (by document id, then place) matches it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrid.llm.shingle_join import SKETCH_BITS, candidate_groups, in_blocks, likely_in, shingle_classes
from pricegrid.llm.store import mark_likely, python_ready, stored
from pricegrid.llm.word_hashes import mix, shingle_hashes, text_bytes, text_slices, word_hashes

SHINGLE_WORDS = 5
PAIRS = 1 << 18  # common tokens of two lines that are counted at a time, unless one line has more


def _by_line(owner: np.ndarray, rank: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """The order by owner, rank and token. One sort of keys with the first bits of each token nearly always decides it."""
    bits = 6 + int(owner[-1]).bit_length() if len(owner) else 6
    key = (owner.astype(np.uint64) << np.uint64(6) | rank) << np.uint64(64 - bits) | tokens >> np.uint64(bits)
    order = np.argsort(key)
    tied = key[order[1:]] == key[order[:-1]]
    if (tokens[order[1:]] != tokens[order[:-1]])[tied].any():
        return np.lexsort((tokens, rank, owner))
    return order


def _line_runs(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The line and the hash of every run of ``size`` words inside a line; line i has the words from ``first[i]``."""
    inside = np.maximum(np.diff(first) - size + 1, 0)
    line = np.repeat(np.arange(len(inside)), inside)
    return line, shingle_hashes(words, size)[np.arange(len(line)) + np.repeat(first[:-1] - np.cumsum(inside) + inside, inside)]


def _tally(values: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, all below ``bound``, and how often each occurs."""
    if bound > 2 * len(values):
        return np.unique(values, return_counts=True)
    counts = np.bincount(values)
    found = np.flatnonzero(counts)
    return found, counts[found]


def _sign_lines(classes, size: int, percent: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity = classes.value
        for batch in text_slices(batches, 2):
            data, offsets = text_bytes(batch.column(2))
            starts = np.union1d(offsets[:-1], np.flatnonzero(data == 10) + 1)
            doc = np.searchsorted(offsets, starts, side="right") - 1
            line = np.arange(len(starts)) - np.searchsorted(starts, offsets[doc])
            words, first = word_hashes(data, np.append(starts, len(data)))
            used = np.flatnonzero(np.diff(first))
            count, whole = np.diff(first)[used], np.zeros(len(used), np.uint64)
            for k in range(1, size):
                whole[count == k] = shingle_hashes(words, k)[first[used[count == k]]]
            # The runs of words inside a line, grouped by line; rare ones first, then by hash.
            owner, tokens = _line_runs(words, np.append(first[used], len(words)), size)
            order = _by_line(owner, rarity[(tokens >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)], tokens)
            owner, tokens = owner[order], tokens[order]
            new = np.ones(len(owner), bool)
            new[1:] = (owner[1:] != owner[:-1]) | (tokens[1:] != tokens[:-1])
            owner, tokens = owner[new], tokens[new]
            n = np.bincount(owner, minlength=len(used))
            begin = np.cumsum(n) - n
            # The digest of a set is two sums of hashes, which don't depend on the order. Only equal lines have the one token of a short line, and the digest finds those.
            digests = np.zeros((len(used), 2), np.uint64)
            for k in range(2):
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(tokens + np.uint64(k + 1)))))
                digests[:, k] = mix(np.where(n > 0, sums[begin + n] - sums[begin], mix(whole + np.uint64(k + 3))) + n.astype(np.uint64))
            reach = np.where(n > 0, n + 1 + (-percent * n // 100), 0)
            prefix = tokens[np.arange(len(tokens)) - begin[owner] < reach[owner]]
            prefix = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(reach))).astype(np.int32), prefix.view(np.int64))
            n, digests = np.maximum(n, 1), pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(used), [None, pa.py_buffer(digests.tobytes())]).cast(pa.binary())
            of_doc = pa.array(doc[used])
            columns = [batch.column(0).take(of_doc), batch.column(1).take(of_doc), pa.array(line[used], pa.int32()), pa.array(n, pa.int64()), digests]
            yield pa.RecordBatch.from_arrays([*columns, prefix], names=["id", "text_key", "line", "n", "digest", "prefix"])

    return sign


def _has_earlier(size: int, percent: int):
    """The rows of a block whose line matches that of an earlier row."""

    def compare(block: pa.Table) -> pa.Table:
        block = block.sort_by([("id", "ascending"), ("line", "ascending"), ("row", "ascending")])
        words, first = word_hashes(*text_bytes(block.column("text").combine_chunks()))
        line, tokens = _line_runs(words, first, size)
        # Hashes also depend on the block, so that lines of different blocks have nothing in common.
        tokens = mix(tokens ^ mix(block.column("block").to_numpy().astype(np.uint64))[line])
        order = np.argsort(tokens, kind="stable")
        line, tokens = line[order], tokens[order]
        other = np.append(True, tokens[1:] != tokens[:-1])
        new = other | np.append(True, line[1:] != line[:-1])
        line, other = line[new], other[new]
        # The lines with a token stand together in their order, so ``before`` counts the earlier ones.
        at = np.arange(len(line))
        begin = np.maximum.accumulate(np.where(other, at, 0))
        before, sizes = at - begin, np.bincount(line, minlength=len(block))
        # A match has at least ``percent`` of a line's tokens, so as many must stand in earlier lines.
        seen = np.bincount(line[before > 0], minlength=len(block))
        at = np.flatnonzero((before > 0) & (100 * seen >= percent * sizes)[line])
        at = at[np.argsort(line[at], kind="stable")]
        # Lines are compared with all earlier ones that share a token, as many lines at a time as have about PAIRS such tokens.
        pairs = np.cumsum(np.bincount(line[at], before[at], len(block)).astype(np.int64))
        cuts = np.searchsorted(line[at], np.flatnonzero(np.diff(pairs // PAIRS)) + 1)
        later = [np.zeros(0, np.int64)]
        for part in np.split(at, cuts):
            if len(part):
                held, count = np.unique(line[part], return_inverse=True), before[part]
                ends = np.cumsum(count)
                earlier = line[np.arange(ends[-1]) + np.repeat(begin[part] - ends + count, count)]
                pair, common = _tally(np.repeat(held[1] * len(block), count) + earlier, len(held[0]) * len(block))
                i, j = held[0][pair // len(block)], pair % len(block)
                later.append(np.unique(i[100 * common >= percent * (sizes[i] + sizes[j] - common)]))
        return block.select(["row", "id", "text_key", "line"]).take(pa.array(np.concatenate(later)))

    return compare


def repeated_lines(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text_key, line): the places, from 0, of the lines of each document that an earlier line matches."""
    size = SHINGLE_WORDS
    texts = python_ready(docs).select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).cast("string").alias("text"))
    classes = docs.sparkSession.sparkContext.broadcast(shingle_classes(texts, size))
    schema = "id bigint, text_key bigint, line int, n bigint, digest binary, prefix array<bigint>"
    lines = stored(texts.mapInArrow(_sign_lines(classes, size, percent), schema).withColumn("row", F.monotonically_increasing_id()), "lines")
    keyed = lines.withColumn("digest_key", F.xxhash64("digest"))
    # Most lines have no copy. They are told apart by a short hash first, so that joins shuffle only the others.
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "line", "text_key", "row")
    twice = stored(keyed.groupBy("digest_key").count().filter("count > 1").select("digest_key"), "frequent-digests")
    heads = likely_in(keyed, twice, "digest_key").groupBy("digest", "digest_key").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies"))
    heads = stored(heads.filter("copies > 1").drop("copies"), "copied-lines")
    marked = mark_likely(keyed.filter(F.size("prefix") > 0).select("row", "n", "prefix", "digest", "digest_key"), F.col("digest_key"), heads, "digest_key")
    later_copies = likely_in(keyed, heads, "digest_key").join(heads.select("digest", "first"), "digest").filter(F.col("row") != F.col("first.row"))
    later_copies = stored(later_copies.select("row", "id", "text_key", "line", "first"), "line-copies")
    rows = marked.filter("not _likely").select("row", "n", "prefix")
    maybe = marked.filter("_likely").select("row", "n", "prefix").join(later_copies.select("row"), "row", "left_anti")
    rows = rows.unionByName(stored(maybe, "first-copies"))
    placed = stored(in_blocks(candidate_groups(rows, percent)).withColumn("row_key", F.xxhash64("row")), "blocks")
    places = likely_in(lines.select("row", "id", "text_key", "line", F.xxhash64("row").alias("row_key")), placed, "row_key").drop("row_key")
    placed = stored(placed.drop("row_key").join(places, "row"), "line-blocks")
    # Each text is split once, and only lines that are likely among the wanted ones are shuffled.
    place_key = F.xxhash64("text_key", "line").alias("place_key")
    split = likely_in(texts, placed).select("id", "text_key", F.posexplode(F.split("text", "\n")).alias("line", "text")).select("*", place_key)
    wanted = placed.select("block", "bin", "row", "line", F.col("id").alias("_id"), "text_key", place_key)
    again = likely_in(split, wanted, "place_key").drop("place_key")
    found = again.join(wanted.drop("place_key"), ["text_key", "line"]).filter(F.col("id").eqNullSafe(F.col("_id"))).select("block", "bin", "row", "id", "text_key", "line", "text")
    later = found.groupBy("bin").applyInArrow(_has_earlier(size, percent), "row bigint, id bigint, text_key bigint, line int")
    later = stored(later.distinct(), "later-lines")
    # A copy goes with its first line, and also where that one stays, unless it is the same place of a repeated row.
    of_later = later.select(F.col("row").alias("first_row"), F.lit(True).alias("later"))
    elsewhere = ~(F.col("id").eqNullSafe(F.col("first.id")) & (F.col("line") == F.col("first.line")) & (F.col("text_key") == F.col("first.text_key")))
    gone = later_copies.join(of_later, F.col("first.row") == F.col("first_row"), "left").filter(F.col("later").isNotNull() | elsewhere)
    return gone.select("id", "text_key", "line").unionByName(later.select("id", "text_key", "line"))


def drop_repeated_lines(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, the text without repeated lines, and n_removed, their number.

    Blank lines always stay. Null texts stay null. Null ids come last. Rows that repeat an id and a text are treated alike.
    """
    removed = repeated_lines(docs, percent, id_col, text_col).groupBy(F.col("id").alias("_id"), F.col("text_key").alias("_key")).agg(F.collect_set("line").alias("gone"))
    removed = stored(removed, "removed-lines")
    own = docs.select(F.col(id_col).cast("bigint").alias(id_col), F.col(text_col).cast("string").alias("text"))
    # Only texts that are likely to lose a line are shuffled.
    marked = mark_likely(own, F.xxhash64("text"), removed, "_key")
    whole = marked.filter("not _likely").select(id_col, "text", F.lit(0).alias("n_removed"))
    maybe = marked.filter("_likely").drop("_likely")
    joined = maybe.join(removed, maybe[id_col].eqNullSafe(F.col("_id")) & (F.xxhash64(maybe["text"]) == F.col("_key")), "left")
    # ``parts`` is a column of its own, used twice below, so that a text is split once and not for each line that stays.
    split = joined.select(id_col, "text", "gone", F.when(F.col("gone").isNotNull(), F.split("text", "\n", -1)).alias("parts"))
    left = F.transform(F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), "gone"), lambda i: F.get("parts", i))
    cut = split.select(
        id_col,
        F.when(F.col("gone").isNull() | F.col("text").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"),
    )
    return whole.unionByName(cut)
