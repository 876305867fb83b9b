"""Near-duplicate documents by an exact Jaccard self-join on word shingles.

Documents link when the Jaccard similarity of their shingle sets reaches a
threshold. The join is a grouped prefix join:

1. Shingles get one global order, rare ones first (a sketch of fixed size counts
   them; any order gives the same links, a good one gives fewer candidates).
   Within a short prefix of that order, two linked sets have two shingles in
   common that follow each other in both. A single common shingle is often
   chance, and ever more often in a growing corpus; a common pair seldom is.
2. Sets whose prefix pairs agree, apart from pairs that no other prefix has, and
   that have the same size form one group. Groups with a pair in common, of sizes
   that allow the threshold, are joined through the first of them: so joined
   rows grow with the groups, not with their square.
3. The joined groups are expanded, and their members' whole sets, made from
   the texts again, are compared exactly.

Equal sets are collapsed first, so copies cost one row each. Members to verify
meet in blocks of bounded size; a large cluster is cut into chunks of which each
two meet. A block returns one label per document, never pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrid.llm.clusters import component_roots
from pricegrid.llm.store import keep_decided, mark_likely, python_ready, stored
from pricegrid.llm.word_hashes import mix, shingle_hashes, shingle_sets, text_bytes, text_slices, word_hashes

SKETCH_BITS = 22  # counters of the shingle counts: 4 MB, whatever the input
SEGMENTS = 64
CHUNK_SHINGLES = 4_000_000  # set elements of a chunk that one task holds at a time, twice
BIN_SHINGLES = 250_000  # small blocks are compared together, about so many set elements at a time


def _count_shingles(size: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in text_slices(batches, 0):
            words, first = word_hashes(*text_bytes(batch.column(0)))
            if len(words) >= size:
                slots = (shingle_hashes(words, size) >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)
                counts += np.bincount(slots, minlength=len(counts))
        if counts.any():
            parts = np.minimum(counts, 255).astype(np.uint8).reshape(SEGMENTS, -1)
            yield pa.record_batch({"segment": pa.array(range(SEGMENTS), pa.int32()), "counts": pa.array([p.tobytes() for p in parts], pa.binary())})

    return count


def _add_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for segment, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            part = np.frombuffer(counts.as_buffer(), np.uint8)
            sums[segment] = sums.get(segment, 0) + part.astype(np.uint32)
    for segment, counts in sums.items():
        yield pa.record_batch({"segment": pa.array([segment], pa.int32()), "counts": pa.array([counts.tobytes()], pa.binary())})


def shingle_classes(docs: DataFrame, size: int, text_col: str = "text") -> np.ndarray:
    """A frequency class for each hash slot: 0 unless its shingles are clearly more frequent than most."""
    schema = "segment int, counts binary"
    parts = docs.select(text_col).mapInArrow(_count_shingles(size), schema).repartition("segment").mapInArrow(_add_segments, schema)
    counts = np.zeros((SEGMENTS, (1 << SKETCH_BITS) // SEGMENTS), np.uint32)
    for row in parts.collect():  # a table of fixed size
        counts[row.segment] = np.frombuffer(row.counts, np.uint32)
    # Rare shingles fill a slot to about the mean; what is above that by more than chance is one shingle's own count.
    excess = (counts.reshape(-1) - counts.mean()) / (1 + 3 * np.sqrt(counts.mean()))
    return np.ceil(np.log2(np.maximum(excess, 1))).astype(np.uint8)


def prefix_pairs(shingles: np.ndarray, percent: int) -> np.ndarray:
    """One hash for each two neighbours in the prefix of a set of ordered ``shingles``.

    Of two linked sets A and B, one has its whole prefix within the other's reach. If a of its shingles there are not
    common, and b of the other set's, then at most a + b of the places between common shingles are broken.
    2a + b is at most 2 (1 - threshold) |A|, so a prefix of two more shingles leaves a place that isn't.
    """
    prefix = shingles[: 2 * (100 - percent) * len(shingles) // 100 + 2]
    return mix(prefix[:-1] * np.uint64(0xD6E8FEB86659FD93) + prefix[1:])


def _signatures(classes, size: int, percent: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity = classes.value
        for batch in text_slices(batches, 3):
            n, digests, prefixes = [], [], []
            for s in shingle_sets(batch.column(3), size):
                n.append(len(s))
                digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                order = np.argsort(rarity[(s >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)], kind="stable")
                prefixes.append(prefix_pairs(s[order], percent))
            ends = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
            values = np.concatenate([*prefixes, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(n, pa.int64()), pa.array(digests, pa.binary()), pa.ListArray.from_arrays(ends, values)],
                names=["row", "id", "text_key", "n", "digest", "prefix"],
            )

    return sign


def own_tokens(sets: list[np.ndarray], clusters: np.ndarray) -> list[np.ndarray]:
    """The sets with hashes that also depend on the cluster, so that sets of different clusters have nothing in common."""
    return [mix(s ^ c) for s, c in zip(sets, mix(clusters.astype(np.uint64)), strict=True)]


def link_sets(sets: list[np.ndarray], clusters: np.ndarray, percent: int) -> np.ndarray:
    """For each set the least position of a set of its cluster that it reaches by links (100 * common >= percent * union)."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, df = np.unique(np.concatenate(own_tokens(sets, clusters)), return_inverse=True, return_counts=True)
    holders = owner[np.argsort(token, kind="stable")]
    ends = np.cumsum(df)
    first = np.concatenate(([0], np.cumsum(sizes)))
    _, cluster, left = np.unique(clusters, return_inverse=True, return_counts=True)
    label = np.full(len(sets), -1)
    for seed in range(len(sets)):
        if label[seed] >= 0:
            continue
        label[seed], reached = seed, [seed]
        left[cluster[seed]] -= 1
        while reached and left[cluster[seed]]:
            i = reached.pop()
            tokens = token[first[i] : first[i + 1]]
            tokens = tokens[df[tokens] > 1]
            if not len(tokens):
                continue
            common = np.bincount(np.concatenate([holders[ends[t] - df[t] : ends[t]] for t in tokens]), minlength=len(sets))
            new = np.flatnonzero((label < 0) & (common > 0) & (100 * common >= percent * (sizes[i] + sizes - common)))
            label[new] = seed
            left[cluster[seed]] -= len(new)
            reached.extend(new.tolist())
    return label


def _verify(size: int, percent: int):
    def verify(block: pa.Table) -> pa.Table:
        block = block.sort_by("row")
        sets = list(shingle_sets(block.column("text").combine_chunks(), size))
        # A row can be in several blocks of a cut cluster that meet here; each of those is a cluster of its own.
        label = link_sets(sets, block.column("block").to_numpy(), percent)
        rows = block.column("row").to_numpy()
        return pa.table({"cluster": block.column("cluster"), "row": rows, "root": rows[label]})

    return verify


def likely_in(rows: DataFrame, wanted: DataFrame, key: str = "text_key") -> DataFrame:
    """``rows`` without most of those whose hash ``key`` ``wanted`` lacks."""
    return mark_likely(rows, F.col(key), wanted, key).filter("_likely").drop("_likely")


def candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """(row, n, cluster) of the sets that may have a link; sets of different clusters have none."""
    tokens = sets.select("row", "n", F.posexplode("prefix").alias("at", "token"))
    shared = stored(tokens.groupBy("token").count().filter("count > 1").select("token"), "shared-pairs")
    members = likely_in(tokens, shared, "token").join(shared, "token", "left_semi").groupBy("row", "n")
    members = members.agg(F.sort_array(F.collect_list(F.struct("at", "token")))["token"].alias("tokens"))
    key = (F.xxhash64("n", "tokens").alias("k1"), F.xxhash64(F.lit(1), "n", "tokens").alias("k2"))
    members = stored(members.select("*", *key), "prefixes")
    groups = members.groupBy("k1", "k2").agg(F.min("row").alias("g"), F.count(F.lit(1)).alias("members"))
    groups = stored(groups, "prefix-groups")
    # Sizes of linked sets differ by one class at most, so a group stands under its own class and the next.
    # It is paired with the first group there only: that still joins all groups that may link.
    heads = members.join(groups.select(F.col("g").alias("row"), "g"), "row")
    size = F.floor(F.log("n") / (1e-9 + 1.0001 * math.log(100 / percent)))
    held = heads.select("g", F.explode(F.array(size, size + 1)).alias("size"), "tokens").select("g", "size", F.explode("tokens").alias("token"))
    first = held.groupBy("token", "size").agg(F.min("g").alias("h"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    pairs = held.join(first, ["token", "size"]).select("g", "h").distinct()
    edges = stored(pairs.unionByName(groups.filter("members > 1").select("g", F.col("g").alias("h"))), "group-pairs")
    clusters = component_roots(edges.select(F.col("g").alias("a"), F.col("h").alias("b"))).select(F.col("node").alias("g"), F.col("root").alias("cluster"))
    return members.select("row", "n", "k1", "k2").join(groups.join(clusters, "g").select("k1", "k2", "cluster"), ["k1", "k2"]).select("row", "n", "cluster")


def in_blocks(candidates: DataFrame) -> DataFrame:
    """(cluster, row, chunks, block, bin): the blocks that each row takes part in, so that each two rows of a cluster meet.

    A cluster small enough is one block; a larger one is cut into chunks, and a
    block holds two of them. Blocks of the same ``bin`` are compared by one call.
    """
    candidates = stored(candidates, "candidates")
    chunks = candidates.groupBy("cluster").agg(F.ceil(F.sum("n") / CHUNK_SHINGLES).cast("int").alias("chunks"))
    placed = candidates.join(chunks, "cluster").withColumn("chunk", F.pmod(F.xxhash64("row"), "chunks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    bins = 1 + (candidates.agg(F.sum("n")).first()[0] or 0) // BIN_SHINGLES
    block = F.xxhash64("cluster", F.least("chunk", "other"), F.greatest("chunk", "other"))
    return placed.select("cluster", "row", "chunks", block.alias("block"), F.pmod(block, F.lit(bins)).alias("bin"))


def join_similar(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, n_shingles, component_id, kept and text_key.

    Two documents link when 100 * |common shingles| >= ``percent`` * |all their
    shingles|; ``component_id`` is the least id that links reach, and that
    document is ``kept``. A text with fewer words than a shingle is one shingle;
    null and blank texts have none and stay alone. A null id comes after all
    others and makes a null component only where no other is in it. Of rows
    that repeat an id and a text one is kept.
    """
    spark = docs.sparkSession
    texts = python_ready(docs).select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    classes = spark.sparkContext.broadcast(shingle_classes(texts, shingle))
    signed = stored(
        texts.select(F.monotonically_increasing_id().alias("row"), "id", "text_key", "text").mapInArrow(
            _signatures(classes, shingle, percent), "row bigint, id bigint, text_key bigint, n bigint, digest binary, prefix array<bigint>"
        ),
        "signatures",
    )
    least = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first")
    heads = stored(signed.filter("n > 0").groupBy("digest").agg(least).select("digest", "first"), "distinct-sets")
    # Copies are fewer than distinct sets, so they are what the join looks for.
    copies = signed.select("row", "digest").join(heads, "digest").filter(F.col("row") != F.col("first.row")).select("row")
    sets = signed.filter("n > 0").join(stored(copies, "equal-sets"), "row", "left_anti")

    placed = stored(in_blocks(candidate_groups(sets, percent)).join(signed.select("row", "id", "text_key"), "row"), "blocks")
    to_read = placed.select("cluster", "row", "block", "bin", F.col("id").alias("_id"), F.col("text_key").alias("_key"))
    again = likely_in(texts, placed)
    linked = stored(
        again.join(to_read, again["id"].eqNullSafe(F.col("_id")) & (again["text_key"] == F.col("_key")))
        .select("cluster", "block", "bin", "row", "text")
        .groupBy("bin")
        .applyInArrow(_verify(shingle, percent), "cluster bigint, row bigint, root bigint"),
        "links",
    )
    # Chunks of one cluster agree on a label through the documents that they share.
    cut = placed.filter("chunks > 1").select("cluster").distinct()
    whole = linked.join(cut, "cluster", "left_anti").select("row", "root")
    if not cut.isEmpty():
        parts = linked.join(cut, "cluster", "left_semi").select("row", "root")
        parts = component_roots(parts.select(F.col("row").alias("a"), F.col("root").alias("b")))
        whole = whole.unionByName(parts.select(F.col("node").alias("row"), "root"))
    roots = heads.join(whole.distinct(), F.col("first.row") == F.col("row"), "left").select("digest", "first", F.coalesce("root", "first.row").alias("root"))
    roots = stored(roots, "roots")
    keep = roots.groupBy("root").agg(F.min("first").alias("keep"))
    component = stored(roots.join(keep, "root").select("digest", "keep"), "components")
    return signed.drop("prefix").join(component, "digest", "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(F.col("keep").isNull(), F.col("id")).otherwise(F.col("keep.id")).alias("component_id"),
        F.coalesce(F.col("row") == F.col("keep.row"), F.lit(True)).alias("kept"),
        "text_key",
    )


def drop_near_copies(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates."""
    return keep_decided(docs, join_similar(docs, shingle, percent, id_col, text_col), id_col, text_col)
