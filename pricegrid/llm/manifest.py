"""Merkle manifest of a document table: one root digest, and a proof for every document.

Each group of documents (a language, say) is a tree whose leaves are the
documents' digests in id order; every 8 consecutive nodes become the digest of
their joined digests until one is left. The groups' roots, in order, form the
same kind of tree.

A node's place is its rank, and the rank's base-8 digits are grouping columns.
Blocks of 4,096 leaves are rolled up by grouping one digit away at a time, each
node nesting its children, so that a block is one row of bounded size whatever
the size of its group. Blocks are the leaves of the next layer. On the way back
each block gets the path above it as one more row of its own group, and nested
transforms and explodes turn it into proofs; nothing is joined to the leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricegrid.llm.store import stored

DIGIT_BITS = 3  # eight children a node
BLOCK_LEVELS = 4
BLOCK_BITS = DIGIT_BITS * BLOCK_LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NO_STEPS = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """The lower-case hex SHA-256 of the parts put together."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*fields: Column) -> Column:
    """One digest of several fields; lengths are written too, so that no two rows of fields read the same."""
    texts = [f.cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def ranked(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``rank`` within ``tree`` (from 0, in ``order``) and ``n``, the size of the tree.

    Rows are sorted across the cluster, so that a tree of any size is spread
    over many tasks; ranks come from the number of rows that earlier tasks hold.
    """
    placed = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(placed.withColumn("place", F.monotonically_increasing_id()), "ordered-nodes")
    task = F.shiftright("place", 33)
    held = placed.groupBy("tree", task.alias("task")).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("held"))
    tree = Window.partitionBy("tree")
    shift = F.sum("held").over(tree.orderBy("task")) - F.col("held") - F.col("first")
    held = held.select(F.col("tree").alias("_tree"), "task", shift.alias("shift"), F.sum("held").over(tree).alias("n"))
    same = placed["tree"].eqNullSafe(F.col("_tree")) & (task == F.col("task"))
    return placed.join(held, same).select(*rows.columns, "n", (F.col("place") + F.col("shift")).alias("rank"))


def _rolled_up(nodes: DataFrame) -> DataFrame:
    """(tree, n, block, digest, below): each block of ``nodes`` (tree, n, rank, digest, below) as one nested row."""
    digits = [F.shiftright("rank", DIGIT_BITS * k).bitwiseAND((1 << DIGIT_BITS) - 1).cast("int").alias(f"d{k}") for k in range(BLOCK_LEVELS)]
    level = nodes.select("tree", "n", F.shiftright("rank", BLOCK_BITS).alias("block"), *digits, "digest", "below")
    level = level.repartition("tree", "block")
    for k in range(BLOCK_LEVELS):
        higher = [f"d{j}" for j in range(k + 1, BLOCK_LEVELS)]
        children = F.array_sort(F.collect_list(F.struct(f"d{k}", "digest", "below")))
        level = level.groupBy("tree", "n", "block", *higher).agg(children.alias("below"))
        # A tree is finished where one node is left: that node stays as it is.
        joined = F.when(F.col("n") > 1 << DIGIT_BITS * k, digest(F.array_join("below.digest", ""))).otherwise(F.col("below")[0]["digest"])
        level = level.withColumn("digest", joined)
    return level


def _layers(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of ``nodes``, blocks of these blocks and so on, until every tree is one block."""
    layers = []
    while True:
        blocks = stored(_rolled_up(nodes), "tree-blocks")
        layers.append(blocks)
        if blocks.filter("block > 0").isEmpty():
            return layers
        above = F.shiftright(F.col("n") + (1 << BLOCK_BITS) - 1, BLOCK_BITS)
        nodes = blocks.select("tree", above.alias("n"), F.col("block").alias("rank"), "digest", F.col("block").alias("below"))


def _unrolled(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """(tree, below, up) for each node under ``blocks``; ``above`` has (tree, block, up) for each block.

    ``up`` is a struct whose field ``steps`` holds the siblings before and
    after each node from here to the root; the steps inside the block are added.
    """
    both = blocks.select("tree", "block", "n", "below").unionByName(above, allowMissingColumns=True)
    one = lambda c: F.first(c, ignorenulls=True).alias(c)
    nodes = both.groupBy("tree", "block").agg(one("n"), one("below"), one("up"))
    for k in reversed(range(BLOCK_LEVELS)):
        nodes = nodes.select("tree", "n", "up", F.col("below.digest").alias("run"), F.posexplode("below").alias("at", "node"))
        side = lambda start, length: F.array_join(F.slice("run", start, length), "")
        step = F.struct(side(1, F.col("at")).alias("before"), side(F.col("at") + 2, F.lit(1 << DIGIT_BITS)).alias("after"))
        steps = F.when(F.col("n") > 1 << DIGIT_BITS * k, F.concat(F.array(step), "up.steps")).otherwise(F.col("up.steps"))
        nodes = nodes.select("tree", "n", F.col("node.below").alias("below"), F.col("up").withField("steps", steps).alias("up"))
    return nodes.select("tree", "below", "up")


def _down(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """(tree, below, up) for each leaf of ``layers``, given (tree, block, up) for the single top block of each tree."""
    for blocks in reversed(layers[1:]):
        above = _unrolled(blocks, above).select("tree", F.col("below").alias("block"), "up")
    return _unrolled(layers[0], above)


def prove_documents(docs: DataFrame, received: str = "text", fields: tuple[str, ...] = FIELDS, group: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, leaf, subroot, root, proof_sha256, folded_root and verified.

    ``leaf`` digests ``fields``, ``subroot`` all leaves of the row's ``group``
    and ``root`` all subroots. The column ``received`` holds the text as it was
    delivered: ``folded_root`` is the root that this text and the document's
    proof give, and ``verified`` says whether it is the right one.
    ``proof_sha256`` digests the siblings on the way to the root.

    Nulls are values of their own: null fields, a null group (the first) and
    null ids (the first of their group). Rows with equal ids are ordered by their leaves; equal rows are
    separate leaves. An empty table gives no rows.
    """
    leaf = leaf_digest(*[F.col(f) for f in fields])
    unlike = ~F.col(received).eqNullSafe(F.col(text_col))
    again = F.when(unlike, leaf_digest(*[F.col(received if f == text_col else f) for f in fields]))
    leaves = docs.select(F.col(group).cast("string").alias("tree"), F.col(id_col).alias("id"), leaf.alias("digest"), again.alias("received"))
    leaves = ranked(stored(leaves, "leaves"), "id", "digest")
    trees = _layers(leaves.select("tree", "n", "rank", "digest", F.struct("id", "digest", "received").alias("below")))

    subroots = trees[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("group"), "digest")
    top = _layers(ranked(subroots, "group").select("tree", "n", "rank", "digest", F.struct("group", "digest").alias("below")))
    start = F.struct(F.array().cast(NO_STEPS).alias("steps"), F.col("digest").alias("root"))
    groups = _down(top, top[-1].select("tree", "block", start.alias("up")))
    up = F.col("up").withField("subroot", F.col("below.digest"))
    proofs = _down(trees, groups.select(F.col("below.group").alias("tree"), F.lit(0).cast("bigint").alias("block"), up.alias("up")))

    siblings = F.array_join(F.transform("up.steps", lambda s: F.concat(s["before"], s["after"])), "")
    folded = F.aggregate("up.steps", F.coalesce("below.received", "below.digest"), lambda node, s: digest(s["before"], node, s["after"]))
    out = proofs.select(
        F.col("below.id").alias(id_col), F.col("below.digest").alias("leaf"), "up.subroot", "up.root", digest(siblings).alias("proof_sha256"), folded.alias("folded_root")
    )
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))
