"""Connected components of dense graphs by contraction."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricegrid.llm.store import stored


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): nodes have the same root when edges connect them.

    Each round merges every node into the neighbour that a hash, new in each
    round, puts first, and keeps the distinct edges between what is left. A
    dense cluster shrinks to one node in a round or two, a chain by a constant
    factor a round.
    """
    roots = None
    edges = edges.select("a", "b")
    for turn in count():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).unionByName(edges.select("a", F.col("a").alias("b")))
        both = both.unionByName(edges.select(F.col("b").alias("a"), "b"))
        first = both.groupBy("a").agg(F.min(F.struct(F.xxhash64("b", F.lit(turn)), "b")).alias("first"))
        merged = stored(first.select(F.col("a").alias("node"), F.col("first.b").alias("into")), "merged-nodes")
        if roots is None:
            roots = merged.select("node", F.col("into").alias("root"))
        else:
            step = merged.select(F.col("node").alias("root"), "into")
            roots = roots.join(step, "root", "left").select("node", F.coalesce("into", "root").alias("root"))
        side = lambda name: merged.select(F.col("node").alias(name), F.col("into").alias(f"{name}_into"))
        edges = edges.join(side("a"), "a").join(side("b"), "b").filter("a_into != b_into")
        edges = stored(edges.select(F.least("a_into", "b_into").alias("a"), F.greatest("a_into", "b_into").alias("b")).distinct(), "merged-edges")
        if edges.isEmpty():
            return stored(roots, "roots")
