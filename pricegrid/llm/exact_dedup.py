"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table with one row per distinct text seen so far,
bucketed and sorted by digest. A new batch is reduced to its distinct digests,
those are anti-joined with the index by a sort-merge join that reads the
index's buckets in place (only the batch is shuffled), and what is left is
appended. Adding the same batch again changes nothing, so a job that failed
after the append can simply run again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrid.llm.store import keep_decided, new_folder, stored
from pricegrid.sinks import versions

COLUMNS = "digest binary, keep_id bigint"
BLANKS = r"[\x20\x09-\x0D]"


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(row, id, digest, n_chars, text_key) per row; texts that differ only in ASCII white space have equal digests."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).cast("bigint").alias("id"),
        F.unhex(F.sha2(F.regexp_replace(text, BLANKS, "").cast("binary"), 256)).alias("digest"),
        F.length(text).alias("n_chars"),
        F.xxhash64(text_col).alias("text_key"),
    )


class DigestIndex:
    """The digest index stored at ``path``, in ``buckets`` buckets; an index that exists keeps the number it was made with."""

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        made = versions.read(spark, f"{path}-buckets")
        if made is None:
            made = spark.range(buckets, buckets + 1, 1, 1)
            versions.write(made, f"{path}-buckets")
        buckets = made.first()[0]
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        if not spark.catalog.tableExists(self.table):
            spark.sql(
                f"CREATE TABLE {self.table} ({COLUMNS}) USING parquet "
                f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
            )

    def add(self, groups: DataFrame) -> DataFrame:
        """Append the digests of ``groups`` (digest, keep_id; one row per digest) that the index lacks.

        Returns the index rows of every digest in ``groups``: an earlier
        batch's document stays the one that is kept.
        """
        known = self.spark.table(self.table)
        new = groups.select("digest", "keep_id").hint("merge").join(known.select("digest"), "digest", "left_anti")
        # Read the index files directly below: the append must not change what its own input reads.
        new = stored(new, "new-digests")
        (
            new.repartition(self.buckets, "digest")
            .write.format("parquet")
            .bucketBy(self.buckets, "digest")
            .sortBy("digest")
            .mode("append")
            .option("path", self.path)
            .saveAsTable(self.table)
        )
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table).join(groups.select("digest"), "digest", "left_semi")


def dedupe_exact(docs: DataFrame, index: DigestIndex | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, keep_id, group_size, kept, text_sha256 and text_key.

    Of equal texts (ASCII white space aside) the one with the most code
    points stays, then the smallest id; null ids come last. A null text counts as
    empty. Rows that repeat an id and a text are copies of each other: one is
    kept. If ``index`` already holds the text, its document is ``keep_id`` and
    nothing of this batch is kept, unless it is that document. Without an
    index, the batch is compared with itself only.
    """
    spark = docs.sparkSession
    if index is None:
        index = DigestIndex(spark, new_folder(spark, "digest-index"), int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = stored(text_digests(docs, id_col, text_col), "digests")
    groups = rows.groupBy("digest").agg(
        F.min(F.struct((-F.col("n_chars")).alias("n"), F.col("id").isNull().alias("no_id"), "id", "row")).alias("first"),
        F.count(F.lit(1)).alias("group_size"),
    )
    groups = stored(groups.select("digest", F.col("first.id").alias("keep_id"), F.col("first.row").alias("keep_row"), "group_size"), "groups")
    # Written out, so that the join below shuffles both sides and can split a digest that many rows share.
    decided = stored(groups.drop("keep_id").join(index.add(groups), "digest"), "decided")
    return rows.join(decided, "digest").select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        ((F.col("row") == F.col("keep_row")) & F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "text_key",
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without rows whose text another, kept row has."""
    return keep_decided(docs, dedupe_exact(docs, None, id_col, text_col), id_col, text_col)
