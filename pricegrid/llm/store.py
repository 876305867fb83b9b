"""Intermediate tables in the shared folder, and joining decisions back to documents."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrid.operators.extract import ship_package
from pricegrid.session import checkpoint_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """The name of a fresh folder under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Cuts lineage the way a checkpoint does (a lost executor costs nothing that
    was written), and later steps can still prune columns.
    """
    spark = df.sparkSession
    path = new_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def python_ready(df: DataFrame) -> DataFrame:
    """``df``, after making this package importable in the workers of a local session."""
    ship_package(df.sparkSession)
    return df


def mark_likely(rows: DataFrame, key: Column, wanted: DataFrame, wanted_key: str) -> DataFrame:
    """``rows`` with a column ``_likely``: true where ``wanted`` has the hash ``key``, and seldom elsewhere.

    The wanted keys are marked in a bitmap of fixed size (8 MB), which is what
    gets broadcast, so that a join that follows shuffles few rows.
    """
    slot = lambda value: F.pmod(value, F.lit(1 << 26))
    bits = wanted.groupBy(F.bitmap_bucket_number(slot(F.col(wanted_key))).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot(F.col(wanted_key)))).alias("_bits")
    )
    # As 64-bit numbers, made once for each bitmap, the bits can be tested without making a string for each row.
    number = lambda i: F.conv(F.hex(F.substring("_bits", i * 8 + 1, F.lit(8))), 16, -10).cast("bigint")
    bits = bits.select("_bucket", F.transform(F.sequence(F.lit(0), F.lit(511)), number).alias("_numbers"))
    position = F.bitmap_bit_position(F.col("_slot")).cast("int")
    found = F.getbit(F.get("_numbers", F.shiftright(position, 6)), position.bitwiseAND(63).bitwiseXOR(56))  # the first byte is the highest
    placed = rows.withColumn("_slot", slot(key)).withColumn("_bucket", F.bitmap_bucket_number("_slot")).join(F.broadcast(bits), "_bucket", "left")
    return placed.select(*rows.columns, F.coalesce(found == 1, F.lit(False)).alias("_likely"))


def keep_decided(docs: DataFrame, decisions: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``decisions`` keeps, with all their columns.

    ``decisions`` has one row per row of ``docs``: the id, ``text_key``
    (``xxhash64`` of the text) and ``kept``. The join looks for dropped rows,
    which are the fewer ones, and shuffles only texts that are likely among them. Rows that repeat another one's id and text can't
    be told apart by a decision; such a row stays once. Null ids and texts are
    ordinary values here.
    """
    each = decisions.groupBy(F.col(id_col).alias("_id"), F.col("text_key").alias("_key")).agg(
        F.max("kept").alias("_kept"), F.count(F.lit(1)).alias("_n")
    )
    each = stored(each.filter(~F.col("_kept") | (F.col("_n") > 1)), "dropped")
    same = docs[id_col].eqNullSafe(F.col("_id")) & (F.xxhash64(docs[text_col]) == F.col("_key"))
    marked = mark_likely(docs, F.xxhash64(docs[text_col]), each, "_key")
    maybe = marked.filter("_likely").drop("_likely")
    unlike = maybe[id_col].eqNullSafe(F.col("_id")) & (F.xxhash64(maybe[text_col]) == F.col("_key"))
    once = marked.filter("not _likely").drop("_likely").unionByName(maybe.join(each, unlike, "left_anti"))
    repeated = each.filter("_kept")
    if repeated.isEmpty():
        return once
    return once.unionByName(docs.join(repeated, same, "left_semi").dropDuplicates([id_col, text_col]))
