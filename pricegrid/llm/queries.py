"""The corpus jobs over stored tables, each a function of (spark, root)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegrid.llm import archive, exact_dedup, line_dedup, packing, page_text, piece_sampling, quality, repeated_text, shingle_join, vector_search


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file() -> str:
    """The word-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.dedupe_exact(_table(spark, root, "documents")).drop("text_key")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    joined = shingle_join.join_similar(_table(spark, root, "documents"), shingle=3, percent=90)
    return joined.select("doc_id", "n_shingles", "component_id", "kept")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is to be of good quality, learned from the labelled ones."""
    return quality.score_quality(_table(spark, root, "documents"), _table(spark, root, "labels")).drop("text_key")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), tokenizer_file(), with_ids=False)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten vectors with the highest inner products for every hundredth vector."""
    return vector_search.top_k(_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages to a web archive, rebuilds their records from it, and measures the payload in each."""
    records = archive.rebuilt_records(spark, archive.write_archive(_table(spark, root, "pages")))
    size = F.octet_length("record") - F.col("head_bytes")
    payload = F.substring("record", F.col("head_bytes") + 1, size)
    return records.select("page_id", size.cast("bigint").alias("payload_bytes"), F.sha2(payload, 256).alias("payload_digest"), "record_type", "refers_to")


def sampled_pieces(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible sampled SentencePiece segmentation of every document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_sampling.encode_sampled(_table(spark, root, "documents"), model)


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of the corpus."""
    return line_dedup.drop_repeated_lines(_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The visible text of every page."""
    return page_text.extract_text(_table(spark, root, "pages"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is left without passages of 100 bytes that the corpus holds before."""
    cut = repeated_text.drop_repeated_text(_table(spark, root, "documents"), length=100)
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
