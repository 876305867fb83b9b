"""From raw documents to packed training sequences.

Each stage works on all that the stage before it kept. Stages are functions of
(spark, docs, root): ``docs`` is the previous stage's output, ``root`` the folder
of the stored tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricegrid.llm.exact_dedup import drop_exact_copies
from pricegrid.llm.packing import pack_documents
from pricegrid.llm.quality import drop_low_quality
from pricegrid.llm.queries import tokenizer_file
from pricegrid.llm.shingle_join import drop_near_copies
from pricegrid.llm.store import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier, trained on the stored labels, doesn't reject."""
    return drop_low_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))


def drop_equal_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def drop_similar_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group that links of at least 0.8 Jaccard similarity on five-word shingles join."""
    return drop_near_copies(docs, shingle=5, percent=80)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, in pieces placed in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_equal_texts),
    ("near-duplicate join", drop_similar_texts),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the stored documents; each stage's output is written before the next one reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
