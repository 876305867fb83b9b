"""Stored tables that are replaced as a whole, atomically.

A table is a folder of versions ``v-<millis>-<id>``. A version becomes visible
when its write has committed (Spark writes the ``_SUCCESS`` marker last), and
readers take the newest visible one, so they see the old table or the new one
and a stopped write leaves no trace. One job at a time may write a table.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from pricegrid.sinks import fs


def current(spark: SparkSession, table: str) -> str | None:
    """The folder of the newest committed version, or None before the first."""
    names = sorted((n for n in fs.list_names(spark, table, dirs_only=True) if n.startswith("v-")), reverse=True)
    committed = (os.path.join(table, n) for n in names if fs.exists(spark, os.path.join(table, n, "_SUCCESS")))
    return next(committed, None)


def write(df: DataFrame, table: str, *partition_by: str) -> str:
    """Write ``df`` as the newest version of ``table``; returns the version's folder."""
    version = os.path.join(table, f"v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}")
    df.write.partitionBy(*partition_by).parquet(version)
    return version


def read(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest version of ``table``, or None before the first."""
    version = current(spark, table)
    return None if version is None else spark.read.parquet(version)
