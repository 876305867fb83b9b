"""Keeping work spread over the cluster's cores.

Both helpers add a round-robin shuffle only when a DataFrame is narrower than
the cluster (a few large input files, or a small table that adaptive
execution packed into one partition); a wide table is left as it is, so at
scale they cost nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def _cores(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def spread_if_narrow(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cores when the plan yields fewer partitions than cores."""
    cores = _cores(df)
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def checkpoint(df: DataFrame) -> DataFrame:
    """A reliable checkpoint (in the shared checkpoint folder) whose rows are spread over the cores.

    Work that follows a checkpoint of a small table (a self-join, per-row
    regex work) would otherwise run in as many tasks as the table ended up
    with partitions, often one.
    """
    saved = df.checkpoint(eager=True)
    if saved.rdd.getNumPartitions() < _cores(saved):
        return saved.repartition(_cores(saved))
    return saved
