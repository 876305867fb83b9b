"""Skew-safe top-k per group.

A plain window over a group puts the whole group in one task; with one hot
group holding a third of the rows that task becomes the job. Here each group
is first cut into salted slices ranked in parallel, and only the k best rows
of each slice (at most k x slices per group) meet in the final window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    k: int,
    rank_col: str = "rank",
    salt_cols: list[str] | None = None,
    slices: int = 32,
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties broken by ``order`` itself).

    ``salt_cols`` spread one group over ``slices`` partial rankings; give
    columns that vary within a group (by default every column).
    """
    salt_cols = salt_cols or df.columns
    salted = df.withColumn("__slice", F.pmod(F.xxhash64(*salt_cols), F.lit(slices)))
    local = Window.partitionBy(*group_cols, "__slice").orderBy(*order)
    partial = salted.withColumn("__r", F.row_number().over(local)).filter(F.col("__r") <= k).drop("__r", "__slice")
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return partial.withColumn(rank_col, F.row_number().over(final)).filter(F.col(rank_col) <= k)
