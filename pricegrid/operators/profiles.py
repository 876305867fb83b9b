"""Retailer profiles: the per-source switches of the pipeline, stored as data.

The profile table has one row per retailer. When it is small (checked, not
assumed) its values are compiled into literal map lookups, so attaching a
profile to billions of cards costs no join and no shuffle. A larger table
falls back to an ordinary join that the optimizer plans on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROFILE_FIELDS = (
    "source_label",
    "code_prefix",
    "derives_discount",
    "imputes_unit",
    "has_unit_label",
    "note_rule",
    "origin_url",
    "category_url",
    "run_order",
)

# Profiles are compiled into the plan only up to this many retailers.
MAX_INLINE_PROFILES = 10_000


def _lookup(rows, key_field: str, value_field: str, key: Column) -> Column:
    pairs = []
    for r in rows:
        if r[key_field] is None:
            continue
        pairs += [F.lit(r[key_field]), F.lit(r[value_field])]
    if not pairs:
        return F.lit(None)
    return F.try_element_at(F.create_map(*pairs), key)


def with_profiles(df: DataFrame, retailers: DataFrame, key: str = "source_id", by: str = "source_id", prefix: str = "r_") -> DataFrame:
    """Add ``r_<field>`` profile columns and ``r_known`` to ``df``, matching ``df[key]`` to ``retailers[by]``."""
    cols = [by] + [f for f in PROFILE_FIELDS if f != by]
    if by != "source_id":
        cols.append("source_id")
    rows = retailers.select(*cols).limit(MAX_INLINE_PROFILES + 1).collect()
    if len(rows) <= MAX_INLINE_PROFILES:
        k = F.col(key)
        out = df
        for f in set(PROFILE_FIELDS) | {"source_id"}:
            if f == by:
                continue
            out = out.withColumn(prefix + f, _lookup(rows, by, f, k))
        known = {r[by] for r in rows if r[by] is not None}
        return out.withColumn(prefix + "known", k.isin(list(known)) if known else F.lit(False))
    right = retailers.select(
        F.col(by).alias("__profile_key"),
        *[F.col(f).alias(prefix + f) for f in set(PROFILE_FIELDS) | {"source_id"} if f != by],
        F.lit(True).alias(prefix + "known"),
    ).dropDuplicates(["__profile_key"])
    out = df.join(right, F.col(key) == F.col("__profile_key"), "left").drop("__profile_key")
    return out.withColumn(prefix + "known", F.coalesce(F.col(prefix + "known"), F.lit(False)))


def drop_profiles(df: DataFrame, prefix: str = "r_") -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(prefix)])
