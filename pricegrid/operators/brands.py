"""Brand tagging from an ordered rule table.

A rule is (priority, pattern, match, brand): ``contains`` matches when the
lowercased title holds the pattern, ``prefix`` when it starts with it. The
first matching rule in ascending priority decides. A rule table of checked,
modest size is compiled into one CASE expression, evaluated per row with no
shuffle. A very large table is matched exactly by a join of title substrings
against patterns instead, so no size limit is silently imposed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricegrid.functions.text import lowered

MAX_INLINE_RULES = 2_000


def _rules_rows(rules: DataFrame):
    rows = (
        rules.select("priority", "pattern", "match", "brand")
        .orderBy("priority")
        .limit(MAX_INLINE_RULES + 1)
        .collect()
    )
    return rows if len(rows) <= MAX_INLINE_RULES else None


def _matches(t: Column, pattern: str, match: str) -> Column:
    if match == "prefix":
        return t.startswith(pattern)
    return t.contains(pattern)


def deciding_rule_expression(rows, title) -> Column:
    """Priority of the first rule that matches the title, NULL if none."""
    t = lowered(title)
    expr = None
    for r in rows:
        if r.pattern is None or r.priority is None:
            continue
        cond = _matches(t, r.pattern, r.match)
        expr = F.when(cond, F.lit(r.priority)) if expr is None else expr.when(cond, F.lit(r.priority))
    return F.lit(None).cast("int") if expr is None else expr


def brand_expression(rows, title) -> Column:
    """Brand of the first matching rule, '' if none."""
    t = lowered(title)
    expr = None
    for r in rows:
        if r.pattern is None or r.priority is None:
            continue
        cond = _matches(t, r.pattern, r.match)
        brand = F.lit(r.brand if r.brand is not None else "")
        expr = F.when(cond, brand) if expr is None else expr.when(cond, brand)
    return F.lit("") if expr is None else expr.otherwise(F.lit(""))


def _rule_hits_by_join(df: DataFrame, rules: DataFrame, title: str, row_key: str) -> DataFrame:
    """Exact first-matching rule per row for rule tables too big to inline:
    every title substring of a pattern length is joined to the patterns."""
    lengths = sorted({r[0] for r in rules.select(F.length("pattern")).distinct().collect() if r[0] is not None})
    t = lowered(title)
    # One parameter only: ``transform`` would pass the position as a second one.
    piece = lambda n: lambda p: F.struct(F.substring("__t", p, F.lit(n)).alias("sub"), (p == 1).alias("first"))
    subs = df.select(F.col(row_key).alias("__k"), t.alias("__t")).select(
        "__k",
        F.explode(
            F.flatten(
                F.array(
                    *[
                        F.transform(
                            F.sequence(F.lit(1), F.greatest(F.length("__t") - F.lit(n) + 1, F.lit(1))),
                            piece(n),
                        )
                        for n in lengths
                    ]
                )
            )
        ).alias("s"),
    )
    r = rules.select("priority", "pattern", "match", "brand")
    hits = subs.join(
        r, (F.col("s.sub") == F.col("pattern")) & ((F.col("match") != "prefix") | F.col("s.first")), "inner"
    )
    first = hits.groupBy("__k").agg(F.min("priority").alias("__rule"))
    return first.join(r.select(F.col("priority").alias("__rule"), F.col("brand").alias("__brand")), "__rule")


def tag_brands(df: DataFrame, rules: DataFrame, title: str = "name", out: str = "brand", rule_out: str | None = None, row_key: str = "card_id") -> DataFrame:
    """Add the canonical brand (and optionally the deciding rule's priority) for each row."""
    rows = _rules_rows(rules)
    if rows is not None:
        out_df = df.withColumn(out, brand_expression(rows, title))
        if rule_out:
            out_df = out_df.withColumn(rule_out, deciding_rule_expression(rows, title))
        return out_df
    decided = _rule_hits_by_join(df, rules, title, row_key)
    joined = df.join(decided.withColumnRenamed("__k", row_key), row_key, "left").select(*df.columns, "__rule", "__brand")
    joined = joined.withColumn(out, F.coalesce(F.col("__brand"), F.lit("")))
    if rule_out:
        joined = joined.withColumn(rule_out, F.col("__rule"))
    return joined.drop("__rule", "__brand")
