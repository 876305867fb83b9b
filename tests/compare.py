"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

VIEWS = ("retailers", "brand_rules", "snapshots", "cards", "catalog", "match_labels")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in VIEWS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, (list, tuple)):
        return ("l",) + tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dt.datetime):
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    return ("s", str(v))


def rows_of_spark(df):
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_sql(con, sql: str):
    return sorted(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str, name: str = "") -> None:
    ours = rows_of_spark(df)
    theirs = rows_of_sql(con, sql)
    cols = con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description
    assert [c.lower() for c in df.columns] == [c[0].lower() for c in cols], f"{name}: columns {df.columns} vs {[c[0] for c in cols]}"
    if ours != theirs:
        a, b = set(ours), set(theirs)
        only_ours = sorted(a - b)[:5]
        only_theirs = sorted(b - a)[:5]
        raise AssertionError(f"{name}: {len(ours)} vs {len(theirs)} rows; only ours {only_ours}; only sql {only_theirs}")
