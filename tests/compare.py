"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

STORE_TABLES = (
    "offers", "feed_lines", "feed_uploads", "merchants", "colour_mappings",
    "colour_edits", "feed_filters", "feed_supplements", "part",
)


def duckdb_rows(store: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in STORE_TABLES:
        path = os.path.join(store, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, store: str, sql: str, limit: int = 5) -> str | None:
    """None when both give the same columns and rows, else a short description."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(store, sql)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    a, b = as_multiset(s_rows), as_multiset(d_rows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return (
        f"rows differ: spark {sum(a.values())} sql {sum(b.values())}\n"
        f"only in spark: {only_s}\nonly in sql: {only_d}"
    )
