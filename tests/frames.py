"""Helpers for comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TOPIC_TABLES = [
    "user_orders", "profile_changes", "discount_changes", "payment_events", "text_lines",
    "order_notes", "paid_notes", "member_changes", "person_changes", "activity_events",
    "factor_inputs", "order_lines",
]


def duck_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TOPIC_TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and hasattr(v, "timestamp"):
        return round(v.replace(tzinfo=None).timestamp() if v.tzinfo is None else v.timestamp(), 3)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(r) for r in df.collect()]


def diff(spark_df, base: str, sql: str, limit: int = 5) -> str:
    """Empty string when equal as multisets (floats to 6 places), else a description."""
    scols, srows = spark_rows(spark_df)
    dcols, drows = duck_rows(base, sql)
    if scols != dcols:
        return f"columns differ: {scols} vs {dcols}"
    a = Counter(tuple(_norm(x) for x in r) for r in srows)
    b = Counter(tuple(_norm(x) for x in r) for r in drows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"spark {sum(a.values())} rows, sql {sum(b.values())} rows\n"
        f"only spark: {only_a}\nonly sql: {only_b}"
    )
