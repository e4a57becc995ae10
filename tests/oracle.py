"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

INPUT_TABLES = ["activity_lines", "checkout_log", "catalog_items", "ils_holds", "hold_history", "item_type_groups", "job_requests"]


def duck(data_dir: str, tables=INPUT_TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _cell(v):
    if v is None:
        return "<null>"
    if isinstance(v, float):
        return "<null>" if math.isnan(v) else f"{v:.9g}"
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(_cell(x) for x in v) + "]"
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=dt.timezone.utc) if v.tzinfo is None else v.astimezone(dt.timezone.utc)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def differences(spark_df, con, sql: str, limit: int = 5) -> list[str]:
    """Empty when both sides hold the same multiset of rows (floats to 9 digits)."""
    columns = spark_df.columns
    left = Counter(tuple(_cell(r[c]) for c in columns) for r in spark_df.collect())
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    missing = [c for c in columns if c not in names]
    if missing:
        return [f"SQL lacks columns {missing}"]
    pos = [names.index(c) for c in columns]
    right = Counter(tuple(_cell(row[i]) for i in pos) for row in cur.fetchall())
    if left == right:
        return []
    only_l = list((left - right).items())[:limit]
    only_r = list((right - left).items())[:limit]
    return [f"rows {sum(left.values())} vs {sum(right.values())}", f"spark only: {only_l}", f"sql only: {only_r}"]
