"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "flow_runs", "flow_defs", "flow_list", "contact_records", "contact_groups", "contact_fields",
    "msg_records", "roster_sheet", "clinic_list", "processed_contacts", "report_sheets",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in row) for row in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(norm(x) for x in row) for row in cur.fetchall())


def diff(df, con, sql: str, show: int = 3) -> str:
    """'' when the results match as multisets with the same column names, else a report."""
    cols, expected = duck_rows(con, sql)
    got = spark_rows(df)
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        problems.append(f"columns differ: spark={df.columns} sql={cols}")
    if got != expected:
        missing = list((expected - got).elements())[:show]
        extra = list((got - expected).elements())[:show]
        problems.append(f"rows: spark={sum(got.values())} sql={sum(expected.values())}\n"
                        f"  only in sql: {str(missing)[:1500]}\n  only in spark: {str(extra)[:1500]}")
    return "\n".join(problems)
