"""Helpers that compare a Spark result with an independently computed one."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from casewise.sources.schemas import TABLES


def _norm(v, digits=6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def normalized(rows, digits=6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in rows), key=repr)


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(spark_df, cols, expected_rows, digits=6):
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = normalized(spark_df.collect(), digits)
    want = normalized(expected_rows, digits)
    assert len(got) == len(want), (len(got), len(want))
    missing, extra = Counter(want) - Counter(got), Counter(got) - Counter(want)
    assert not missing and not extra, {"missing": list(missing)[:5], "extra": list(extra)[:5]}
