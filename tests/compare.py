"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("access_log", "common_log", "feed_lines", "app_log_lines", "log_archives", "tracked_pages")


def duck(base_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", round(float(v), 6))
    if v is None:
        return ("n",)
    return ("s", str(v))


def canon(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_df, base_dir: str, sql: str):
    scols, srows = spark_rows(spark_df)
    dcols, drows = duck(base_dir, sql)
    assert scols == dcols, (scols, dcols)
    a, b = canon(srows), canon(drows)
    if a != b:
        sa, sb = set(a), set(b)
        only_spark = [r for r in a if r not in sb][:5]
        only_duck = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"{len(a)} spark rows vs {len(b)} duckdb rows\nonly spark: {only_spark}\nonly duckdb: {only_duck}"
        )
