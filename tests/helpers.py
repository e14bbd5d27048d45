"""Small line tables built by the tests."""

from __future__ import annotations

import datetime as dt

from loglens.sources.tables import LINE_SCHEMA

LANDED = dt.datetime(2026, 3, 6, 0, 20, 0)


def line_table(spark, rows):
    """Rows of (file_name, value) or (file_name, value, arrived_at); offsets follow file order."""
    out, offsets = [], {}
    for r in rows:
        name, value = r[0], r[1]
        arrived = r[2] if len(r) > 2 else LANDED
        off = offsets.get(name, 0)
        out.append((name, off, value, arrived))
        offsets[name] = off + len(value.encode("utf-8")) + 1
    return spark.createDataFrame(out, LINE_SCHEMA)


def pages_table(spark, pages, section="notes"):
    return spark.createDataFrame([(p, section, dt.date(2025, 1, 1)) for p in pages],
                                 "page string, section string, listed_on date")


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}
