"""Helpers that compare results with DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

FEED_TABLE_NAMES = ["user_feed", "product_feed", "order_feed", "order_item_feed", "feed_lines"]


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in FEED_TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def norm(rows) -> list[tuple]:
    """Rows as sorted plain tuples: floats rounded, timestamps naive UTC."""
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                v = None if math.isnan(v) else round(v, 6)
            elif isinstance(v, dt.datetime) and v.tzinfo is not None:
                v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)
