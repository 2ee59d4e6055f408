"""First and last versions per key against a pandas brute force."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlake.functions.arrival import first_by_arrival, last_by_arrival

from table_tools import norm

UTC = dt.timezone.utc
SCHEMA = "k bigint, v string, landed_at timestamp, source_file string, line_no int"

# Made-up rows: few keys, few files and landing times, so ties and copies are common.
row = st.tuples(st.one_of(st.none(), st.integers(1, 4)), st.sampled_from(["a", "b", None]),
                st.integers(0, 2), st.sampled_from(["f/x.csv", "f/y.csv"]), st.integers(2, 4))


def _expected(rows, pick_last):
    frame = pd.DataFrame(rows, columns=["k", "v", "day", "source_file", "line_no"])
    frame = frame[frame["k"].notna()]
    # A line (file, number) always carries the same content: copies are identical.
    frame = frame.drop_duplicates(["source_file", "line_no"], keep="first")
    out = []
    for k, g in frame.groupby("k"):
        g = g.sort_values(["day", "source_file", "line_no"])
        r = g.iloc[-1] if pick_last else g.iloc[0]
        out.append((int(k), r["v"] if isinstance(r["v"], str) else None))
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=30))
def test_first_and_last_versions(spark, rows):
    # Copies share (file, line): give every repeated line the content of its first occurrence.
    first_seen = {}
    fixed = []
    for k, v, day, f, n in rows:
        k, v, day = first_seen.setdefault((f, n), (k, v, day))
        fixed.append((k, v, day, f, n))
    data = [(k, v, dt.datetime(2026, 1, 1 + day, tzinfo=UTC), f, n) for k, v, day, f, n in fixed]
    df = spark.createDataFrame(data, SCHEMA).repartition(3)
    assert norm(first_by_arrival(df, "k", ["k", "v"]).collect()) == norm(_expected(fixed, False))
    assert norm(last_by_arrival(df, "k", ["k", "v"]).collect()) == norm(_expected(fixed, True))
