"""CSV line parsing and the quarantine report."""

from __future__ import annotations

import csv
import datetime as dt
import re

import pytest

from orderlake.schemas import FEED_COLUMNS, line_schema
from orderlake.sources.lines import parse_feed_lines, quarantine
from orderlake.sources.feeds import read_table

from table_tools import norm

UTC = dt.timezone.utc
LANDED = dt.datetime(2026, 2, 2, tzinfo=UTC)


def _lines(spark, feed, texts):
    rows = [(f"{feed}/{feed}_20260201.csv", i + 1, feed, t, LANDED) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, line_schema())


def test_order_lines_bind_by_position(spark):
    # Made-up lines covering quoting, CR endings, short and long rows and bad values.
    texts = ["order_id,user_id,status,updated_at\r",
             '1,10,"shipped, late",2026-02-01T05:06:07.123456\r',
             "abc,11,pending,nope",
             "3,12,,",
             "4,13",
             "5,14,SHIPPED,2026-02-01 05:06:07,extra",
             "3000000000000000000000,15,pending,2026-02-01",
             "",
             "\r",
             '6,16,"say ""hi""",2026-02-30T00:00:00']
    got = norm(parse_feed_lines(_lines(spark, "orders", texts), "orders")
               .select("order_id", "user_id", "status", "updated_at", "line_no").collect())
    t = dt.datetime
    assert got == norm([
        (1, 10, "shipped, late", t(2026, 2, 1, 5, 6, 7, 123456), 2),
        (None, 11, "pending", None, 3),
        (3, 12, None, None, 4),
        (4, 13, None, None, 5),
        (5, 14, "SHIPPED", t(2026, 2, 1, 5, 6, 7), 6),
        (None, 15, "pending", t(2026, 2, 1), 7),
        (6, 16, 'say "hi"', None, 10)])


def test_user_flags_and_dates(spark):
    texts = ["user_id,name,email,phone,is_active,last_modified",
             "1, Ann ,ann@x,1,TRUE,2026-02-01",
             "2,Bo,bo@x,2,false,2026-13-01",
             "3,Cy,cy@x,3,yes,20260201"]
    got = norm(parse_feed_lines(_lines(spark, "users", texts), "users")
               .select("user_id", "name", "is_active", "last_modified").collect())
    assert got == norm([(1, " Ann ", True, dt.date(2026, 2, 1)), (2, "Bo", False, None), (3, "Cy", None, None)])


def test_quarantine_reasons(spark):
    texts = ["order_id,user_id,status,updated_at", "1,2,pending,2026-02-01", "1,2", "x,2,pending,",
             "1,2,a,2026-02-01,extra", "1,,,"]
    got = norm(quarantine(_lines(spark, "orders", texts)).select("line_no", "reason").collect())
    assert got == norm([(3, "field_count"), (4, "bad_value"), (5, "field_count")])


def _expected(raw_rows, feed):
    """Brute-force parse with Python's csv module."""
    def value(v, t):
        if v is None or v == "":
            return None
        if t in ("bigint", "int"):
            if not re.fullmatch(r"[+-]?[0-9]+", v):
                return None
            x, lim = int(v), 2 ** 63 if t == "bigint" else 2 ** 31
            return x if -lim <= x < lim else None
        if t == "double":
            ok = re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v)
            return float(v) if ok else None
        if t == "boolean":
            return {"true": True, "false": False}.get(v.lower())
        if t == "date":
            try:
                return dt.date.fromisoformat(v) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", v) else None
            except ValueError:
                return None
        if t == "timestamp":
            if not re.fullmatch(r"\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?", v):
                return None
            try:
                return dt.datetime.fromisoformat(v.replace(" ", "T"))
            except ValueError:
                return None
        return v

    cols = FEED_COLUMNS[feed]
    out = []
    for source_file, line_no, fd, line, _ in raw_rows:
        text = line[:-1] if line.endswith("\r") else line
        if fd != feed or line_no <= 1 or text == "":
            continue
        fields = next(csv.reader([text]))
        fields += [None] * (len(cols) - len(fields))
        out.append(tuple(value(fields[i], t) for i, (_, t) in enumerate(cols)) + (source_file, line_no))
    return out


@pytest.mark.parametrize("feed", list(FEED_COLUMNS))
def test_landed_lines_parse_like_python_csv(spark, data_root, feed):
    lines = read_table(spark, f"{data_root}/sf0.01", "feed_lines")
    raw = [tuple(r) for r in lines.collect()]
    got = parse_feed_lines(lines, feed).drop("landed_at").collect()
    assert norm(got) == norm(_expected(raw, feed))


def test_random_fields_parse_back(spark):
    # Made-up text fields: commas, quotes, spaces and non-ASCII, rendered by Python's csv writer.
    import io

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    text = st.text(alphabet=st.sampled_from(list('ab ,"\'xé漢-')), min_size=1, max_size=12)
    row = st.tuples(st.integers(-2 ** 40, 2 ** 40), text, st.sampled_from(["pending", " shipped", "X,Y"]))

    @settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(row, min_size=1, max_size=40))
    def check(rows):
        lines = ["order_id,user_id,status,updated_at"]
        for oid, status_like, status in rows:
            buf = io.StringIO()
            csv.writer(buf, lineterminator="").writerow([oid, 7, status_like + status, "2026-02-01T00:00:00"])
            lines.append(buf.getvalue())
        got = parse_feed_lines(_lines(spark, "orders", lines), "orders").select("order_id", "status").collect()
        assert sorted(tuple(r) for r in got) == sorted((oid, s1 + s2) for oid, s1, s2 in rows)

    check()


def test_quarantine_matches_brute_force(spark, data_root):
    lines = read_table(spark, f"{data_root}/sf0.01", "feed_lines")
    raw = [tuple(r) for r in lines.collect()]
    bad = _expected_quarantine(raw)
    got = quarantine(lines).select("source_file", "line_no", "feed", "line", "reason").collect()
    assert norm(got) == norm(bad)
    assert {r.reason for r in got} <= {"field_count", "bad_value"}


def _expected_quarantine(raw_rows):
    out = []
    for source_file, line_no, feed, line, _ in raw_rows:
        text = line[:-1] if line.endswith("\r") else line
        if line_no <= 1 or text == "" or feed not in FEED_COLUMNS:
            continue
        cols = FEED_COLUMNS[feed]
        fields = next(csv.reader([text]))
        if len(fields) != len(cols):
            out.append((source_file, line_no, feed, line, "field_count"))
            continue
        parsed = _expected([(source_file, line_no, feed, line, None)], feed)[0]
        if any(v != "" and p is None for v, p in zip(fields, parsed)):
            out.append((source_file, line_no, feed, line, "bad_value"))
    return out


def test_empty_first_overflowing_quoted_and_long_fields(spark):
    """Made-up lines at the limits of what a field can hold."""
    long_name = "x," * 100_000
    lines = spark.createDataFrame([
        ("o.csv", 2, "orders", ",1001,pending,2026-02-01T00:00:00", None),
        ("o.csv", 3, "orders", '"",1001,"a ""b"", c",2026-02-01T00:00:00', None),
        ("o.csv", 4, "orders", "1,2,3", None), ("o.csv", 5, "orders", "1,2,3,2026-02-01T00:00:00,5", None),
        ("p.csv", 2, "products", f'1,"{long_name}",Books,1e400,2026-02-01', None)],
        "source_file string, line_no int, feed string, line string, landed_at timestamp")
    orders = {r.line_no: (r.order_id, r.user_id, r.status) for r in parse_feed_lines(lines, "orders").collect()}
    assert orders == {2: (None, 1001, "pending"), 3: (None, 1001, 'a "b", c'), 4: (1, 2, "3"), 5: (1, 2, "3")}
    product = parse_feed_lines(lines, "products").first()
    assert product.name == long_name and product.price is None and product.category == "Books"
    assert {(r.source_file, r.line_no, r.reason) for r in quarantine(lines).collect()} == {
        ("o.csv", 4, "field_count"), ("o.csv", 5, "field_count"), ("p.csv", 2, "bad_value")}
