"""Seeded generators: value ranges, uniqueness and independence from partitioning."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake.operators.duplicates import inject_duplicates
from orderlake.operators.indexing import dense_positions
from orderlake.schemas import CANONICAL_STATUSES
from orderlake.synthetic import generators as g

from table_tools import norm

UTC = dt.timezone.utc


def _ids(spark, name, ids, parts=3):
    return spark.createDataFrame([(i,) for i in ids], f"{name} bigint").repartition(parts)


def test_users_one_per_landed_id(spark):
    feed = _ids(spark, "user_id", [5, 5, 7, None, 9])
    rows = g.generate_users(feed, seed=1).collect()
    assert sorted(r.user_id for r in rows) == [5, 7, 9]
    for r in rows:
        local = r.name.lower().replace(" ", ".")
        assert r.email.split("@")[0] == local and r.email.split("@")[1] in ("example.com", "example.org", "example.net")
        assert r.is_active in (True, False) and r.phone and r.last_modified == dt.date(2025, 12, 10)


def test_users_active_about_half(spark):
    rows = g.generate_users(spark.range(1, 4001).withColumnRenamed("id", "user_id"), seed=3)
    share = rows.where(F.col("is_active")).count() / 4000
    assert 0.45 < share < 0.55


def test_products_with_exact_duplicates(spark):
    feed = _ids(spark, "product_id", list(range(1, 21)) + [3, None])
    rows = g.generate_products(feed, duplicates=5, seed=2).collect()
    assert len(rows) == 25
    ids = [r.product_id for r in rows]
    assert sorted(set(ids)) == list(range(1, 21))
    assert sum(1 for i in set(ids) if ids.count(i) == 2) == 5
    assert all(5 <= r.price <= 500 and round(r.price, 2) == r.price for r in rows)
    assert all(r.name == f"Product_{r.product_id}" for r in rows)
    with pytest.raises(ValueError):
        g.generate_products(feed, duplicates=21)


def test_orders_ranges_and_january(spark):
    feed = _ids(spark, "user_id", [11, 12, 13])
    as_of = dt.datetime(2026, 1, 10, 12, tzinfo=UTC)
    rows = g.generate_orders(spark, feed, n=2000, as_of=as_of, seed=4).collect()
    assert sorted(r.order_id for r in rows) == list(range(1, 2001))
    assert {r.user_id for r in rows} == {11, 12, 13}
    assert {r.status for r in rows} == set(CANONICAL_STATUSES)
    lo = dt.datetime(2025, 12, 1)
    assert all(lo <= r.updated_at <= as_of.replace(tzinfo=None) for r in rows)


def test_order_items_lines_and_ids(spark):
    feed = _ids(spark, "product_id", [1, 2, 3, 4])
    rows = g.generate_order_items(spark, feed, m=300, as_of=dt.datetime(2026, 3, 1, tzinfo=UTC), seed=5).collect()
    per_order = {}
    for r in rows:
        per_order.setdefault(r.order_id, []).append(r.order_item_id - r.order_id * 100)
        assert 1 <= r.qty <= 25 and 5 <= r.price <= 500 and r.product_id in (1, 2, 3, 4)
    assert sorted(per_order) == list(range(1, 301))
    assert all(sorted(v) == list(range(1, len(v) + 1)) and 1 <= len(v) <= 10 for v in per_order.values())
    assert len({r.order_item_id for r in rows}) == len(rows)


def test_same_rows_for_any_partitioning(spark):
    feed = _ids(spark, "product_id", list(range(1, 40)))
    as_of = dt.datetime(2026, 3, 1, tzinfo=UTC)
    a = g.generate_order_items(spark, feed.repartition(1), m=200, as_of=as_of, seed=9).collect()
    b = g.generate_order_items(spark, feed.repartition(7), m=200, as_of=as_of, seed=9).collect()
    assert norm(a) == norm(b)


def test_inject_duplicates_properties(spark):
    df = spark.createDataFrame([(i % 4, f"n{i % 4}") for i in range(10)], "k int, v string")
    out = inject_duplicates(df, 3, seed=1).collect()
    assert len(out) == 13
    again = inject_duplicates(df.repartition(5), 3, seed=1).collect()
    assert norm(out) == norm(again)
    with pytest.raises(ValueError):
        inject_duplicates(df, 11)


def test_dense_positions_cover_zero_to_n(spark):
    df = _ids(spark, "k", [10, 10, 30, 20, None, 50])
    pos = sorted(r.idx for r in dense_positions(df, "k", buckets=3).collect())
    assert pos == [0, 1, 2, 3]
