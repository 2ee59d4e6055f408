"""A small two-batch example with every rule of the silver and gold layers.

All rows are made up for the tests.  Batch 2 lands one day after batch 1.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderlake.schemas import feed_schema

T = dt.datetime
LANDED = {1: T(2025, 12, 5, 1, 0, tzinfo=dt.timezone.utc), 2: T(2025, 12, 6, 1, 0, tzinfo=dt.timezone.utc)}
BASE = dt.date(2025, 12, 10)

# (batch, user_id, name, phone, is_active)
USERS = [(1, 1, "Ann", "111", True), (1, 2, "Bo", "222", False), (1, 3, "Cy", "333", None),
         (1, None, "Di", "444", True), (1, 5, "Flo", "555", True),
         (2, 4, "Ed", "666", True), (2, 1, "Ann", "111", False), (2, 5, "Flo", "999", True)]
# (batch, product_id, name, price)
PRODUCTS = [(1, 10, "Lamp", 20.0), (1, 10, "Lamp", 20.0), (1, 11, "Mug", 5.0), (1, None, "Ghost", 1.0),
            (2, 10, "Lamp", 99.0), (2, 12, "Rug", 50.0)]
# (batch, order_id, user_id, status, updated_at)
ORDERS = [(1, 100, 1, "pending", T(2025, 12, 1)), (1, 101, 2, "shipped", T(2025, 12, 2, 10)),
          (1, 102, 4, "cancelled", T(2025, 12, 3, 10)), (1, 103, 5, "completed", T(2025, 11, 30, 23, 59, 59)),
          (1, 104, 1, "pending", T(2025, 12, 4, 10)), (1, None, 1, "pending", T(2025, 12, 4, 10)),
          (2, 100, 1, "shipped", T(2026, 1, 5, 10))]
# (batch, order_id, product_id, order_item_id, qty, price)
ITEMS = [(1, 100, 10, 1, 2, 19.99), (1, 100, 10, 2, 3, 10.0), (1, 101, 11, 3, 9, 5.0),
         (1, 102, 12, 4, 5, 50.0), (1, 103, 11, 5, 7, 5.0), (1, 100, 11, 6, None, 5.0),
         (1, 100, 99, 7, 1, 1.0), (1, 100, 11, None, 1, 1.0), (1, None, 11, 8, 1, 1.0),
         (2, 104, 11, 1, 40, 5.0), (2, 100, 11, 7, 40, 5.0)]


def _utc(t: dt.datetime) -> dt.datetime:
    return t.replace(tzinfo=dt.timezone.utc)


def _origin(feed: str, batch: int, line: int):
    return (f"{feed}/{feed}_2025120{batch + 4}.csv", line, LANDED[batch])


def feeds(spark: SparkSession, batches: tuple[int, ...] = (1, 2)) -> dict[str, DataFrame]:
    """The four feeds restricted to the given arrival batches."""
    rows = {"users": [], "products": [], "orders": [], "order_items": []}
    for i, (b, uid, name, phone, active) in enumerate(USERS):
        if b in batches:
            rows["users"].append((uid, name, f"{name.lower()}@example.com", phone, active, BASE,
                                  *_origin("users", b, i + 2)))
    for i, (b, pid, name, price) in enumerate(PRODUCTS):
        if b in batches:
            rows["products"].append((pid, name, "Home", price, BASE, *_origin("products", b, i + 2)))
    for i, (b, oid, uid, status, ts) in enumerate(ORDERS):
        if b in batches:
            rows["orders"].append((oid, uid, status, _utc(ts), *_origin("orders", b, i + 2)))
    for i, (b, oid, pid, iid, qty, price) in enumerate(ITEMS):
        if b in batches:
            rows["order_items"].append((oid, pid, iid, qty, price, "pending", _utc(T(2025, 10, 1)),
                                        *_origin("order_items", b, i + 2)))
    return {f: spark.createDataFrame(r, feed_schema(f)) for f, r in rows.items()}
D = dt.date
FACT = {
    1: [(D(2025, 12, 1), 100, 10, 1, 2, 5, 69.98), (D(2025, 12, 1), 100, 11, 1, 1, None, None),
        (D(2025, 11, 30), 103, 11, 5, 1, 7, 35.0)],
    2: [(D(2025, 12, 1), 100, 10, 1, 2, 5, 69.98), (D(2025, 12, 1), 100, 11, 1, 1, None, None),
        (D(2025, 12, 3), 102, 12, 4, 1, 5, 250.0), (D(2025, 11, 30), 103, 11, 5, 2, 14, 70.0)],
}
DECEMBER_LEADERS = {1: [("Lamp", 5)], 2: [("Lamp", 5), ("Rug", 5)]}
