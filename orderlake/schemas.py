"""Fixed schemas of the four landing feeds and of the raw line records.

Nothing is ever inferred: every reader applies these.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Feed columns in file order, with their Spark SQL types.
FEED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "users": [("user_id", "bigint"), ("name", "string"), ("email", "string"),
              ("phone", "string"), ("is_active", "boolean"), ("last_modified", "date")],
    "products": [("product_id", "bigint"), ("name", "string"), ("category", "string"),
                 ("price", "double"), ("last_modified", "date")],
    "orders": [("order_id", "bigint"), ("user_id", "bigint"), ("status", "string"),
               ("updated_at", "timestamp")],
    "order_items": [("order_id", "bigint"), ("product_id", "bigint"),
                    ("order_item_id", "bigint"), ("qty", "int"), ("price", "double"),
                    ("status", "string"), ("updated_at", "timestamp")],
}

# Where each landed row came from.  Arrival order is landed_at, source_file, line_no.
ORIGIN_COLUMNS: list[tuple[str, str]] = [
    ("source_file", "string"), ("line_no", "int"), ("landed_at", "timestamp")]
ARRIVAL_ORDER = ("landed_at", "source_file", "line_no")

# Table name of each feed once loaded (the bronze tables).
FEED_TABLES = {"users": "user_feed", "products": "product_feed",
               "orders": "order_feed", "order_items": "order_item_feed"}

# Raw text of landed files, one record per physical line.
LINE_COLUMNS: list[tuple[str, str]] = [
    ("source_file", "string"), ("line_no", "int"), ("feed", "string"),
    ("line", "string"), ("landed_at", "timestamp")]

# The five status values the order system emits.
CANONICAL_STATUSES = ["pending", "processing", "cancelled", "shipped", "completed"]

_TYPES = {"bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
          "double": T.DoubleType(), "boolean": T.BooleanType(), "date": T.DateType(),
          "timestamp": T.TimestampType()}


def struct_of(columns: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in columns])


def feed_names(feed: str) -> list[str]:
    return [n for n, _ in FEED_COLUMNS[feed]]


def feed_schema(feed: str, with_origin: bool = True) -> T.StructType:
    cols = FEED_COLUMNS[feed] + (ORIGIN_COLUMNS if with_origin else [])
    return struct_of(cols)


def line_schema() -> T.StructType:
    return struct_of(LINE_COLUMNS)
