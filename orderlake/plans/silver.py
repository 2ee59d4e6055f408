"""Silver layer: cleaned users, products, orders and order lines.

Semantics kept on purpose:

* users are filtered (id present, flag true) but never de-duplicated, so a user
  delivered as active n times joins every order n times;
* products, orders and order lines keep their first version in arrival order,
  for ever; later versions (new price, new status) are ignored;
* the order and line joins are inner joins, so orders of unknown or inactive
  users and lines of unknown products disappear;
* order lines are filtered, then de-duplicated, then joined: a line whose first
  version names an unknown product stays out even if corrected later.

Every function takes and returns DataFrames; they work on batch input, and the
streaming jobs in ``orderlake.streaming`` reuse the projections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.arrival import first_by_arrival
from orderlake.operators.joins import joined, looked_up
from orderlake.plans.sql import over_silver
from orderlake.schemas import feed_names, struct_of

USER_COLUMNS = feed_names("users")
PRODUCT_COLUMNS = feed_names("products")
ORDER_COLUMNS = feed_names("orders")
ITEM_COLUMNS = feed_names("order_items")

CLEANED_ORDER_COLUMNS = ["user_id", "order_id", "status", "updated_at",
                         "user_name", "user_email", "user_phone"]
CLEANED_ORDER_SCHEMA = struct_of([("user_id", "bigint"), ("order_id", "bigint"), ("status", "string"), ("updated_at", "timestamp"),
                                  ("user_name", "string"), ("user_email", "string"), ("user_phone", "string")])
CLEANED_ITEM_COLUMNS = ["product_id", "order_id", "order_item_id", "qty", "price", "status",
                        "updated_at", "product_name", "product_category"]
CLEANED_ITEM_SCHEMA = struct_of([("product_id", "bigint"), ("order_id", "bigint"), ("order_item_id", "bigint"), ("qty", "int"), ("price", "double"),
                                 ("status", "string"), ("updated_at", "timestamp"), ("product_name", "string"), ("product_category", "string")])


def active_users(user_feed: DataFrame) -> DataFrame:
    """User rows with an id whose flag is true (false and null both go)."""
    return user_feed.where(F.col("user_id").isNotNull() & F.col("is_active"))


def cleaned_user(user_feed: DataFrame) -> DataFrame:
    return active_users(user_feed).select(*USER_COLUMNS)


def first_products(product_feed: DataFrame) -> DataFrame:
    """First version of every product id, with its landing time."""
    return first_by_arrival(product_feed, "product_id", PRODUCT_COLUMNS + ["landed_at"])


def cleaned_product(product_feed: DataFrame) -> DataFrame:
    return first_products(product_feed).select(*PRODUCT_COLUMNS)


def first_orders(order_feed: DataFrame) -> DataFrame:
    """First version of every order id, with its landing time."""
    return first_by_arrival(order_feed, "order_id", ORDER_COLUMNS + ["landed_at"])


def first_items(order_item_feed: DataFrame) -> DataFrame:
    """First version of every line id among lines that name an order."""
    lines = order_item_feed.where(F.col("order_id").isNotNull())
    return first_by_arrival(lines, "order_item_id", ITEM_COLUMNS + ["landed_at"])


def orders_with_users(order_feed: DataFrame, user_feed: DataFrame) -> DataFrame:
    """First order versions joined to every active row of their user.

    Carries order_landed_at and user_landed_at next to the cleaned_order columns.
    """
    orders = first_orders(order_feed).withColumnRenamed("landed_at", "order_landed_at")
    users = active_users(user_feed).select(
        "user_id", F.col("name").alias("user_name"), F.col("email").alias("user_email"),
        F.col("phone").alias("user_phone"), F.col("landed_at").alias("user_landed_at"))
    return joined(orders, users, "user_id").select(*CLEANED_ORDER_COLUMNS, "order_landed_at", "user_landed_at")


def cleaned_order(order_feed: DataFrame, user_feed: DataFrame) -> DataFrame:
    return orders_with_users(order_feed, user_feed).select(*CLEANED_ORDER_COLUMNS)


def items_with_products(order_item_feed: DataFrame, product_feed: DataFrame) -> DataFrame:
    """First line versions joined to their product's first version.

    Carries product_price (the list price), item_landed_at and product_landed_at
    next to the cleaned_order_item columns.
    """
    items = first_items(order_item_feed).withColumnRenamed("landed_at", "item_landed_at")
    products = first_products(product_feed).select(
        "product_id", F.col("name").alias("product_name"),
        F.col("category").alias("product_category"), F.col("price").alias("product_price"),
        F.col("landed_at").alias("product_landed_at"))
    return looked_up(items, products, "product_id").select(
        *CLEANED_ITEM_COLUMNS, "product_price", "item_landed_at", "product_landed_at")


def cleaned_order_item(order_item_feed: DataFrame, product_feed: DataFrame) -> DataFrame:
    return items_with_products(order_item_feed, product_feed).select(*CLEANED_ITEM_COLUMNS)


def order_buyers(order_feed: DataFrame, user_feed: DataFrame) -> DataFrame:
    """cleaned_order narrowed to what the fact needs: order_id, user_id, updated_at.

    Same rows as cleaned_order (one per first order version and active user
    row), but the first-version aggregation carries only these columns, so the
    scan reads and the shuffle moves nothing else.
    """
    orders = first_by_arrival(order_feed, "order_id", ["order_id", "user_id", "updated_at"])
    users = active_users(user_feed).select("user_id")
    return joined(orders, users, "user_id").select("order_id", "user_id", "updated_at")


def item_lines(order_item_feed: DataFrame, product_feed: DataFrame) -> DataFrame:
    """cleaned_order_item narrowed to what the fact needs: order_id, product_id, qty, price.

    A line is kept when its product id has a first version, i.e. appears
    non-null in the product feed, so only the distinct ids are joined.
    """
    lines = order_item_feed.where(F.col("order_id").isNotNull())
    items = first_by_arrival(lines, "order_item_id", ["order_item_id", "order_id", "product_id", "qty", "price"])
    known = product_feed.where(F.col("product_id").isNotNull()).select("product_id").distinct()
    return looked_up(items, known, "product_id").select("order_id", "product_id", "qty", "price")


CLEANED_USER_SQL = over_silver(
    "SELECT user_id, name, email, phone, is_active, last_modified FROM active_user")
CLEANED_PRODUCT_SQL = over_silver(
    "SELECT product_id, name, category, price, last_modified FROM first_product")
CLEANED_ORDER_SQL = over_silver(
    "SELECT user_id, order_id, status, updated_at, user_name, user_email, user_phone "
    "FROM cleaned_order_src")
CLEANED_ORDER_ITEM_SQL = over_silver(
    "SELECT product_id, order_id, order_item_id, qty, price, status, updated_at, product_name, "
    "product_category FROM cleaned_order_item_src")
