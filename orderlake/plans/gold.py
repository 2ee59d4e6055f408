"""Gold layer: user and product dimensions around the order fact.

The fact has one row per (order, product): ``number_of_orders`` counts joined
line rows (lines times the buyer's active user rows), the quantity and amount
are summed over the same rows, and the amount is rounded to cents once, after
summing.  Status is not filtered, so cancelled orders count as sales, and the
amount uses the price charged on the line, not the list price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.dates import utc_date
from orderlake.plans.sql import over_silver
from orderlake.schemas import struct_of

FACT_SCHEMA = struct_of([("order_date", "date"), ("order_id", "bigint"), ("product_id", "bigint"),
                         ("user_id", "bigint"), ("number_of_orders", "bigint"),
                         ("total_quantity", "bigint"), ("total_orders_amount", "double")])
FACT_COLUMNS = ["order_date", "order_id", "product_id", "user_id", "number_of_orders",
                "total_quantity", "total_orders_amount"]


def dim_user(cleaned_user: DataFrame) -> DataFrame:
    """Distinct user details; changed versions of a user stay separate rows."""
    return cleaned_user.select(
        "user_id", F.col("name").alias("user_name"), F.col("email").alias("user_email"),
        F.col("phone").alias("user_phone")).distinct()


def dim_product(cleaned_product: DataFrame) -> DataFrame:
    """Product details under prefixed names.

    cleaned_product already holds one row per product id, so no DISTINCT (and no
    shuffle) is needed to make the dimension unique.
    """
    return cleaned_product.select(
        "product_id", F.col("name").alias("product_name"),
        F.col("category").alias("product_category"), F.col("price").alias("product_price"))


def fact_daily_order(cleaned_order: DataFrame, cleaned_order_item: DataFrame) -> DataFrame:
    """Lines, quantity and amount per order date, order, product and buyer.

    The join and the aggregation share the order_id partitioning: the group keys
    contain order_id, so Spark aggregates right after the join without a second
    shuffle.
    """
    orders = cleaned_order.select("order_id", "user_id", "updated_at")
    items = cleaned_order_item.select("order_id", "product_id", "qty", "price")
    joined = orders.join(items, "order_id", "inner")
    return (joined
            .groupBy(utc_date("updated_at").alias("order_date"), "order_id", "product_id",
                     "user_id")
            .agg(F.count(F.lit(1)).alias("number_of_orders"),
                 F.sum("qty").cast("bigint").alias("total_quantity"),
                 F.round(F.sum(F.col("qty") * F.col("price")), 2).alias("total_orders_amount"))
            .select(*FACT_COLUMNS))


# Stored gold tables partitioned for pruning: the fact by its order date.
PARTITION_COLUMNS = {"fact_daily_order": "order_date"}


def write_gold(df: DataFrame, path: str, table: str) -> None:
    """Replace a stored gold table.

    The fact is partitioned by order_date, so month and day reports over the
    stored table read only their partitions.  Rows are rebalanced on the
    partition column first: each day goes to few files, and adaptive execution
    splits a day that is much larger than the others.
    """
    part = PARTITION_COLUMNS.get(table)
    if part is None:
        df.write.mode("overwrite").parquet(path)
        return
    (df.hint("rebalance", part).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(part).parquet(path))


def read_gold(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a stored gold table with its columns in their defined order."""
    if table == "fact_daily_order":
        # The schema is given so the partition column keeps its date type.
        return spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_COLUMNS)
    return spark.read.parquet(path)


DIM_USER_SQL = over_silver(
    "SELECT DISTINCT user_id, name AS user_name, email AS user_email, phone AS user_phone "
    "FROM active_user")
DIM_PRODUCT_SQL = over_silver("SELECT * FROM dim_product_src")
FACT_DAILY_ORDER_SQL = over_silver("SELECT * FROM fact_src")
GOLD_REFRESH_SQL = over_silver(
    "SELECT 'dim_user' AS table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT user_id, name, email, phone "
    "FROM active_user)) AS row_count UNION ALL SELECT 'dim_product', (SELECT COUNT(*) FROM dim_product_src) "
    "UNION ALL SELECT 'fact_daily_order', (SELECT COUNT(*) FROM fact_src)")
