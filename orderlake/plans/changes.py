"""Row-level changes between versions of a table, and the order fact's changes per daily run.

Silver only ever grows: a first version stays first, and a joined row appears on the day its last side
lands.  So the fact after any day follows from the landing days of the rows behind it, and the changes of
many daily runs come out of one pass: running totals per fact row over the days that added something.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import utc_date
from orderlake.plans.gold import FACT_COLUMNS
from orderlake.plans.model import OrderModel
from orderlake.plans.sql import over_silver
from orderlake.streaming.io import stored_table

FACT_KEYS = ["order_id", "product_id"]


def table_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """change ('insert', 'update' or 'delete') and the row of every key whose row differs.

    The row is the one in ``new``, for a deletion the one in ``old``.  Keys are unique in both tables and
    nulls equal each other.  Applying the changes to ``old`` gives ``new``.
    """
    columns = new.columns
    before, after = (df.select(*columns, F.lit(True).alias("_here")).alias(name) for df, name in ((old, "o"), (new, "n")))
    same_key = reduce(Column.__and__, [F.col(f"o.{k}").eqNullSafe(F.col(f"n.{k}")) for k in keys])
    same_row = reduce(Column.__and__, [F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")) for c in [*columns, "_here"]])
    change = F.when(F.col("o._here").isNull(), "insert").when(F.col("n._here").isNull(), "delete").otherwise("update")
    return (before.join(after, same_key, "full").where(~same_row)
            .select(change.alias("change"), *[F.when(F.col("n._here").isNull(), F.col(f"o.{c}")).otherwise(F.col(f"n.{c}")).alias(c)
                                              for c in columns]))


def fact_changes(model: OrderModel) -> DataFrame:
    """run_date, change and the fact's columns: what each daily run adds to the order fact or changes in it.

    The run of a day reads the rows that landed on it (UTC).  Nothing is ever deleted.
    """
    orders = model.orders_with_users.select(
        "order_id", "user_id", "updated_at", utc_date(F.greatest("order_landed_at", "user_landed_at")).alias("_order_day"))
    items = model.items_with_products.select(
        "order_id", "product_id", "qty", "price", utc_date(F.greatest("item_landed_at", "product_landed_at")).alias("_item_day"))
    added = (orders.join(items, "order_id")
             .groupBy("order_id", "product_id", "user_id", utc_date("updated_at").alias("order_date"),
                      F.greatest("_order_day", "_item_day").alias("run_date"))
             .agg(F.count(F.lit(1)).alias("_rows"), F.sum("qty").alias("_qty"), F.sum(F.col("qty") * F.col("price")).alias("_amount")))
    days = Window.partitionBy(*FACT_KEYS).orderBy("run_date")
    so_far = days.rowsBetween(Window.unboundedPreceding, 0)
    return added.select(
        "run_date", F.when(F.row_number().over(days) == 1, "insert").otherwise("update").alias("change"), "order_date", "order_id",
        "product_id", "user_id", F.sum("_rows").over(so_far).alias("number_of_orders"),
        F.sum("_qty").over(so_far).cast("bigint").alias("total_quantity"),
        F.round(F.sum("_amount").over(so_far), 2).alias("total_orders_amount"))


def read_fact_changes(model: OrderModel, root: str) -> DataFrame:
    """The change table stored under ``root``."""
    return stored_table(model.orders.sparkSession, f"{root}/fact_changes", fact_changes(model).schema).select(
        "run_date", "change", *FACT_COLUMNS)


def store_fact_changes(model: OrderModel, root: str, until: dt.date | None = None) -> DataFrame:
    """Append the changes of every day after the last stored one, up to ``until`` (all if None), and return the table.

    Each day is a partition.  The last finished day is noted after its changes are stored, so a call that
    stopped half-way is repeated by the next one, which replaces the partitions it finds.
    """
    spark = model.orders.sparkSession
    note = stored_table(spark, f"{root}/fact_changes_until")
    done = None if note is None else note.first()["run_date"]
    landed = [df.select(F.max("landed_at").alias("t")) for df in (model.users, model.products, model.orders, model.items)]
    last = reduce(DataFrame.unionAll, landed).select(utc_date(F.max("t"))).first()[0]
    until = last if until is None or last is None else min(until, last)
    new = fact_changes(model)
    if done is not None:
        new = new.where(F.col("run_date") > F.lit(done))
    if until is not None:
        new = new.where(F.col("run_date") <= F.lit(until))
    (new.hint("rebalance", "run_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_date").parquet(f"{root}/fact_changes"))
    if until is not None and (done is None or until > done):
        spark.createDataFrame([(until,)], "run_date date").coalesce(1).write.mode("overwrite").parquet(f"{root}/fact_changes_until")
    return read_fact_changes(model, root)


# The fact after every day, next to the one of the day before.
FACT_CHANGES_SQL = over_silver("""
SELECT run_date, CASE WHEN before IS NULL THEN 'insert' ELSE 'update' END AS change, order_date, order_id, product_id, user_id,
       number_of_orders, total_quantity, total_orders_amount
FROM (SELECT *, lag(row(number_of_orders, total_quantity, total_orders_amount)) OVER (PARTITION BY order_id, product_id ORDER BY run_date) AS before
      FROM (SELECT run_date, CAST(timezone('UTC', o.updated_at) AS DATE) AS order_date, o.order_id, i.product_id, o.user_id,
                   COUNT(*) AS number_of_orders, CAST(SUM(i.qty) AS BIGINT) AS total_quantity, ROUND(SUM(i.qty * i.price), 2) AS total_orders_amount
            FROM cleaned_order_src o JOIN cleaned_order_item_src i ON o.order_id = i.order_id
            JOIN (SELECT DISTINCT CAST(timezone('UTC', landed_at) AS DATE) AS run_date
                  FROM (SELECT landed_at FROM user_feed UNION ALL SELECT landed_at FROM product_feed
                        UNION ALL SELECT landed_at FROM order_feed UNION ALL SELECT landed_at FROM order_item_feed)) r
              ON timezone('UTC', greatest(o.order_landed_at, o.user_landed_at, i.item_landed_at, i.product_landed_at)) < run_date + INTERVAL 1 DAY
            GROUP BY ALL))
WHERE before IS NULL OR before IS DISTINCT FROM row(number_of_orders, total_quantity, total_orders_amount)
""")
