"""What became of every delivered order line: counted in the order fact, or lost on the way, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.arrival import arrival_key
from orderlake.functions.dates import utc_date
from orderlake.plans.model import OrderModel
from orderlake.plans.sql import SILVER_CTES, with_ctes


def _flagged(lines: DataFrame, ids: DataFrame, key: str, flag: str) -> DataFrame:
    """``lines`` with a column ``flag`` that is true where ``key`` is among the non-null ``ids``, else null."""
    return lines.join(ids.where(F.col(key).isNotNull()).select(key).distinct().withColumn(flag, F.lit(True)), key, "left")


def order_line_reconciliation(model: OrderModel) -> DataFrame:
    """day, fate, rows and amount of all rows of the order line feed by the day they landed.

    The first fate that applies counts: no_key (no order or line id), later_version (not the first
    row of its line), unknown_product, unknown_order, no_active_user (the order's buyer is unknown
    or inactive) or sold.  The amount is null if no row has both a quantity and a price.
    """
    rows = model.items.select("order_id", "order_item_id", "product_id", (F.col("qty") * F.col("price")).alias("amount"),
                              utc_date("landed_at").alias("day"), arrival_key().alias("arrival"))
    has_key = F.col("order_id").isNotNull() & F.col("order_item_id").isNotNull()
    no_key = rows.where(~has_key).select("day", F.lit("no_key").alias("fate"), F.lit(1).alias("rows"), "amount")

    # One row per line and day, so that even a line sent very often is a short group below.
    daily = rows.where(has_key).groupBy("order_item_id", "day").agg(
        F.count(F.lit(1)).alias("rows"), F.count("amount").alias("amounts"), F.sum("amount").alias("amount"),
        F.min("arrival").alias("arrival"), F.min_by(F.struct("order_id", "product_id", "amount"), "arrival").alias("first"))
    own = F.row_number().over(Window.partitionBy("order_item_id").orderBy("arrival")) == 1
    daily = daily.withColumn("own", own)

    without_first = F.col("amount") - F.coalesce("first.amount", F.lit(0.0))
    left = F.col("amounts") - F.col("first.amount").isNotNull().cast("int")
    later = daily.where(~F.col("own") | (F.col("rows") > 1)).select(
        "day", F.lit("later_version").alias("fate"), F.when(F.col("own"), F.col("rows") - 1).otherwise(F.col("rows")).alias("rows"),
        F.when(~F.col("own"), F.col("amount")).when(left > 0, without_first).alias("amount"))

    first = daily.where("own").select("day", "first.*")
    first = _flagged(first, model.products, "product_id", "_product")
    first = _flagged(_flagged(first, model.orders, "order_id", "_order"), model.order_buyers, "order_id", "_buyer")
    fate = (F.when(F.col("_product").isNull(), "unknown_product").when(F.col("_order").isNull(), "unknown_order")
            .when(F.col("_buyer").isNull(), "no_active_user").otherwise("sold"))
    judged = first.select("day", fate.alias("fate"), F.lit(1).alias("rows"), "amount")
    return (no_key.unionByName(later).unionByName(judged).groupBy("day", "fate")
            .agg(F.sum("rows").alias("rows"), F.sum("amount").alias("amount")))


ORDER_LINE_RECONCILIATION_SQL = with_ctes(SILVER_CTES | {
    "line": "SELECT *, order_id IS NULL OR order_item_id IS NULL AS no_key, row_number() OVER (PARTITION BY order_id IS NULL OR "
            "order_item_id IS NULL, order_item_id ORDER BY landed_at, source_file, line_no) AS version FROM order_item_feed",
    "judged": "SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, qty * price AS amount, CASE WHEN no_key THEN 'no_key' "
              "WHEN version > 1 THEN 'later_version' "
              "WHEN NOT EXISTS (SELECT 1 FROM product_feed p WHERE p.product_id = line.product_id) THEN 'unknown_product' "
              "WHEN NOT EXISTS (SELECT 1 FROM order_feed o WHERE o.order_id = line.order_id) THEN 'unknown_order' "
              "WHEN NOT EXISTS (SELECT 1 FROM cleaned_order_src o WHERE o.order_id = line.order_id) THEN 'no_active_user' "
              "ELSE 'sold' END AS fate FROM line"},
    "SELECT day, fate, COUNT(*) AS rows, SUM(amount) AS amount FROM judged GROUP BY day, fate")
