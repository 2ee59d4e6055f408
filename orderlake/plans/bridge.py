"""From the order fact's monthly amount to net sales, one correction at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.arrival import arrival_key
from orderlake.functions.dates import month_start, utc_date
from orderlake.plans.model import OrderModel
from orderlake.plans.sql import SILVER_CTES, with_ctes


def revenue_bridge(model: OrderModel) -> DataFrame:
    """month, fact_amount, once_amount, corrected_amount and net_amount.

    The fact counts a line once per active row of its buyer; once_amount counts it once.  corrected_amount takes
    quantity and price from the line's newest version, and net_amount leaves out orders whose newest version is
    cancelled.  The month is that of the order's first version; orders without a time form a row of their own.
    """
    newest = F.struct(F.col("updated_at"), arrival_key())
    lines = model.cleaned_order_item.select("order_id", "order_item_id", (F.col("qty") * F.col("price")).alias("once"))
    latest_lines = (model.items.where("order_id is not null and order_item_id is not null").groupBy("order_item_id")
                    .agg(F.max_by(F.struct((F.col("qty") * F.col("price")).alias("amount")), newest).alias("line")))
    orders = model.order_buyers.select("order_id", month_start(utc_date("updated_at")).alias("month")).distinct()
    latest_orders = (model.orders.where("order_id is not null").groupBy("order_id")
                     .agg(F.max_by(F.struct("status"), newest).alias("order")))
    sold = lines.join(latest_lines, "order_item_id").join(orders, "order_id").join(latest_orders, "order_id")
    cancelled = F.coalesce(F.lower(F.trim("order.status")) == "cancelled", F.lit(False))
    fact = model.fact_daily_order.select(month_start("order_date").alias("month"), F.col("total_orders_amount").alias("fact"))
    rows = fact.unionByName(sold.select("month", "once", F.col("line.amount").alias("corrected"),
                                        F.when(~cancelled, F.col("line.amount")).alias("net")), allowMissingColumns=True)
    return rows.groupBy("month").agg(*[F.sum(c).alias(f"{c}_amount") for c in ("fact", "once", "corrected", "net")])


REVENUE_BRIDGE_SQL = with_ctes(SILVER_CTES | {
    "last_item": "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY updated_at DESC NULLS LAST, landed_at DESC, "
                 "source_file DESC, line_no DESC) AS rn FROM order_item_feed WHERE order_id IS NOT NULL) WHERE rn = 1",
    "last_order": "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, landed_at DESC, "
                  "source_file DESC, line_no DESC) AS rn FROM order_feed) WHERE rn = 1",
    "sold": "SELECT CAST(date_trunc('month', timezone('UTC', f.updated_at)) AS DATE) AS month, SUM(i.qty * i.price) AS once_amount, "
            "SUM(l.qty * l.price) AS corrected_amount, "
            "SUM(l.qty * l.price) FILTER (lower(trim(coalesce(o.status, ''))) <> 'cancelled') AS net_amount "
            "FROM cleaned_order_item_src i JOIN first_order f ON i.order_id = f.order_id JOIN last_item l ON i.order_item_id = l.order_item_id "
            "JOIN last_order o ON i.order_id = o.order_id WHERE i.order_id IN (SELECT order_id FROM cleaned_order_src) GROUP BY 1",
    "in_fact": "SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, SUM(total_orders_amount) AS fact_amount FROM fact_src GROUP BY 1"},
    "SELECT f.month, fact_amount, once_amount, corrected_amount, net_amount FROM in_fact f LEFT JOIN sold s ON f.month IS NOT DISTINCT FROM s.month")
