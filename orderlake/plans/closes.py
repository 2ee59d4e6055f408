"""Kept versions of the gold tables, and what each month's close said next to the final figures."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.dates import month_start, utc_date
from orderlake.plans.gold import read_gold, write_gold
from orderlake.plans.model import OrderModel
from orderlake.plans.sql import over_silver
from orderlake.streaming.io import stored_table

TABLES = ("dim_user", "dim_product", "fact_daily_order")


class GoldVersions:
    """Copies of the gold tables under ``root``: one per instant, never changed again, and the current one."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _path(self, as_of: dt.datetime | None) -> str:
        return f"{self.root}/{'current' if as_of is None else as_of.strftime('as_of-%Y%m%dT%H%M%S')}"

    def has(self, as_of: dt.datetime) -> bool:
        return stored_table(self.spark, f"{self._path(as_of)}/complete") is not None

    def store(self, model: OrderModel, as_of: dt.datetime | None = None) -> None:
        """Store gold over the rows that landed before ``as_of``; without it, gold over all rows as the current version.

        A complete version of an instant stays as it is.  One that an earlier call left unfinished is redone.
        """
        if as_of is not None:
            if self.has(as_of):
                return
            model = model.landed_before(as_of)
        for table in TABLES:
            write_gold(getattr(model, table), f"{self._path(as_of)}/{table}", table)
        if as_of is not None:
            self.spark.createDataFrame([(as_of,)], "as_of timestamp").coalesce(1).write.mode("overwrite").parquet(f"{self._path(as_of)}/complete")

    def table(self, table: str, as_of: dt.datetime | None = None) -> DataFrame:
        return read_gold(self.spark, f"{self._path(as_of)}/{table}", table)


def close_of(month: dt.date, close_days: int) -> dt.datetime:
    """When a month closes: ``close_days`` days after its end, at 00:00 UTC."""
    after = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1, tzinfo=dt.timezone.utc)
    return after + dt.timedelta(days=close_days)


def store_closes(model: OrderModel, versions: GoldVersions, close_days: int = 2) -> None:
    """Store gold at the close of every month that orders are dated in, where it is not stored yet, and as it is now."""
    months = model.orders.select(month_start(utc_date("updated_at")).alias("m")).where("m is not null").distinct().collect()
    for month in sorted(r["m"] for r in months):
        versions.store(model, close_of(month, close_days))
    versions.store(model)


def restatement(versions: GoldVersions, close_days: int = 2) -> DataFrame:
    """month, closed_at, and quantity and amount as published at the close and as they are now; reads stored gold only."""

    def sums(fact: DataFrame, name: str) -> DataFrame:
        return fact.agg(F.sum("total_quantity").alias(f"{name}_quantity"), F.sum("total_orders_amount").alias(f"{name}_amount"))

    final = sums(versions.table("fact_daily_order").where("order_date is not null").groupBy(month_start("order_date").alias("month")), "final")
    rows = []
    for month in sorted(r["month"] for r in final.select("month").collect()):
        closed_at = close_of(month, close_days)
        end = closed_at.date() - dt.timedelta(days=close_days)
        fact = versions.table("fact_daily_order", closed_at).where((F.col("order_date") >= F.lit(month)) & (F.col("order_date") < F.lit(end)))
        rows.append(sums(fact, "published").select(F.lit(month).alias("month"), F.lit(closed_at).alias("closed_at"), "published_quantity", "published_amount"))
    if not rows:
        return versions.spark.createDataFrame([], "month date, closed_at timestamp, published_quantity bigint, published_amount double, "
                                                  "final_quantity bigint, final_amount double")
    return reduce(DataFrame.unionAll, rows).join(final, "month")


def month_close_restatement_sql(close_days: int = 2) -> str:
    landed = "greatest(o.order_landed_at, o.user_landed_at, i.item_landed_at, i.product_landed_at)"
    return over_silver(f"""
SELECT month, closed_at, CAST(SUM(early_quantity) AS BIGINT) AS published_quantity, SUM(early_amount) AS published_amount,
       CAST(SUM(quantity) AS BIGINT) AS final_quantity, SUM(amount) AS final_amount
FROM (SELECT month, closed_at, order_id, product_id, SUM(qty) AS quantity, ROUND(SUM(qty * price), 2) AS amount,
             SUM(qty) FILTER (early) AS early_quantity, ROUND(SUM(qty * price) FILTER (early), 2) AS early_amount
      FROM (SELECT month, timezone('UTC', CAST(month AS TIMESTAMP) + INTERVAL 1 MONTH + INTERVAL {close_days} DAY) AS closed_at, order_id, product_id, qty, price,
                   landed < timezone('UTC', CAST(month AS TIMESTAMP) + INTERVAL 1 MONTH + INTERVAL {close_days} DAY) AS early
            FROM (SELECT CAST(date_trunc('month', timezone('UTC', o.updated_at)) AS DATE) AS month, o.order_id, i.product_id, i.qty, i.price, {landed} AS landed
                  FROM cleaned_order_src o JOIN cleaned_order_item_src i ON o.order_id = i.order_id WHERE o.updated_at IS NOT NULL))
      GROUP BY ALL)
GROUP BY month, closed_at""")
