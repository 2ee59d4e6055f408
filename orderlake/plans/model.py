"""The order model: feeds in, silver and gold DataFrames out.

``OrderModel`` wires the layer functions together once, so every report built
from one model shares the same plans (and Spark can reuse their exchanges).
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans import gold, silver
from orderlake.sources.feeds import read_feeds


class OrderModel:
    """Silver and gold tables computed from the four loaded feeds."""

    def __init__(self, users: DataFrame, products: DataFrame, orders: DataFrame,
                 items: DataFrame):
        self.users, self.products, self.orders, self.items = users, products, orders, items

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "OrderModel":
        f = read_feeds(spark, folder)
        return cls(f["users"], f["products"], f["orders"], f["order_items"])

    def landed_before(self, instant: dt.datetime) -> "OrderModel":
        """The model over the rows that landed before an instant."""
        return OrderModel(*[f.where(F.col("landed_at") < F.lit(instant)) for f in (self.users, self.products, self.orders, self.items)])

    @cached_property
    def cleaned_user(self) -> DataFrame:
        return silver.cleaned_user(self.users)

    @cached_property
    def cleaned_product(self) -> DataFrame:
        return silver.cleaned_product(self.products)

    @cached_property
    def orders_with_users(self) -> DataFrame:
        return silver.orders_with_users(self.orders, self.users)

    @cached_property
    def items_with_products(self) -> DataFrame:
        return silver.items_with_products(self.items, self.products)

    @cached_property
    def cleaned_order(self) -> DataFrame:
        return self.orders_with_users.select(*silver.CLEANED_ORDER_COLUMNS)

    @cached_property
    def cleaned_order_item(self) -> DataFrame:
        return self.items_with_products.select(*silver.CLEANED_ITEM_COLUMNS)

    @cached_property
    def dim_user(self) -> DataFrame:
        return gold.dim_user(self.cleaned_user)

    @cached_property
    def dim_product(self) -> DataFrame:
        return gold.dim_product(self.cleaned_product)

    # Narrowed silver views: the rows of cleaned_order / cleaned_order_item with
    # only the columns the fact and id-level reports use.
    @cached_property
    def order_buyers(self) -> DataFrame:
        return silver.order_buyers(self.orders, self.users)

    @cached_property
    def item_lines(self) -> DataFrame:
        return silver.item_lines(self.items, self.products)

    @cached_property
    def fact_daily_order(self) -> DataFrame:
        return gold.fact_daily_order(self.order_buyers, self.item_lines)
