"""Set-up job: generate feeds for several environments and land them as dated CSV."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sources.csv_files import export_dated_csv
from orderlake.synthetic import generators as g


def seed_landing_feeds(spark: SparkSession, user_feed: DataFrame, product_feed: DataFrame, root: str,
                       environments: tuple[str, ...] = ("dev", "prd"), orders: int = 100_000,
                       as_of: dt.datetime | None = None, seed: int = 42) -> DataFrame:
    """Land users, products, orders and order lines per environment under ``root``.

    Files go to ``<root>/<env>/<feed>/day=<as_of date>``; landing a day again
    replaces it.  Returns (environment, feed, rows) read back from the files.
    """
    as_of = g._utc(as_of)
    day = F.lit(as_of.date())
    summary = []
    for i, env in enumerate(environments):
        s = seed + i
        feeds = {
            "users": g.generate_users(user_feed, as_of.date(), s),
            "products": g.generate_products(product_feed, as_of.date(), seed=s),
            "orders": g.generate_orders(spark, user_feed, orders, as_of, s),
            "order_items": g.generate_order_items(spark, product_feed, orders, as_of=as_of, seed=s),
        }
        for feed, df in feeds.items():
            path = f"{root.rstrip('/')}/{env}/{feed}"
            export_dated_csv(df.withColumn("day", day), path, feed)
            summary.append(spark.read.option("header", "true").csv(path).groupBy().count()
                           .select(F.lit(env).alias("environment"), F.lit(feed).alias("feed"),
                                   F.col("count").alias("rows")))
    out = summary[0]
    for s_df in summary[1:]:
        out = out.unionByName(s_df)
    return out
