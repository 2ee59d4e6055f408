"""Set up separate environments: generated CSV feeds and the whole chain over them in each."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.schemas import FEED_TABLES
from orderlake.streaming.pipeline import IncrementalPipeline
from orderlake.synthetic.landing import seed_landing_feeds

SILVER_TABLES = ("cleaned_user", "cleaned_product", "cleaned_order", "cleaned_order_item")
GOLD_TABLES = ("dim_user", "dim_product", "fact_daily_order")


def set_up_environments(spark: SparkSession, user_feed: DataFrame, product_feed: DataFrame, root: str,
                        environments: Sequence[str] = ("dev", "prd"), orders: int = 100_000,
                        as_of: dt.datetime | None = None, seed: int = 42) -> DataFrame:
    """environment, layer, table_name and row_count of the eleven tables stored in every environment.

    Everything of an environment lies in ``<root>/<environment>``: its dated CSV files by feed, and its tables
    and checkpoints in ``tables``.  Each has a seed of its own, so another seed changes nothing elsewhere, and
    one environment can be removed without the others.
    """
    seed_landing_feeds(spark, user_feed, product_feed, root, tuple(environments), orders, as_of, seed)
    counts = []
    for name in environments:
        home = f"{root.rstrip('/')}/{name}"
        chain = IncrementalPipeline(spark, f"{home}/tables", csv_folders={feed: f"{home}/{feed}" for feed in FEED_TABLES})
        chain.run()
        tables = [("bronze", FEED_TABLES[feed].removesuffix("_feed"), chain.bronze_table(feed)) for feed in FEED_TABLES]
        tables += [("silver", t, chain.silver_table(t)) for t in SILVER_TABLES] + [("gold", t, chain.gold_table(t)) for t in GOLD_TABLES]
        counts += [df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("environment"), F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "row_count")
            for layer, table, df in tables]
    return reduce(DataFrame.unionAll, counts)
