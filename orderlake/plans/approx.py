"""Approximate summaries with stated error bounds.

Each uses a mergeable sketch that Spark combines on the map side: HyperLogLog++
for distinct counts and the Greenwald-Khanna summary behind percentile_approx
for quantiles.  The heavy-hitter list is exact: a partial-aggregated count per
product is already cheap, so it is well within any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import month_start

# Relative standard deviation of the distinct-count sketch: the 5% bound is
# five standard deviations away.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: relative rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_buyers_by_month(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return (fact.where(F.col("order_date").isNotNull())
            .groupBy(month_start("order_date").alias("month"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_buyers")))


def approx_quantity_quantiles(cleaned_order_item: DataFrame,
                              accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("qty", [0.5, 0.9, 0.99], accuracy)
    return (cleaned_order_item.where(F.col("qty").isNotNull())
            .groupBy("product_category").agg(q.alias("_q"))
            .select("product_category", F.col("_q")[0].cast("int").alias("q50"),
                    F.col("_q")[1].cast("int").alias("q90"), F.col("_q")[2].cast("int").alias("q99")))


def approx_top_products(cleaned_order_item: DataFrame, k: int = 20) -> DataFrame:
    return (cleaned_order_item.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.desc("_n"), F.asc("product_id")).limit(k)
            .select("product_id", F.col("_n").cast("double").alias("approx_lines")))
