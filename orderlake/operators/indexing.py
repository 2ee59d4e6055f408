"""Dense 0..n-1 positions for the distinct values of a column, computed in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_positions(values: DataFrame, key: str, buckets: int = 1024) -> DataFrame:
    """(key, idx) with idx running over 0..n-1 for the n distinct non-null keys.

    Keys are hashed into ``buckets`` groups and numbered inside each group in
    parallel; a prefix sum over the ``buckets`` group sizes (a table of at most
    ``buckets`` rows, hence broadcast) turns local numbers into global ones.
    """
    distinct = values.where(F.col(key).isNotNull()).select(key).distinct()
    grouped = distinct.withColumn("_b", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)))
    local = grouped.withColumn("_local", F.row_number().over(Window.partitionBy("_b").orderBy(key)) - 1)
    sizes = grouped.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).select("_b", "_off")
    return (local.join(F.broadcast(offsets), "_b", "inner")
            .select(key, (F.col("_off") + F.col("_local")).cast("bigint").alias("idx")))
