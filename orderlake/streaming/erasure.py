"""Erase the personal details of users from everything the incremental chain has stored.

The ids are kept in a list for good.  Later runs null the details of listed users as they write, so neither
a new delivery nor a name that a join still reads comes back.  Rows stored earlier are rewritten: the
micro-batches that hold such details are written again with nulls, and marked, so that no stream takes them
for new input.  Rows, keys and sales stay as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.arrival import last_by_arrival
from orderlake.plans import gold
from orderlake.plans.sql import with_ctes
from orderlake.streaming.io import BUCKET, REWRITTEN, store_row, stored_table

BRONZE_DETAILS = ("name", "email", "phone")
SILVER_DETAILS = ("user_name", "user_email", "user_phone")


def deactivated_users(users: DataFrame) -> DataFrame:
    """user_id of every user whose last row in arrival order has is_active false (null is not false)."""
    return last_by_arrival(users, "user_id", ["user_id", "is_active"]).where(~F.col("is_active")).select("user_id")


def without_details(rows: DataFrame, erased: DataFrame, details: tuple[str, ...]) -> DataFrame:
    """``rows`` with nulls in place of the details of erased users."""
    gone = erased.select("user_id", F.lit(True).alias("_gone"))
    return rows.join(gone, "user_id", "left").select(
        *[F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c in details else F.col(c) for c in rows.columns])


class ErasedUsers:
    """The list of erased users of one pipeline, and the work of erasing them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.path = spark, f"{root}/_settings/erased_users"
        self.work = f"{root}/_work/erasure"

    def ids(self) -> DataFrame | None:
        return stored_table(self.spark, self.path)

    def add(self, ids: DataFrame) -> None:
        new, known = ids.select(F.col("user_id").cast("bigint").alias("user_id")).where("user_id is not null").distinct(), self.ids()
        (new if known is None else new.join(known, "user_id", "left_anti")).write.mode("append").parquet(self.path)

    def clean(self, batch: DataFrame, details: tuple[str, ...]) -> DataFrame:
        """A micro-batch as it may be stored."""
        erased = self.ids()
        return batch if erased is None else without_details(batch, erased, details)

    def rewrite(self, path: str, details: tuple[str, ...]) -> None:
        """Null the details in a stored table's micro-batches that still hold some of listed users."""
        self.finish_rewrite(path)
        rows = self.spark.read.option("mergeSchema", "true").parquet(path).drop(REWRITTEN)
        held: Column = reduce(Column.__or__, [F.col(c).isNotNull() for c in details])
        batches = [r[0] for r in rows.where(held).join(self.ids(), "user_id", "left_semi").select("batch_id").distinct().collect()]
        if not batches:
            return
        fresh = without_details(rows.where(F.col("batch_id").isin(batches)), self.ids(), details).withColumn(REWRITTEN, F.unix_micros(F.current_timestamp()))
        fresh.write.mode("overwrite").parquet(f"{self.work}/rows")
        self._note(path)
        self.finish_rewrite(path)

    def finish_rewrite(self, path: str) -> None:
        """Put staged micro-batches in place, also those that an interrupted call left."""
        note = stored_table(self.spark, f"{self.work}/table")
        if note is not None and note.first()["path"] == path:
            rows = self.spark.read.parquet(f"{self.work}/rows")
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*[c for c in ("batch_id", BUCKET) if c in rows.columns]).parquet(path))
            self._note("")

    def _note(self, path: str) -> None:
        store_row(self.spark, f"{self.work}/table", path=path)


def erase_users(pipeline, ids: DataFrame | None = None) -> DataFrame:
    """Erase users from the bronze and silver tables and dim_user; by default all deactivated ones.

    First carries everything that has landed through the chain.  Streams of your own over these tables must
    be up to date too, since they skip rewritten rows.  Returns table_name, user_id and rows: how many rows each
    erased user has in each table.  Doing it again changes nothing.
    """
    p, layout = pipeline, pipeline.layout
    p.run()
    p.erased.add(deactivated_users(p.bronze_table("users")) if ids is None else ids)
    p.erased.rewrite(layout.bronze("users"), BRONZE_DETAILS)
    p.erased.rewrite(layout.silver("cleaned_user"), BRONZE_DETAILS)
    p.erased.rewrite(layout.silver("cleaned_order"), SILVER_DETAILS)
    gold.write_gold(gold.dim_user(p.silver_table("cleaned_user")), layout.gold("dim_user"), "dim_user")
    tables = {"user": p.bronze_table("users"), "cleaned_user": p.silver_table("cleaned_user"),
              "cleaned_order": p.silver_table("cleaned_order"), "dim_user": p.gold_table("dim_user")}
    counts = [df.join(p.erased.ids(), "user_id", "left_semi").groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table_name"), "user_id", "rows") for name, df in tables.items()]
    return reduce(DataFrame.unionAll, counts)


# Rows per table of the users whose last delivered row is inactive; dim_user keeps one row of each.
USER_ERASURE_SQL = with_ctes({
    "erased": "SELECT user_id FROM user_feed WHERE user_id IS NOT NULL GROUP BY user_id "
              "HAVING arg_max(coalesce(CAST(is_active AS INT), -1), (landed_at, source_file, line_no)) = 0",
    "active": "SELECT * FROM user_feed WHERE is_active AND user_id IN (SELECT user_id FROM erased)",
    "first_order": "SELECT order_id, arg_min(coalesce(user_id, -1), (landed_at, source_file, line_no)) AS user_id FROM order_feed "
                   "WHERE order_id IS NOT NULL GROUP BY order_id"},
    "SELECT 'user' AS table_name, user_id, COUNT(*) AS rows FROM user_feed WHERE user_id IN (SELECT user_id FROM erased) GROUP BY user_id "
    "UNION ALL SELECT 'cleaned_user', user_id, COUNT(*) FROM active GROUP BY user_id "
    "UNION ALL SELECT 'cleaned_order', a.user_id, COUNT(*) FROM active a JOIN first_order o ON a.user_id = o.user_id GROUP BY a.user_id "
    "UNION ALL SELECT 'dim_user', user_id, 1 FROM active GROUP BY user_id")
