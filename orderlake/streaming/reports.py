"""Continuously maintained results over the incremental pipeline's tables.

* ``MonthlyProductTotals``: quantity per month and product name, kept up to date
  as orders and lines arrive, however late (no watermark).  The silver order and
  line streams are joined without a time bound; each micro-batch's new matches
  are summed and merged into the stored result.
* ``KeyedUpsert``: a keyed current-state table (orders by newest version, users
  by latest arrival).  A streaming aggregation keeps the current row of every key
  in the state store; each micro-batch appends the keys it changed to a change
  log, and the current table is the newest logged row per key.
* ``hourly_order_counts``: first-version orders per hour of business time, with
  a two-day watermark that bounds state and drops rows later than that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.arrival import arrival_key
from orderlake.functions.dates import month_start, utc_date
from orderlake.schemas import feed_names, feed_schema
from orderlake.streaming.io import finish, stored_table
from orderlake.streaming.pipeline import IncrementalPipeline


class MonthlyProductTotals:
    """Stored quantity per (month, product_name), merged batch by batch.

    Each micro-batch writes the full merged result as partition
    ``batch_id=<n>`` (replacing it if the batch is replayed), computed from the
    newest partition before ``n``; readers take the newest partition.  The
    result holds one row per month and name, so rewriting it is cheap.
    """

    def __init__(self, pipeline: IncrementalPipeline, name: str = "monthly_product_totals"):
        self.pipeline, self.name = pipeline, name
        self.path = pipeline.layout.gold(name)

    def _matches(self) -> DataFrame:
        p, l = self.pipeline, self.pipeline.layout
        orders = p.table_stream(l.silver("cleaned_order"), p.silver_table("cleaned_order").schema).select(
            "order_id", month_start(utc_date("updated_at")).alias("month"))
        items = p.table_stream(l.silver("cleaned_order_item"),
                               p.silver_table("cleaned_order_item").schema).select(
            "order_id", "product_name", "qty")
        return orders.join(items, "order_id", "inner").where(F.col("month").isNotNull())

    def _previous(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        stored = stored_table(spark, self.path)
        if stored is None:
            return None
        older = stored.where(F.col("batch_id") < batch_id)
        last = older.agg(F.max("batch_id")).first()[0]
        if last is None:
            return None
        return older.where(F.col("batch_id") == last).drop("batch_id")

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        delta = batch.groupBy("month", "product_name").agg(F.sum("qty").alias("product_total_qty"))
        prev = self._previous(batch.sparkSession, batch_id)
        merged = delta if prev is None else prev.unionByName(delta)
        out = (merged.groupBy("month", "product_name")
               .agg(F.sum("product_total_qty").cast("bigint").alias("product_total_qty"))
               .withColumn("batch_id", F.lit(batch_id)))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.path))

    def run(self) -> dict[str, int]:
        q = (self._matches().writeStream.queryName(self.name)
             .option("checkpointLocation", self.pipeline.layout.checkpoint(self.name))
             .foreachBatch(self._merge).trigger(availableNow=True).start())
        return finish([q])

    def result(self) -> DataFrame:
        spark = self.pipeline.spark
        stored = stored_table(spark, self.path)
        if stored is None:
            return spark.createDataFrame([], "month date, product_name string, product_total_qty bigint")
        last = stored.agg(F.max("batch_id")).first()[0]
        return stored.where(F.col("batch_id") == last).select("month", "product_name", "product_total_qty")


class KeyedUpsert:
    """A keyed current-state table fed by a stream of a bronze feed.

    ``order``: column(s) deciding which row of a key is current (largest wins).
    The change log is partitioned by micro-batch, and each partition is replaced
    when its batch is replayed, so the table is exactly-once.
    """

    def __init__(self, pipeline: IncrementalPipeline, feed: str, key: str, order, name: str):
        self.pipeline, self.feed, self.key, self.order, self.name = pipeline, feed, key, order, name
        self.path = pipeline.layout.gold(name)

    def _changes(self) -> DataFrame:
        p = self.pipeline
        rows = p.table_stream(p.layout.bronze(self.feed), feed_schema(self.feed))
        values = [c for c in feed_names(self.feed) if c != self.key]
        return (rows.where(F.col(self.key).isNotNull()).groupBy(self.key)
                .agg(F.max_by(F.struct(*values), self.order).alias("current"),
                     F.count(F.lit(1)).alias("versions"))
                .select(self.key, "current.*", "versions"))

    def _log(self, batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.path))

    def run(self) -> dict[str, int]:
        q = (self._changes().writeStream.queryName(self.name).outputMode("update")
             .option("checkpointLocation", self.pipeline.layout.checkpoint(self.name))
             .foreachBatch(self._log).trigger(availableNow=True).start())
        return finish([q])

    @property
    def snapshots(self) -> str:
        return f"{self.path}/_snapshots"

    def _latest_snapshot(self) -> tuple[DataFrame, int] | None:
        snaps = stored_table(self.pipeline.spark, self.snapshots)
        if snaps is None:
            return None
        upto = snaps.agg(F.max("upto")).first()[0]
        if upto is None:
            return None
        return snaps.where(F.col("upto") == upto).drop("upto"), upto

    def result(self) -> DataFrame:
        """The current row of every key: its newest logged version.

        Starts from the latest snapshot (see ``compact``) and adds the change log
        written after it.
        """
        spark = self.pipeline.spark
        log = stored_table(spark, self.path)
        if log is None:
            schema = feed_schema(self.feed, with_origin=False)
            return spark.createDataFrame([], schema).withColumn("versions", F.lit(None).cast("bigint"))
        snapshot = self._latest_snapshot()
        if snapshot is not None:
            snap, upto = snapshot
            log = log.where(F.col("batch_id") > upto).unionByName(snap.withColumn("batch_id", F.lit(upto)))
        cols = [c for c in log.columns if c not in (self.key, "batch_id")]
        return (log.groupBy(self.key)
                .agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("r"))
                .select(self.key, "r.*"))

    def compact(self) -> None:
        """Fold the change log into a snapshot, so reads stop scanning old batches.

        The snapshot is written as ``_snapshots/upto=<last batch>``; writing it
        again for the same batch replaces it.
        """
        log = stored_table(self.pipeline.spark, self.path)
        if log is None:
            return
        upto = log.agg(F.max("batch_id")).first()[0]
        if upto is None:
            return
        current = self.result().withColumn("upto", F.lit(upto))
        staged = f"{self.pipeline.layout.root}/_work/{self.name}_snapshot"
        current.write.mode("overwrite").parquet(staged)
        (self.pipeline.spark.read.parquet(staged).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("upto").parquet(self.snapshots))


def order_status_upsert(pipeline: IncrementalPipeline) -> KeyedUpsert:
    """Orders by newest version: latest updated_at (null lowest), ties to the later arrival."""
    order = F.struct(F.col("updated_at"), arrival_key())
    return KeyedUpsert(pipeline, "orders", "order_id", order, "order_status_current")


def user_profile_upsert(pipeline: IncrementalPipeline) -> KeyedUpsert:
    """Users by latest arrival: each later row overwrites the profile completely."""
    return KeyedUpsert(pipeline, "users", "user_id", arrival_key(), "user_profile_current")


def hourly_order_counts(pipeline: IncrementalPipeline, watermark: str = "2 days",
                        name: str = "hourly_order_counts") -> dict[str, int]:
    """Append first-version orders per hour of updated_at, with a watermark.

    Reads the stored first versions, so later versions of an order never count.
    Orders whose updated_at is more than ``watermark`` behind the latest seen are
    dropped; an hour is written once the watermark has passed its end.
    """
    p, l = pipeline, pipeline.layout
    rows = (p.table_stream(l.silver("first_order"), feed_schema("orders", with_origin=False))
            .where(F.col("updated_at").isNotNull()).withWatermark("updated_at", watermark))
    counts = (rows.groupBy(F.window("updated_at", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("orders"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "orders"))
    q = (counts.writeStream.format("parquet").queryName(name).outputMode("append")
         .option("path", l.gold(name)).option("checkpointLocation", l.checkpoint(name))
         .trigger(availableNow=True).start())
    return finish([q])
