"""Incremental refresh of the stored fact: recompute only the orders a run touched.

Silver tables only grow, and every fact row belongs to one order whose date
never changes (the first version wins).  So after a run, the fact rows of the
orders that received new silver rows are recomputed from silver, and only the
``order_date`` partitions holding those orders are replaced; all other
partitions stay as they are.  A stream over the two silver tables delivers the
touched order ids, and its ``foreachBatch`` does the merge.  The merge reads
silver at the time it runs, so replaying a micro-batch gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.plans import gold
from orderlake.streaming.io import BUCKET, finish, in_buckets, stored_table


class FactMerge:
    """Keeps ``<root>/gold/fact_daily_order`` current by partition-level merges."""

    name = "fact_merge"

    def __init__(self, pipeline):
        self.pipeline = pipeline
        layout = pipeline.layout
        self.fact = layout.gold("fact_daily_order")
        self.work = f"{layout.root}/_work/{self.name}"

    def _touched_orders(self) -> DataFrame:
        p, l = self.pipeline, self.pipeline.layout
        orders = p.table_stream(l.silver("cleaned_order"), p.silver_table("cleaned_order").schema)
        items = p.table_stream(l.silver("cleaned_order_item"), p.silver_table("cleaned_order_item").schema)
        return orders.select("order_id").unionByName(items.select("order_id"))

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate result once and read it back (cuts the lineage)."""
        path = f"{self.work}/{name}"
        df.write.mode("overwrite").parquet(path)
        return df.sparkSession.read.parquet(path)

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        p = self.pipeline
        touched = self._stage(batch.select("order_id").distinct(), "touched")
        # One number per million neighbouring ids; only their partitions of silver are read.
        buckets = [r[0] for r in in_buckets(touched).select(BUCKET).distinct().collect()]
        orders = p.silver_table("cleaned_order", buckets).join(touched, "order_id", "left_semi")
        fresh = self._stage(gold.fact_daily_order(orders, p.silver_table("cleaned_order_item", buckets)), "fresh")
        # The dates of the touched orders: one value per calendar day, a small set.
        days = [r[0] for r in fresh.select("order_date").distinct().collect()]
        if not days:
            return
        merged = fresh
        old = _stored_fact(spark, self.fact)
        if old is not None:
            known = [d for d in days if d is not None]
            in_days = F.col("order_date").isin(known) if known else F.lit(False)
            if None in days:
                in_days = in_days | F.col("order_date").isNull()
            # Stored apart first, since their partitions are about to be replaced.
            merged = fresh.unionByName(self._stage(old.where(in_days).join(touched, "order_id", "left_anti"), "kept"))
        (merged.hint("rebalance", "order_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("order_date").parquet(self.fact))

    def run(self) -> dict[str, int]:
        q: StreamingQuery = (self._touched_orders().writeStream.queryName(self.name)
                             .option("checkpointLocation", self.pipeline.layout.checkpoint(self.name))
                             .foreachBatch(self._merge).trigger(availableNow=True).start())
        return finish([q])


def _stored_fact(spark, path: str) -> DataFrame | None:
    stored = stored_table(spark, path, gold.FACT_SCHEMA)
    return None if stored is None else stored.select(*gold.FACT_COLUMNS)
