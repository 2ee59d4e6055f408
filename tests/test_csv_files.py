"""Dated CSV export and fixed-schema read-back."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from orderlake.schemas import feed_schema
from orderlake.session import new_workspace
from orderlake.sources.csv_files import export_dated_csv, read_dated_csv

from table_tools import norm

UTC = dt.timezone.utc


def test_round_trip_keeps_every_value(spark):
    # Made-up lines with awkward strings, nulls and microsecond times.
    t = dt.datetime(2025, 10, 1, 1, 2, 3, 456789, tzinfo=UTC)
    rows = [(1, 2, 3, 4, 5.25, 'a, "quoted" status', t, "order_items/order_items_20251001_s00.csv", 2, t),
            (1, 2, 3, 4, 5.25, 'a, "quoted" status', t, "order_items/order_items_20251001_s00.csv", 2, t),
            (None, None, None, None, None, None, None, "order_items/order_items_20251002_s00.csv", 3, t),
            (7, 8, 9, -1, 0.1, "  spaced  ", t, "order_items/order_items_20251002_s00.csv", 4, t),
            (7, 8, 10, 999, 1e-7, "", t, "order_items/order_items_20251002_s00.csv", 5, t),
            (7, 8, 11, 0, 123456789.99, "ünïcødé 漢字", t, "order_items/order_items_20251002_s00.csv", 6, t)]
    df = spark.createDataFrame(rows, feed_schema("order_items")).withColumn(
        "day", F.to_date(F.regexp_extract("source_file", r"_(\d{8})", 1), "yyyyMMdd"))
    root = new_workspace(spark, "csv")
    export_dated_csv(df, root, "order_items")
    export_dated_csv(df.where(F.col("day") == F.lit(dt.date(2025, 10, 1))), root, "order_items")
    assert sorted(d for d in os.listdir(root) if d.startswith("day=")) == ["day=2025-10-01", "day=2025-10-02"]
    back = read_dated_csv(spark, root, "order_items").collect()
    want = df.drop("source_file", "line_no", "landed_at").collect()
    assert norm(back) == norm(want)


def test_csv_folder_stream_reads_each_file_once(spark):
    from orderlake.sources.csv_files import csv_feed_stream

    root = new_workspace(spark, "csv_stream")
    t = dt.datetime(2025, 10, 1, 1, 2, 3, tzinfo=UTC)
    rows = [(1, 2, "pending", t, "orders/orders_20251001.csv", 2, t)]
    df = spark.createDataFrame(rows, feed_schema("orders")).withColumn("day", F.lit(dt.date(2025, 10, 1)))
    export_dated_csv(df, f"{root}/in", "orders")

    def run():
        q = (csv_feed_stream(spark, f"{root}/in", "orders").writeStream.format("parquet")
             .option("path", f"{root}/out").option("checkpointLocation", f"{root}/cp")
             .trigger(availableNow=True).start())
        q.awaitTermination()

    run()
    run()
    back = spark.read.parquet(f"{root}/out").collect()
    assert [(r.order_id, r.user_id, r.status) for r in back] == [(1, 2, "pending")]
    assert back[0].source_file.endswith(".csv") and back[0].landed_at is not None
