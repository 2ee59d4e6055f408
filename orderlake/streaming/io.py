"""Small helpers around streaming sources and sinks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


# The partition column of tables stored by micro-batch.
BATCH = T.StructField("batch_id", T.LongType())


def stored_table(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """A stored table, or None if nothing was ever written there; any other failure to read is raised."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def at_once(spark: SparkSession, jobs: Iterable[Callable[[], Any]]) -> list:
    """Run jobs that do not need each other at the same time, and return their results in order.

    Many are short, so most of their time is planning and committing, which would leave the executors idle.
    All have ended when this returns or raises the first failure.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]


def ensure_folder(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Make sure a folder a stream reads from exists, by writing zero rows to it once."""
    if stored_table(spark, path, schema) is not None:
        return
    columns = [F.lit(None).cast(c.dataType).alias(c.name) for c in schema]
    spark.range(1).select(*columns).where(F.lit(False)).write.mode("append").parquet(path)


def store_row(spark: SparkSession, path: str, /, **values: bool | int | str | Column) -> None:
    """Replace what is stored at ``path`` by one row of these values.

    Made of literals, it needs a single task and no Python worker; every run stores several such rows.
    """
    columns = [F.lit(value).alias(name) for name, value in values.items()]
    spark.range(0, 1, 1, 1).select(*columns).write.mode("overwrite").parquet(path)


def start_append(df: DataFrame, path: str, checkpoint: str, name: str) -> StreamingQuery:
    """Start appending a stream to a Parquet table, taking all input available now.

    The sink's own log under ``path`` and the checkpoint form one unit: together
    they give exactly-once appends across stops and restarts.
    """
    return (df.writeStream.format("parquet").queryName(name)
            .option("path", path).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())


# When (in microseconds) rows of a micro-batch were written again, after streams had read them; null in all other rows.
REWRITTEN = "rewritten"

# Silver orders and lines lie in partitions of neighbouring order ids, so that what a run touched is found
# without reading all history: new orders have new ids.  Stored tables rely on this number.
BUCKET = "order_bucket"
ORDERS_PER_BUCKET = 1_000_000


def in_buckets(rows: DataFrame) -> DataFrame:
    """``rows`` with the bucket of their order_id."""
    return rows.withColumn(BUCKET, F.floor(F.col("order_id") / F.lit(ORDERS_PER_BUCKET)))


def start_batches(df: DataFrame, path: str, checkpoint: str, name: str,
                  prepare: Callable[[DataFrame, int], DataFrame] = lambda batch, batch_id: batch, by: Sequence[str] = ()) -> StreamingQuery:
    """Like ``start_append``, but each micro-batch ``n`` is stored as ``<path>/batch_id=n``, so that it can be rewritten.

    A replayed micro-batch replaces its folder.  ``prepare`` turns a micro-batch and its number into the rows
    to store, and ``by`` names columns that they are partitioned by.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch, batch_id)
        (rows.hint("rebalance", *by) if by else rows).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
            *by).parquet(f"{path}/batch_id={batch_id}")

    return (df.writeStream.queryName(name).option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(availableNow=True).start())


def land_files(rows: DataFrame, path: str, checkpoint: str, name: str) -> StreamingQuery:
    """Store a stream of CSV file rows under ``path``, numbered in file order.

    Files whose values may hold line breaks are never split, so one task reads a
    file from top to bottom and its running row number orders the file's rows
    (it is not the physical line number).  Micro-batch ``n`` writes
    ``<path>/files-n`` and replaces it if it is replayed.
    """
    row_in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("line_no", (row_in_task + 2).cast("int"))  # line 1 is the header
         .write.mode("overwrite").parquet(f"{path}/files-{batch_id}"))

    return (rows.writeStream.queryName(name).option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(availableNow=True).start())


def rows_read(query: StreamingQuery) -> int:
    """Input rows the (finished) query processed in this run."""
    return int(sum(p.get("numInputRows", 0) for p in (query.recentProgress or [])))


def finish(queries: list[StreamingQuery]) -> dict[str, int]:
    """Wait for queries started together and report the rows each one read."""
    out = {}
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name} failed: {q.exception()}")
        out[q.name] = rows_read(q)
    return out
