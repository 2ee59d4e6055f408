"""Batch readers for stored tables (Parquet, one folder or file per table).

The loaded feeds and the raw line table are read with their fixed schemas, so
no file footer has to be opened to infer a schema before planning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.schemas import FEED_TABLES, feed_schema, line_schema

_KNOWN_SCHEMAS = {table: feed for feed, table in FEED_TABLES.items()}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``folder``."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if name in _KNOWN_SCHEMAS:
        return spark.read.schema(feed_schema(_KNOWN_SCHEMAS[name])).parquet(path)
    if name == "feed_lines":
        return spark.read.schema(line_schema()).parquet(path)
    return spark.read.parquet(path)


def read_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Read a loaded feed (users, products, orders, order_items) with its origin columns."""
    return read_table(spark, folder, FEED_TABLES[feed])


def read_feeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {feed: read_feed(spark, folder, feed) for feed in FEED_TABLES}
