"""Header-bearing CSV files: dated export and fixed-schema reading.

The options make a write/read round trip exact: quotes are doubled (not
backslash-escaped), surrounding spaces are kept, timestamps keep microseconds
and carry their zone, and an empty string stays distinct from null.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.schemas import FEED_COLUMNS, feed_names, feed_schema
from orderlake.sources.lines import parse_value

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "multiLine": "true",
}


def data_day(source_file) -> Column:
    """The yyyyMMdd day in a landed file's name."""
    return F.try_to_timestamp(F.regexp_extract(source_file, r"_(\d{8})", 1), F.lit("yyyyMMdd")).cast("date")


def export_dated_csv(df: DataFrame, root: str, feed: str, day_column: str = "day") -> None:
    """Write a feed's columns, in file order, as one CSV folder per data day.

    Folders are ``<root>/day=yyyy-MM-dd``; writing a day again replaces only that
    day's folder (dynamic partition overwrite).  Rows are rebalanced on the day
    first, so each day is written by few tasks and a very large day is split.
    """
    (df.select(*feed_names(feed), day_column).hint("rebalance", day_column)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**CSV_OPTIONS).partitionBy(day_column).csv(root))


def read_dated_csv(spark: SparkSession, root: str, feed: str, day_column: str = "day") -> DataFrame:
    """Read dated CSV folders back with the feed's fixed schema plus the day."""
    schema = T.StructType(feed_schema(feed, with_origin=False).fields
                          + [T.StructField(day_column, T.DateType(), True)])
    # The reader puts its null marker in place of unquoted empty fields only, so
    # with a marker made up for this read a quoted "" stays the empty string.
    return spark.read.schema(schema).options(**CSV_OPTIONS, nullValue=uuid.uuid4().hex).csv(root)


def _landing_time() -> Column:
    """The time in a ``landed_at=yyyyMMddTHHmmss.SSSSSS`` folder of a file's path, else its modification time."""
    stamp = F.regexp_extract(F.col("_metadata.file_path"), r"/landed_at=([0-9]{8}T[0-9]{6}\.[0-9]{6})/", 1)
    return F.coalesce(F.try_to_timestamp(stamp, F.lit("yyyyMMdd'T'HHmmss.SSSSSS")),
                      F.col("_metadata.file_modification_time"))


def _value(name: str, type_name: str) -> Column:
    """A field's typed value, read as in raw lines; times may also carry a zone."""
    value = parse_value(F.col(name), type_name)
    if type_name == "timestamp":
        value = F.coalesce(value, F.try_to_timestamp(F.col(name), F.lit(CSV_OPTIONS["timestampFormat"])))
    return value.alias(name)


def csv_feed_stream(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Stream newly landed CSV files of a feed, at any depth below ``folder``.

    Each file is read once (the file source keeps a log of seen files in the
    checkpoint).  Fields bind by position; empty and unparsable ones are null.
    line_no is null here: a stream cannot count rows within a file, so
    ``orderlake.streaming.io.land_files`` numbers them as it stores each batch.
    """
    texts = T.StructType([T.StructField(n, T.StringType()) for n in feed_names(feed)])
    rows = (spark.readStream.schema(texts).options(**CSV_OPTIONS)
            .option("recursiveFileLookup", "true").csv(folder))
    return rows.select(*[_value(n, t) for n, t in FEED_COLUMNS[feed]],
                       F.col("_metadata.file_path").alias("source_file"),
                       F.lit(None).cast("int").alias("line_no"), _landing_time().alias("landed_at"))
