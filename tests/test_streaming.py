"""The incremental pipeline across landing runs, restarts and idle runs."""

from __future__ import annotations

import datetime as dt
import threading
from orderlake.schemas import feed_schema
from orderlake.session import new_workspace
from orderlake.streaming import io
from orderlake.streaming.dedup import first_versions

import pytest
import golden


def _land(pipeline, feeds):
    for feed, df in feeds.items():
        df.write.mode("append").parquet(pipeline.layout.landing_rows(feed))


def test_first_version_wins_inside_one_micro_batch(spark):
    root = new_workspace(spark, "dedup")
    rows = [(7, 1, "late-copy", dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc), "orders/b.csv", 2,
             dt.datetime(2026, 1, 3, tzinfo=dt.timezone.utc)),
            (7, 1, "first", dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), "orders/a.csv", 9,
             dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)),
            (7, 1, "same-time-later-file", dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), "orders/b.csv", 1,
             dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc))]
    spark.createDataFrame(rows, feed_schema("orders")).write.parquet(f"{root}/in")
    stream = spark.readStream.schema(feed_schema("orders")).parquet(f"{root}/in")
    first_versions(stream, "order_id", ["order_id", "status"], f"{root}/out", f"{root}/cp",
                   "dedup").awaitTermination()
    got = spark.read.parquet(f"{root}/out").select("order_id", "status").collect()
    assert [tuple(r) for r in got] == [(7, "first")]
    # A later delivery of the same key, and a replayed copy, add nothing; a new key is added.
    later = [(7, 1, "newer", rows[0][3], "orders/c.csv", 1, dt.datetime(2026, 1, 4, tzinfo=dt.timezone.utc)),
             (8, 1, "other", rows[0][3], "orders/c.csv", 2, dt.datetime(2026, 1, 4, tzinfo=dt.timezone.utc))]
    spark.createDataFrame(later + rows[1:2], feed_schema("orders")).write.mode("append").parquet(f"{root}/in")
    first_versions(stream, "order_id", ["order_id", "status"], f"{root}/out", f"{root}/cp",
                   "dedup").awaitTermination()
    got = spark.read.parquet(f"{root}/out").select("order_id", "status").collect()
    assert sorted(tuple(r) for r in got) == [(7, "first"), (8, "other")]


def _land_file(spark, p, feed, rows, landed, file):
    """Rows as a landed file; ``rows`` hold the feed's own columns."""
    data = [(*r, file, i + 2, landed) for i, r in enumerate(rows)]
    spark.createDataFrame(data, feed_schema(feed)).write.mode("append").parquet(p.layout.landing_rows(feed))


def _when(day: int) -> dt.datetime:
    return dt.datetime(2026, 1, day, tzinfo=dt.timezone.utc)


def test_a_failed_job_is_raised_after_the_others_have_ended(spark):
    failed, ended = threading.Event(), []

    def fail():
        failed.set()
        raise ValueError("no")

    def wait():
        ended.append(failed.wait(60))

    with pytest.raises(ValueError):
        io.at_once(spark, [fail, wait])
    assert ended == [True]
