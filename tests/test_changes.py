"""Changes of the order fact per daily run, and gold as kept at each month's close."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import golden
from orderlake import jobs
from orderlake.plans import changes, closes
from orderlake.plans.gold import FACT_COLUMNS
from orderlake.plans.model import OrderModel
from orderlake.session import new_workspace
from table_tools import duck_views, norm


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_changes_match_the_statement_across_a_stop(spark, folder):
    root = new_workspace(spark, "changes")
    jobs.fact_changes_by_run(spark, folder, root, until=dt.date(2025, 12, 10))
    # A run that stored its changes but stopped before it noted the day is repeated without harm.
    model = OrderModel.from_folder(spark, folder)
    half = changes.fact_changes(model).where("run_date = date'2025-12-11'").limit(3)
    half.write.mode("append").partitionBy("run_date").parquet(f"{root}/fact_changes")
    stored = jobs.fact_changes_by_run(spark, folder, root)
    rows = norm(stored.collect())
    assert rows == norm(duck_views(folder).execute(changes.FACT_CHANGES_SQL).fetchall())
    assert norm(jobs.fact_changes_by_run(spark, folder, root).collect()) == rows  # nothing new
    last = Window.partitionBy("order_id", "product_id").orderBy(F.desc("run_date"))
    replayed = stored.withColumn("n", F.row_number().over(last)).where("n = 1").select(*FACT_COLUMNS)
    assert norm(replayed.collect()) == norm(jobs.fact_daily_order(spark, folder).collect())


def test_changes_between_two_versions_of_a_table(spark):
    shape = "k int, j string, v double"
    old = spark.createDataFrame([(1, "a", 1.0), (2, None, 2.0), (3, "c", None), (4, "d", 4.0)], shape)
    new = spark.createDataFrame([(1, "a", 1.0), (2, None, None), (3, "c", None), (5, "e", 4.0)], shape)
    found = norm(changes.table_changes(old, new, ["k", "j"]).collect())
    assert found == norm([("update", 2, None, None), ("delete", 4, "d", 4.0), ("insert", 5, "e", 4.0)])


def test_closes_match_the_statement(spark, folder):
    found = jobs.month_close_restatement(spark, folder, new_workspace(spark, "closes")).collect()
    want = duck_views(folder).execute(closes.month_close_restatement_sql()).fetchall()
    assert norm([[round(v, 2) if isinstance(v, float) else v for v in r] for r in found]) == norm(
        [[round(v, 2) if isinstance(v, float) else v for v in r] for r in want])


def test_a_close_is_kept_when_late_rows_arrive(spark):
    versions = closes.GoldVersions(spark, new_workspace(spark, "kept"))
    early = OrderModel(*golden.feeds(spark, (1,)).values())
    at = dt.datetime(2025, 12, 7, tzinfo=dt.timezone.utc)
    versions.store(early, at)
    versions.store(OrderModel(*golden.feeds(spark).values()), at)
    assert norm(versions.table("fact_daily_order", at).collect()) == norm(golden.FACT[1])
    # Without the note that it is complete, a version counts as interrupted and is stored again.
    other = dt.datetime(2025, 12, 6, tzinfo=dt.timezone.utc)
    versions.store(OrderModel(*golden.feeds(spark).values()), other)
    assert norm(versions.table("fact_daily_order", other).collect()) == norm(golden.FACT[1])
    assert versions.has(other) and not versions.has(dt.datetime(2025, 12, 8, tzinfo=dt.timezone.utc))
