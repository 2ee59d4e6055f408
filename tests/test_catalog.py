"""Named tables and their audit."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from orderlake import jobs
from orderlake.plans.catalog import audit_named_tables
from orderlake.session import new_workspace


def test_named_tables_show_what_is_stored(spark, data_root):
    folder = f"{data_root}/sf0.001"
    root = new_workspace(spark, "named")
    first = jobs.named_tables_audit(spark, folder, root, "shop").collect()
    assert sorted(first) == sorted(jobs.named_tables_audit(spark, folder, root, "shop").collect())
    assert len({(r.layer, r.table_name) for r in first}) == 11
    fact = [r for r in first if r.table_name == "fact_daily_order"]
    assert fact[0].row_count == jobs.fact_daily_order(spark, folder).count() == spark.table("shop_gold.fact_daily_order").count()
    # An added column shows; an unknown table is an error.
    spark.range(3).selectExpr("id", "'x' AS added").write.mode("overwrite").option("path", f"{root}/other").saveAsTable("shop_gold.other")
    got = [tuple(r) for r in audit_named_tables(spark, ["shop_gold.other"]).collect()]
    assert sorted(got) == [("gold", "other", "added", 2, "string", 3), ("gold", "other", "id", 1, "bigint", 3)]
    with pytest.raises(AnalysisException):
        audit_named_tables(spark, ["shop_gold.missing"])


def test_table_audit_shows_an_added_column(spark, data_root):
    root = new_workspace(spark, "audit")
    for t in ("user_feed", "product_feed", "order_feed", "order_item_feed", "feed_lines"):
        df = spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet").limit(5)
        (df.selectExpr("*", "1 AS added") if t == "user_feed" else df).write.parquet(f"{root}/{t}.parquet")
    names = {(r.table_name, r.column_name, r.data_type) for r in jobs.table_audit(spark, root).collect()}
    assert ("user_feed", "added", "int") in names
