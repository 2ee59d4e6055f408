"""Physical plan shapes the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from orderlake import jobs
from orderlake.plans import reports
from orderlake.plans.gold import write_gold
from orderlake.plans.model import OrderModel
from orderlake.session import new_workspace

from table_tools import norm


def _explain(df, mode: str) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def _plan(df) -> str:
    return _explain(df, "simple")


def _formatted(df) -> str:
    return _explain(df, "formatted")


def test_fact_shares_one_exchange_between_join_and_aggregate(spark, data_root):
    fact = jobs.fact_daily_order(spark, f"{data_root}/sf0.001")
    text = _formatted(fact)
    # The fact's aggregation sits right above the order_id join: no exchange
    # between them, so join and aggregation share one shuffle.
    above_join = text.split("SortMergeJoin", 1)[0]
    assert "Exchange" not in above_join, text
    assert "hashpartitioning(order_id" in text
    assert "PushedFilters: [IsNotNull(order_id)]" in text


def test_scans_read_only_needed_columns(spark, data_root):
    fact = jobs.fact_daily_order(spark, f"{data_root}/sf0.001")
    text = _formatted(fact)
    assert "ReadSchema: struct<user_id:bigint,is_active:boolean>" in text


def test_month_filter_prunes_stored_fact_partitions(spark, data_root):
    m = OrderModel.from_folder(spark, f"{data_root}/sf0.001")
    root = new_workspace(spark, "plans")
    write_gold(m.fact_daily_order, f"{root}/fact_daily_order", "fact_daily_order")
    write_gold(m.dim_product, f"{root}/dim_product", "dim_product")
    best = jobs.best_seller_of_month(spark, f"{data_root}/sf0.001", dt.date(2026, 1, 15), gold=root)
    assert best.collect() == reports.best_seller_of_month(m.fact_daily_order, m.dim_product, dt.date(2026, 1, 15)).collect()
    text = _formatted(best)
    assert "order_feed" not in text
    assert "PartitionFilters: [isnotnull(order_date" in text and "2026-01-01" in text, text
    assert "TakeOrderedAndProject" in text


def test_top_users_limit_runs_before_the_exchange(spark, data_root):
    text = _plan(jobs.top_users_by_month(spark, f"{data_root}/sf0.001"))
    assert text.count("WindowGroupLimit") == 2


def test_heavy_buyers_are_split(spark, data_root):
    plain = OrderModel.from_folder(spark, f"{data_root}/sf0.001").cleaned_order.collect()
    small = {"autoBroadcastJoinThreshold": "-1", "advisoryPartitionSizeInBytes": "1k", "coalescePartitions.enabled": "false",
             "skewJoin.skewedPartitionThresholdInBytes": "1k", "skewJoin.skewedPartitionFactor": "1.1"}
    before = {f"spark.sql.adaptive.{k}": spark.conf.get(f"spark.sql.adaptive.{k}", None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(f"spark.sql.adaptive.{k}", v)
        split = OrderModel.from_folder(spark, f"{data_root}/sf0.001").cleaned_order
        rows = split.collect()
        assert "SortMergeJoin(skew=true)" in _plan(split)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert norm(rows) == norm(plain)


def test_only_a_small_catalogue_is_broadcast(spark, data_root, monkeypatch):
    from orderlake.operators import joins

    items = OrderModel.from_folder(spark, f"{data_root}/sf0.001").cleaned_order_item
    assert "BroadcastHashJoin" in _plan(items)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    shuffled = OrderModel.from_folder(spark, f"{data_root}/sf0.001").cleaned_order_item
    assert "BroadcastHashJoin" not in _plan(shuffled)
    assert norm(shuffled.collect()) == norm(items.collect())


def test_big_baskets_are_split_without_changing_pairs(spark, data_root):
    from orderlake.plans.sales import co_purchased_pairs

    m = OrderModel.from_folder(spark, f"{data_root}/sf0.001")
    plain = co_purchased_pairs(m.cleaned_order_item, 3).collect()
    split = co_purchased_pairs(m.cleaned_order_item, 3, part_products=2).collect()
    assert len(plain) > 0
    assert sorted(map(tuple, plain)) == sorted(map(tuple, split))
