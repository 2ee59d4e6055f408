"""Seeded jobs over the sample tables: email addresses, the audit sample and generated landing files."""

from __future__ import annotations

import datetime as dt

import pytest

from orderlake import jobs
from orderlake.functions.email import EMAIL_DOMAINS
from orderlake.session import new_workspace
from orderlake.sources.feeds import read_feeds
from orderlake.synthetic.landing import seed_landing_feeds

from table_tools import duck_views, norm


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_email_of_every_named_user(spark, data_root, table):
    got = jobs.email_from_name(spark, f"{data_root}/{table}", seed=3).collect()
    parts = [(r.user_id, r.name, *r.email.rsplit("@", 1)) for r in got]
    want = duck_views(f"{data_root}/{table}").execute(
        "SELECT user_id, name, replace(lower(name), ' ', '.') FROM user_feed WHERE name IS NOT NULL").fetchall()
    assert norm(p[:3] for p in parts) == norm(want)
    assert {p[3] for p in parts} == set(EMAIL_DOMAINS)
    assert norm(got) == norm(jobs.email_from_name(spark, f"{data_root}/{table}", seed=3).collect())
    assert norm(got) != norm(jobs.email_from_name(spark, f"{data_root}/{table}", seed=4).collect())


def test_sample_keeps_the_share_of_each_status(spark, data_root):
    from orderlake.plans.sampling import stratified_order_sample

    orders = read_feeds(spark, f"{data_root}/sf0.01")["orders"]
    first = norm(stratified_order_sample(orders, default_fraction=1.0).collect())
    sample = stratified_order_sample(orders, {"pending": 1.0, "shipped": 0.0, "completed": 0.5}, default_fraction=0.1)
    got = norm(sample.collect())
    assert set(got) <= set(first) and got == norm(stratified_order_sample(
        orders.repartition(7), {"pending": 1.0, "shipped": 0.0, "completed": 0.5}, default_fraction=0.1).collect())
    column = sample.columns.index("status")

    def count(rows, status):
        return sum(r[column] == status for r in rows)

    assert count(got, "pending") == count(first, "pending") > 0
    assert count(got, "shipped") == 0 < count(first, "shipped")
    for status, share in (("completed", 0.5), ("processing", 0.1)):
        n = count(first, status)
        assert abs(count(got, status) - share * n) <= 5 * (share * (1 - share) * n) ** 0.5  # five standard deviations
    once = duck_views(f"{data_root}/sf0.01").execute("SELECT count(DISTINCT order_id) FROM order_feed").fetchone()[0]
    assert len(first) == once


def test_seeded_files_hold_each_feed_of_each_environment(spark, data_root):
    feeds = read_feeds(spark, f"{data_root}/sf0.001")
    root = new_workspace(spark, "seeded")

    def seed():
        return {(r.environment, r.feed): r.rows for r in seed_landing_feeds(
            spark, feeds["users"], feeds["products"], root, orders=50, as_of=dt.datetime(2026, 1, 15, tzinfo=dt.timezone.utc)).collect()}

    rows = seed()
    assert set(rows) == {(env, feed) for env in ("dev", "prd") for feed in feeds}
    users = feeds["users"].where("user_id is not null").select("user_id").distinct().count()
    for env in ("dev", "prd"):
        assert rows[env, "users"] == users and rows[env, "orders"] == 50
        assert 50 <= rows[env, "order_items"] <= 500
        stored = spark.read.option("header", "true").csv(f"{root}/{env}/order_items")
        assert stored.select("order_id").distinct().count() == 50
    assert seed() == rows  # landing the day again replaces it
