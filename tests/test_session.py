"""Session helpers."""

from __future__ import annotations

from orderlake.session import new_workspace, shared_root, sizing_conf


def test_sizing_scales_with_input():
    small = sizing_conf(10 << 30)
    big = sizing_conf(100 << 40)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 << 20)


def test_workspaces_are_fresh_folders_under_the_shared_root(spark):
    root = shared_root(spark)
    a, b = new_workspace(spark, "x"), new_workspace(spark, "x")
    assert a != b and a.startswith(root + "/x-") and b.startswith(root + "/x-")
