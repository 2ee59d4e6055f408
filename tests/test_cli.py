"""The command line runs reports and lists them."""

from __future__ import annotations

from orderlake.__main__ import main, report_names
from orderlake.session import new_workspace


def test_every_report_is_listed(capsys):
    main(["list"])
    out = capsys.readouterr().out
    names = [line.split("\t")[0] for line in out.splitlines()]
    assert names == report_names()
    assert "fact_daily_order" in names and "best_seller_of_month" in names
    assert all(line.split("\t")[1] for line in out.splitlines())


def test_report_written_to_parquet(spark, data_root):
    out = f"{new_workspace(spark, 'cli')}/best"
    main(["report", "best_seller_of_month", "--folder", f"{data_root}/sf0.001", "--as-of", "2026-01-15",
          "--out", out])
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0].product_total_qty > 0
