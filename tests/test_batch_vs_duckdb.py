"""Batch jobs against their DuckDB statements, on the sample and on the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest

from orderlake import jobs
from orderlake.plans import gold, reports, silver

from table_tools import duck_views, norm


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_month_reports_for_a_fixed_day(spark, folder):
    con = duck_views(folder)
    as_of = dt.date(2026, 1, 15)
    best = jobs.best_seller_of_month(spark, folder, as_of).collect()
    assert norm(best) == norm(con.execute(reports.best_seller_of_month_sql("2026-01-15")).fetchall())
    ties = jobs.best_sellers_of_month_with_ties(spark, folder, as_of).collect()
    assert norm(ties) == norm(con.execute(reports.best_sellers_of_month_with_ties_sql("2026-01-15")).fetchall())
