"""The two-batch example through the batch model and the best-seller reports."""

from __future__ import annotations

import datetime as dt

import pytest

from orderlake.plans import reports
from orderlake.plans.model import OrderModel

from table_tools import norm
import golden


def _model(spark, batches):
    f = golden.feeds(spark, batches)
    return OrderModel(f["users"], f["products"], f["orders"], f["order_items"])


@pytest.mark.parametrize("after", [1, 2])
def test_december_best_sellers(spark, after):
    m = _model(spark, tuple(range(1, after + 1)))
    as_of = dt.date(2025, 12, 20)
    ties = reports.best_sellers_of_month_with_ties(m.fact_daily_order, m.dim_product, as_of)
    assert norm(ties.collect()) == norm(golden.DECEMBER_LEADERS[after])
    best = reports.best_seller_of_month(m.fact_daily_order, m.dim_product, as_of).collect()
    assert [tuple(r) for r in best] == [("Lamp", 5)]


def test_empty_month_has_no_best_seller(spark):
    m = _model(spark, (1, 2))
    best = reports.best_seller_of_month(m.fact_daily_order, m.dim_product, dt.date(2024, 1, 1))
    assert best.count() == 0
