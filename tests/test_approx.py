"""Approximate summaries against exact brute-force answers."""

from __future__ import annotations

import math

from orderlake.plans import approx
from orderlake.plans.model import OrderModel


def test_approx_reports_within_bounds(spark, data_root):
    m = OrderModel.from_folder(spark, f"{data_root}/sf0.01")
    fact = m.fact_daily_order.collect()
    exact = {}
    for r in fact:
        if r.order_date is not None:
            exact.setdefault(r.order_date.replace(day=1), set()).add(r.user_id)
    for r in approx.approx_distinct_buyers_by_month(m.fact_daily_order).collect():
        assert abs(r.approx_buyers - len(exact[r.month])) <= 0.05 * len(exact[r.month])

    lines = m.cleaned_order_item.collect()
    by_cat = {}
    for r in lines:
        if r.qty is not None:
            by_cat.setdefault(r.product_category, []).append(r.qty)
    for r in approx.approx_quantity_quantiles(m.cleaned_order_item).collect():
        values = sorted(by_cat[r.product_category])
        n = len(values)
        for p, got in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            rank = math.ceil(p * n)
            window = values[max(0, rank - 1 - int(0.01 * n)): rank + int(0.01 * n)]
            assert got in window

    counts = {}
    for r in lines:
        counts[r.product_id] = counts.get(r.product_id, 0) + 1
    top = approx.approx_top_products(m.cleaned_order_item).collect()
    assert len(top) == min(20, len(counts))
    for r in top:
        assert abs(r.approx_lines - counts[r.product_id]) <= 0.01 * counts[r.product_id]
    twentieth = sorted(counts.values(), reverse=True)[min(19, len(counts) - 1)]
    must = {p for p, c in counts.items() if c > twentieth + 0.001 * len(lines)}
    assert must <= {r.product_id for r in top}
