"""Reproducible samples for manual audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.draws import uniform_unit
from orderlake.plans.silver import ORDER_COLUMNS, first_orders


def stratified_order_sample(order_feed: DataFrame, fractions: dict[str, float] | None = None,
                            default_fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """First-version orders kept with a fixed probability per stored status.

    Each order is kept when a seeded hash of its id falls below its status's
    share, so the sample is the same for any partitioning and is drawn in one
    pass with no per-status shuffle.
    """
    fractions = fractions or {}
    share = F.lit(default_fraction)
    for status, frac in fractions.items():
        share = F.when(F.col("status") == status, F.lit(frac)).otherwise(share)
    orders = first_orders(order_feed).select(*ORDER_COLUMNS)
    return orders.where(uniform_unit(seed, "sample", F.col("order_id")) < share)
