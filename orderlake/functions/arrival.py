"""Arrival order and first/last version per key.

A feed row's arrival is (landed_at, source_file, line_no); rows equal in
(source_file, line_no) are copies of one line, so this order is total up to
identical rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.schemas import ARRIVAL_ORDER


def arrival_key() -> Column:
    """A struct that sorts rows in arrival order."""
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER])


def _pick_per_key(df: DataFrame, key: str | Sequence[str], columns: Sequence[str] | None,
                  pick) -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    cols = list(columns) if columns is not None else df.columns
    kept = df
    for k in keys:
        kept = kept.where(F.col(k).isNotNull())
    values = [c for c in cols if c not in keys]
    # min_by/max_by aggregate partially on the map side, so a key that holds a large
    # share of the rows is reduced before the shuffle instead of landing in one task.
    # The grouping columns are returned as they are (not re-read from the struct),
    # so later joins and aggregations on them reuse the aggregation's partitioning.
    picked = kept.groupBy(*keys).agg(
        pick(F.struct(*[F.col(c) for c in values]), arrival_key()).alias("_row"))
    return picked.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in cols])


def first_by_arrival(df: DataFrame, key: str | Sequence[str],
                     columns: Sequence[str] | None = None) -> DataFrame:
    """The first row in arrival order of every non-null key (its first version)."""
    return _pick_per_key(df, key, columns, F.min_by)


def last_by_arrival(df: DataFrame, key: str | Sequence[str],
                    columns: Sequence[str] | None = None) -> DataFrame:
    """The last row in arrival order of every non-null key (its latest delivery)."""
    return _pick_per_key(df, key, columns, F.max_by)
